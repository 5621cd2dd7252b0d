"""Parse, analyse and repartition customs declarations from one large `;`-delimited text file."""
