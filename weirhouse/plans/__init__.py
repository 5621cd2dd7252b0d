"""Load planning: which dates, key ranges and offsets to read, and where to resume."""
