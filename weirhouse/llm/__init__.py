"""Text corpus preparation for language model training: filtering, deduplication and packing.

All operators share the same input contract. They read only `doc_id` and `text`, so other columns
may have any name. Null text is treated as an empty string. Rows with a null ID are dropped, since
no result could reference them. Rows with the same ID are deduplicated, keeping the
lexicographically greatest text. Empty input produces empty output. Texts are never truncated.
"""

from weirhouse.session import register_module_by_value

register_module_by_value(__name__)
