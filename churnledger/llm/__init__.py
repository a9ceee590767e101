"""Text corpus preparation for language-model training: filter, deduplicate, score and pack.

Operators take and return DataFrames, and `jobs` applies each to a data directory. The document
operators read the columns `doc_id` (an integer) and `text`, and share these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null `doc_id` are dropped, because results could not reference them.
- Rows with the same `doc_id` are copies of one document and are not duplicates of each other.
- Documents are ordered by `doc_id`: "earlier" means a smaller ID.
- Other columns are ignored regardless of name, and empty input produces empty output.

Nothing else in the library imports this package.
"""
