"""Text and conversation preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be duplicated or null. A duplicate row counts as a separate document, and null IDs sort last.
- Other columns, regardless of name, are ignored, or passed through unchanged by operators that filter or rewrite.
- Empty input produces an empty result.

See `README.md` in this package for the list of operators. `queries` runs each of them on a directory of tables.
"""
