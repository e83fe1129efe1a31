"""Jobs that turn a raw text corpus into training data for language models.

All operators follow the same input conventions:

- Documents are keyed by an integer ``doc_id`` and vectors by ``vec_id``. Rows with a null ID are
  ignored. Rows are deduplicated by ID, keeping the lexicographically greatest text on conflict.
- Null text is treated as an empty string. Text is never truncated.
- Columns that an operator does not use are ignored or passed through, regardless of name. An
  input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
