"""Corpus preparation for language model training: filtering, scanning, tokenization and packing.

The operators take a DataFrame with `doc_id` and `text`, and handle edge cases consistently:

- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the one whose text sorts last.
- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Text is never truncated.
- Other columns are never read, regardless of their names or values.
- Empty input produces an empty result with the usual schema.

Each operator's docstring describes how it handles empty text and breaks ties.
"""
