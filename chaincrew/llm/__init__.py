"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicates are kept and empty input gives empty output;
- a null ``doc_id`` is passed through;
- other columns are never read, so their names cannot collide with an operator's own columns.

Nothing else in the library depends on this package.
"""
