"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text``. Unless a docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Long texts are not truncated.
- Every row is evaluated on its own text, so null ids, duplicate ids and duplicate rows each produce a result row.
- Empty input produces an empty result with the usual schema.
- Reports ignore extra columns, whatever their names. Filters pass them through unchanged.
"""
