"""Operators that turn a text corpus into training data for language models.

They read ``doc_id`` and ``text`` from any DataFrame, and other columns may have any name. Null
text is treated as empty, and empty input produces an empty result.

Row-wise operators return one row per input row. Operators that relate documents by id drop rows
with a null id and treat rows with the same id and text as one document. Rows with the same id but
different text remain separate documents.
"""
