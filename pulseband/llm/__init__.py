"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, a *word*
is a sequence of characters other than ASCII whitespace, null text is treated as empty, and extra columns are
ignored regardless of their names. Nothing else in the library depends on this package.
"""
