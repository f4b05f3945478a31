"""Preprocess text corpora for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Each input row is a separate document, even if its id is null or duplicated.
- Extra columns are ignored regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the same output schema.
"""
