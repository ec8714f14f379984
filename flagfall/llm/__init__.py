"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``; other columns are ignored or
passed through. Nothing else in the library depends on this package.
"""
