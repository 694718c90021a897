"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, each operator
takes a DataFrame with ``doc_id`` and ``text`` and passes all other columns through unchanged.
Output columns replace input columns of the same name.
"""
