"""Operators that turn a table of documents into training data for language models.

Nothing else in lagwise depends on this subpackage. See ``README.md`` in this directory for the list of operators.
"""
