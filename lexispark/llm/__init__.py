"""Operators for preparing language-model training corpora from a table of documents."""
