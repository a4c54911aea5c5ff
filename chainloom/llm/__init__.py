"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents; ``jobs`` runs them
over a folder of tables. Nothing else in the library needs this package.
"""
