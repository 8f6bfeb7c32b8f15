"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over a DataFrame of documents, vectors or web
pages; ``jobs`` binds the operators to stored tables.  Nothing else in the
library imports this package.
"""
