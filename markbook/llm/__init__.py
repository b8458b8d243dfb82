"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
data folder. Nothing outside this package depends on it.
"""
