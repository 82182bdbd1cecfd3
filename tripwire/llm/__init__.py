"""Operators that prepare and curate text corpora for training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the standard ``documents``, ``embeddings`` and
``labels`` tables.
"""
