"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables
``documents``, ``labels``, ``embeddings`` and ``pages`` of a folder.
"""
