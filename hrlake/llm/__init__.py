"""Preparation of text corpora for language models: each module holds one operator over DataFrames."""
