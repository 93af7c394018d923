"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and the job that applies it to the tables of a source folder. Nothing else
in the library imports this package.
"""
