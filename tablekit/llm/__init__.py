"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a dataset folder.
"""
