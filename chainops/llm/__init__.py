"""Operators for preparing text corpora for language-model training.

Each module holds one operator: DataFrames in, DataFrames out.  Texts travel
through Arrow batches and stay distributed; only models, vocabularies and
pivots of a stated size are sent to every executor.
"""
