"""Preparing text corpora for language-model training.

Each module holds one operator of (DataFrame, parameters) and, below it, the job
that applies the operator to the tables of a folder.
"""
