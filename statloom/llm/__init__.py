"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function of DataFrames with its own parameters, plus a short job
function of (spark, data_dir) that applies it with production parameters to whole tables.
"""
