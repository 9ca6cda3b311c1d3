"""Preparation of text corpora for training language models.

Every operator is a function of DataFrames.  ``corpus`` holds the entry points
that read the stored tables of a folder and return one operator's result.
"""
