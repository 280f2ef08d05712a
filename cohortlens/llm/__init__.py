"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from a DataFrame to a DataFrame.
:mod:`cohortlens.llm.queries` applies them to the tables of one folder.
"""
