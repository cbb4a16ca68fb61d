"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and, at its end, the job that
applies it to the tables of a folder. Documents have the columns ``doc_id``,
``text``, ``lang`` and ``source``; other columns pass through untouched.
"""
