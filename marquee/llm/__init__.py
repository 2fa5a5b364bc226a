"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. ``jobs`` holds runners that read the
corpus tables of a folder and return one result row per document or page.
"""
