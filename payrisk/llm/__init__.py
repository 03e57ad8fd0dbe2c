"""Preparation of text corpora for language-model training.

One module per operator; each takes and returns DataFrames. ``jobs`` holds
the thin functions that apply them to a folder of tables.
"""
