"""Preparing text corpora for language-model training: filtering, deduplication, search and encoding.

Every operator takes and returns DataFrames and names its columns by argument.
``jobs`` holds one ready-made job per operator over a folder of tables.
"""
