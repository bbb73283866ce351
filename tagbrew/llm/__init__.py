"""Preparation of text for language models: tokens, filters, near-duplicates, archives.

Each module holds one operator that takes and returns DataFrames. Operators append their
result columns to the rows they are given; an input column with the same name is replaced.
:mod:`tagbrew.llm.jobs` applies them to whole tables.
"""
