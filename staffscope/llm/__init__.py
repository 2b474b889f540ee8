"""Training-data operators: tokens, packing, duplicates, filters and private data.

Each operator takes DataFrames and returns DataFrames; `jobs` applies them to
the corpus tables of a folder.
"""
