"""Training-data operators: filtering, deduplication, tokenising, scoring and search.

Each module holds one operator working on DataFrames; ``queries`` applies them
to the tables of a folder.
"""
