"""Preparing text corpora for training language models: cleaning, deduplication, packing.

Every module holds one operation on a DataFrame of any size and its own column
names; ``jobs`` applies them to the tables of a folder.
"""
