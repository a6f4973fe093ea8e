"""Operators that turn a raw crawl into training data: filtering, deduplication, scoring and packing.

Each module holds one operator; ``jobs`` applies the operators to the tables of a data folder.
"""
