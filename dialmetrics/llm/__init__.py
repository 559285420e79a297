"""Preparation of text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``queries`` reads
the tables of a folder and applies them. Nothing else in the package imports
this subpackage.
"""
