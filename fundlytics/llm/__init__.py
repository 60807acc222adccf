"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column and returns a
DataFrame; ``queries`` applies each of them to a whole documents table.
"""
