"""Operators that prepare text for training language models: cleaning, matching, tokenizing, formatting.

Each module holds one operator and the ready-made query that applies it to a
table folder.  Operators take and return DataFrames; columns they add replace
input columns of the same name, and all other columns pass through.
"""
