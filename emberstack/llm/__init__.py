"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame
or files out) and a thin ``*_query`` function that runs it over the tables in a
folder. Nothing else in the library imports this subpackage.
"""
