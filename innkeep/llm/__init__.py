"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and parameters and returns a DataFrame; ``jobs`` applies them to
the tables of a folder. Texts are cut into words at ASCII white space and compared with A-Z in
lower case, unless an operator says otherwise.
"""
