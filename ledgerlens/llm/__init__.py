"""Operators that prepare text for language-model training, on Spark DataFrames.

Every operator takes a DataFrame with a text column, keeps its other columns and adds its
own. A result column replaces an input column of the same name.
"""
