"""Operators that turn raw web text and vectors into training data, each a function on DataFrames."""
