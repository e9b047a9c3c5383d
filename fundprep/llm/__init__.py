"""Operators that turn raw web and text corpora into training data."""
