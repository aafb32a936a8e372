"""Operators that turn raw text, vectors and urls into training data."""
