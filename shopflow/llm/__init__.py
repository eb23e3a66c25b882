"""Operators that turn raw text, pages and vectors into language-model training data."""
