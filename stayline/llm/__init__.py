"""Operators that turn raw text, pages and embeddings into training data."""
