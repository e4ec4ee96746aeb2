"""Operators that turn raw pages, documents and chat logs into language-model training data."""
