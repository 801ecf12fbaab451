"""Operators that turn raw documents into training data for language models.

A document DataFrame has an integer ``doc_id`` column and a string ``text`` column. Operators that
add columns overwrite existing columns of the same name and preserve all others.
"""
