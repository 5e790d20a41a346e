"""Operators for preparing the text corpus of a language model."""
