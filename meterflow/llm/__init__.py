"""Operators that prepare text and web pages for language-model training."""
