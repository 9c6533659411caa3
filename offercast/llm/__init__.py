"""Operators that turn raw pages and documents into training data for language models.

Nothing else in offercast imports this package, so it can be omitted from an installation.
"""
