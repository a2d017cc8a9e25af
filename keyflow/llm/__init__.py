"""Preparation of language-model training text: filters, de-duplication,
mixing and tokenization of document tables.

Nothing else in the library imports this package."""
