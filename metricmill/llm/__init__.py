"""Prepare web pages and documents as training data for language models.

Each module implements one DataFrame operator, and ``queries`` applies them to a data directory.
The rest of the library does not depend on this package.
"""
