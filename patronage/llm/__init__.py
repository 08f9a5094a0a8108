"""Preparation of language-model training data: filters, near duplicates, packing, formats.

Nothing else in the library imports this subpackage.
"""
