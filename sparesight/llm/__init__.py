"""Operators for preparing text corpora: de-duplication, quality, language, tokens, packing, search."""
