"""Preparing text corpora for language-model training.

Every module holds one operation on documents, web pages or vectors: URL
filters, text quality, token packing, near duplicates, main text of pages,
leaked credentials, benchmark contamination, source mixtures, vector search and
repeated lines. ``reports`` applies each one to a folder of stored tables.
"""
