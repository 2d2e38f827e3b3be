"""Operators for preparing language-model training data: text, web pages and embeddings."""
