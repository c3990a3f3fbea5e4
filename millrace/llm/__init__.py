"""Operators for language-model training data: archives, extraction, tokens, quality, toxicity and duplicates."""
