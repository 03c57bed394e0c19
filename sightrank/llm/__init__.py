"""Operators for preparing language-model training data: tokens, duplicates, language, toxicity and source mixing."""
