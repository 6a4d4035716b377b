"""Preparation of training text: language, duplicates, contamination, personal data, mixing."""
