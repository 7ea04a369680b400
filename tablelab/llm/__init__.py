"""Operators that turn a raw text corpus into training data: quality rules, near-duplicate and
passage removal, classifiers, pseudonyms, source mixing, packing and chat formatting."""
