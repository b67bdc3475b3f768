"""Operators that turn a raw text corpus into training data: filtering, de-duplication, search and packing."""
