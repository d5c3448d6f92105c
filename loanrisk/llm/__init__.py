"""Operators that prepare text corpora: deduplication, filtering, scoring and mixing of documents."""
