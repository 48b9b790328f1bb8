"""Prepare text corpora for training language models: filter, deduplicate, redact, score, mix and format them.

The rest of the library does not depend on this package.
"""
