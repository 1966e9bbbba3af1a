"""Prepare text corpora for language model training: filter, deduplicate, format and pack.

Nothing else in the library depends on this package. Its operators read only the columns they
require, so extra columns may have any name. Null text is treated as an empty string, and empty
input produces empty output.
"""
