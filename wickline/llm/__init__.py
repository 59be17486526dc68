"""Prepare text corpora for language-model training: filter, deduplicate, format and tokenize.

The operators take and return DataFrames. Those that add columns overwrite any input column of the
same name and preserve all others. Nothing else in the library depends on this subpackage.
"""
