"""Text preprocessing for language model training: filtering, deduplication, sanitization, scoring and packing.

Nothing else in the library depends on this package. Its operators take DataFrames and most scan them more than
once, so pass materialized tables. ``queries`` applies each operator to the tables in a source folder.
"""
