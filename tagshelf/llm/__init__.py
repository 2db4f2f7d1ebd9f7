"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

The operators take and return DataFrames. ``queries`` applies them to a folder of tables. Nothing else in the
library depends on this subpackage.
"""
