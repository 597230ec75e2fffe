"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. They all treat null text as empty, replace invalid UTF-8
bytes, and return a separate result for each duplicate row. Output columns overwrite existing
columns of the same name. Nothing else in the library depends on this package.
"""
