"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Each operator is a module of DataFrame transformations; ``jobs`` applies them to the tables in a data
directory. The rest of the library does not depend on this package.
"""
