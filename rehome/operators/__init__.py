"""Table-agnostic DataFrame transformations.

All operators assume that keys may be heavily skewed.
"""
