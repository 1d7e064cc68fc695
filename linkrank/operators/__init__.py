"""Link analysis operators, implemented as DataFrame transformations.

Edges are ``(src, dst)`` rows with non-null endpoints, and form a multiset: duplicates and self-loops count.
Vectors, including ranks, are ``(id, value)`` rows with one row per id; a missing id means 0.
"""
