"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator preserves every input row and column and adds one column,
named by `output`. An existing column with that name is replaced; no other names can collide. Texts
are always read in full, so task memory is bounded by a fixed batch size or by a multiple of the
longest text, whichever is larger.
"""
