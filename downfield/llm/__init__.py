"""Operators that turn a text corpus into training data for language models.

All operators treat null text as empty. When an operator returns its input rows, added columns
overwrite existing columns of the same name and all others pass through. Empty input produces an
empty result with the usual schema. Nothing else in the library depends on this package.
"""
