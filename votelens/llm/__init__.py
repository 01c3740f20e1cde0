"""Operators for preparing language-model training data: text quality, duplicates, sampling and tokens.

Nothing outside this subpackage imports it, so it can be installed or left out on its own.
"""
