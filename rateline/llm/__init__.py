"""Operators that prepare text and vectors for training language models.

Each module holds one operator; ``queries`` applies them to whole tables. Nothing outside
this subpackage imports it.
"""
