"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing else in the library imports this subpackage.
"""
