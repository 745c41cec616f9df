"""Operators that prepare a text corpus for training language models.

The rest of the library does not import this package. Unless documented otherwise, an operator adds
columns to its input, replacing any with the same name and passing all others through.
"""
