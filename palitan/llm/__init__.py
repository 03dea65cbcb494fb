"""Operators that prepare a text corpus for training language models.

This subpackage is optional: nothing else in the library imports it. See README.md in this
directory for what each operator does and how it scales.
"""
