"""Operators that prepare a text corpus for training language models.

Each module implements all or part of an operator, and :mod:`perkwise.llm.queries` applies them to a
directory of tables. The rest of the library does not depend on this package.
"""
