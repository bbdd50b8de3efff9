"""Operators that prepare a text corpus for training language models.

Each module provides one DataFrame transformation, and `queries` applies them to a directory of
standard tables. The rest of the library does not depend on this package.

Row-wise operators preserve all input columns and append their own, overwriting any columns of the
same name. All other operators read only the specified columns.
"""
