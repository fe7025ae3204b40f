"""Operators that prepare a text corpus for training language models.

A corpus is any DataFrame with an integer ``doc_id`` column and a ``text`` column. Both may contain duplicates
and nulls. Operators that add columns preserve the input columns, except those that share an output column's name.
"""

from doorplate.session import register_module_by_value

register_module_by_value(__name__)
