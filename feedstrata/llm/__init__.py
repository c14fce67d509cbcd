"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, null ids are preserved, duplicate rows each produce a
result, and empty input returns an empty result with the usual schema. Operators that add columns
overwrite input columns of the same name; the others ignore any extra columns.
"""

from feedstrata.session import pickle_module_by_value

pickle_module_by_value(__name__)
