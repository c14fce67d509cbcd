"""Column expressions shared by several corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at each reference, and for each element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def zip_with_offset(
    values: Column, offset: int, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return ``merge(values[i], values[i + offset])`` for each i where both elements exist."""
    num_pairs = greatest(size(values) - offset, lit(0))
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, offset + 1, num_pairs), merge
    )
