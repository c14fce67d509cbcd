"""Vector operations on arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, rint, transform, zip_with


def vector_sum(vector: Column | str) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def rescale(vector: Column | str, offset: Column, scale: Column) -> Column:
    """Subtract ``offset`` from each element and divide by ``scale``."""
    return transform(vector, lambda x: (x - offset) / scale)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return vector_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def vector_dedup_key(vector: Column | str) -> Column:
    """Build a deduplication key by rounding to nine decimals to ignore floating-point noise."""
    return transform(vector, lambda x: rint(x * 1e9) / 1e9 + 0.0)
