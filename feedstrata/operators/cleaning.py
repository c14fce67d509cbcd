"""Trim and cast raw string columns in batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim
from pyspark.sql.types import StringType

from feedstrata.functions.numbers import to_double, to_int
from feedstrata.functions.text import quoted_col

_TYPE_CONVERTERS = {"string": lambda text: text, "int": to_int, "double": to_double}


def trim_string_columns(df: DataFrame, untouched: Sequence[str] = ()) -> DataFrame:
    """Trim all string columns except ``untouched``. Names may contain special characters."""
    return df.select(
        *[
            (
                trim(quoted_col(field.name)).alias(field.name, metadata=field.metadata)
                if isinstance(field.dataType, StringType)
                and field.name not in untouched
                else quoted_col(field.name)
            )
            for field in df.schema
        ]
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Trim the given columns and cast each to ``string``, ``int`` or ``double``.

    Unparseable values become null, leaving the quality rules to decide whether to drop the row.
    """
    unsupported_types = set(column_types.values()) - set(_TYPE_CONVERTERS)
    if unsupported_types:
        raise ValueError(f"Cannot read text as {', '.join(sorted(unsupported_types))}.")
    return df.withColumns(
        {
            name: _TYPE_CONVERTERS[dtype](trim(quoted_col(name)))
            for name, dtype in column_types.items()
        }
    )
