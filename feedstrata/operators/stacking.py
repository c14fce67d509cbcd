"""Union and unpivot helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedstrata.functions.text import quoted_col


def union_tables(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables by column name, prepending each row's source table name as ``name_col``."""
    tagged_dfs = [
        df.select(lit(name).alias(name_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``item``, including nulls."""
    return df.unpivot(
        list(keep), [quoted_col(name) for name in columns], "column_name", "item"
    )
