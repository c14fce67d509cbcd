"""Map codes to labels with lookup joins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

# Returns a code list by its name, with the columns ``code`` and ``label``.
CodeLists = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A mapping from ``code_column`` to ``label_column`` using the code list ``list_name``."""

    list_name: str
    code_column: str
    label_column: str
    default: str | None = None


def with_labels(
    df: DataFrame,
    lookups: Sequence[Lookup],
    code_lists: CodeLists,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left-join one label column per lookup, using ``within`` as additional join keys.

    All rows are preserved: null or unmatched codes get the lookup's default. Duplicate codes in a
    list duplicate the matching rows. Spark broadcasts a list if it is small enough.
    """
    for lookup in lookups:
        lookup_df = code_lists(lookup.list_name).select(
            *within,
            col("code").alias(lookup.code_column),
            col("label").alias(lookup.label_column),
        )
        df = df.join(lookup_df, [*within, lookup.code_column], "left")
    return df.withColumns(
        {
            lookup.label_column: coalesce(lookup.label_column, lit(lookup.default))
            for lookup in lookups
            if lookup.default is not None
        }
    )
