"""String helpers for whitespace, SQL quoting and hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, sha2

# Matches any Unicode whitespace character, including the no-break space.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, so that it can contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains special characters."""
    return col(quote_identifier(name))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` only removes plain spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def sha256_hex(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)
