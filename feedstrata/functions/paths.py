"""Column expressions for parsing landed file paths and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    substring_index,
    translate,
)

# Captures scheme and host, then path. Unlike parse_url, this accepts unescaped brackets and spaces.
_URL = r"\A((?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?)([^?#]*)"


def file_name(path: Column | str) -> Column:
    """Return the part after the last slash, or the whole path if there is no slash."""
    return substring_index(path, "/", -1)


def has_file_name(path: Column | str, name: str) -> Column:
    """Check for an exact file name match, in a form that supports predicate pushdown."""
    path = col(path) if isinstance(path, str) else path
    return (path == name) | path.endswith(f"/{name}")


def folder_of(path: Column | str) -> Column:
    """Return the parent path with its trailing slash, or an empty string for a top-level file."""
    return left(path, length(path) - length(file_name(path)))


def has_parent_folder(path: Column | str, name: str) -> Column:
    """Check whether the file's immediate parent folder has the given name."""
    return concat(lit("/"), folder_of(path)).endswith(f"/{name}/")


def volume_of(path: Column | str) -> Column:
    """Return the first path segment, which identifies the reporting area."""
    return substring_index(path, "/", 1)


def table_name(path: Column | str) -> Column:
    """Derive the target table name: the lowercase file name with dots replaced by underscores."""
    return lower(translate(file_name(path), ".", "_"))


def table_name_for_file(name: str) -> str:
    """Apply the :func:`table_name` convention to a file name given as a Python string."""
    return name.replace(".", "_").lower()


def url_origin(url: Column | str) -> Column:
    """Extract the scheme and host of a URL."""
    return regexp_extract(url, _URL, 1)


def url_path(url: Column | str) -> Column:
    """Extract the path of a URL, excluding the query string and fragment."""
    return regexp_extract(url, _URL, 2)
