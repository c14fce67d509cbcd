"""Helpers for building input table rows and writing them to a data directory."""

import itertools
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedstrata.sources.tables import SCHEMAS

START = datetime(2025, 4, 14, 6, tzinfo=UTC)
DATA_HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = itertools.count(1)


def write_feed(folder: Path, **tables: list[dict]) -> str:
    """Append rows to the given tables as new Parquet files; create other missing tables empty."""
    for name, schema_ddl in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            fields = [column.split() for column in schema_ddl.split(",")]
            schema = pa.schema(
                [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def make_observation(series_id, year, period, value, release_no=1, **overrides) -> dict:
    """Build a raw observation row. Line IDs increase with each call."""
    fields = {"series_id": series_id, "year": year, "period": period, "value": value}
    return (
        _make_line_metadata("v1/pr/pr.data.0.Current", release_no) | fields | overrides
    )


def description(series_id, release_no=1, **codes) -> dict:
    """Build a raw series description row."""
    return (
        _make_line_metadata("v1/pr/pr.series", release_no)
        | {"series_id": series_id}
        | codes
    )


def make_code_label(list_name, code, label) -> dict:
    """Build a row for the ``code_labels`` lookup table."""
    return {"line_id": next(_ids), "list_name": list_name, "code": code, "label": label}


def make_landed_file(path, content, modified_at=START) -> dict:
    """Build a row for the ``landed_files`` table."""
    return {"path": path, "content": content, "modified_at": modified_at}


def make_source(source_id, source_type, url, target_path) -> dict:
    """Build a source configuration row."""
    return {
        "source_id": source_id,
        "source_type": source_type,
        "source_url": url,
        "target_path": target_path,
    }


def make_request(url, body, status=200, source_id=1, minutes=0.0) -> dict:
    """Build a row for any of the three request logs, fetched ``minutes`` after ``START``."""
    return {
        "fetch_id": next(_ids),
        "source_id": source_id,
        "run_no": 1,
        "url": url,
        "status": status,
        "fetched_at": START + timedelta(minutes=minutes),
        **dict.fromkeys(["html", "content", "body"], body),
    }


def make_links_page(*hrefs: str) -> str:
    """Build an HTML page with one link per href."""
    return "".join(f'<a href="{href}">link</a>' for href in hrefs)


def _make_line_metadata(source_file: str, release_no: int) -> dict:
    released_at = datetime(2024, 3, 10, 1, tzinfo=UTC) + timedelta(days=30 * release_no)
    return {
        "line_id": next(_ids),
        "source_file": source_file,
        "release_no": release_no,
        "released_at": released_at,
        "ingested_at": released_at + timedelta(days=1),
    }
