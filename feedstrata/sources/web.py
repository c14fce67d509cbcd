"""Distributed download of the URLs in a DataFrame."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, xxhash64
from pyspark.sql.types import StructType

from feedstrata.functions.paths import url_origin
from feedstrata.session import pickle_module_by_value

pickle_module_by_value(__name__)

# HTTP status codes that indicate rate limiting or a transient server error.
RETRYABLE_STATUSES = frozenset({429, 500, 502, 503, 504})

_RESPONSE_SCHEMA = "status int, fetched_at bigint, body binary"


class FetchResponse(NamedTuple):
    """The result of a request. If no response arrived, the status is None and the body is empty."""

    status: int | None
    unix_micros: int
    body: bytes


@dataclass(frozen=True)
class WebClient:
    """HTTP client that identifies itself by ``contact``; statistics offices reject anonymous ones.

    ``send`` takes a request and a timeout like :func:`urllib.request.urlopen`. Override it to
    add a proxy or authentication.
    """

    contact: str
    timeout_seconds: float = 60.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    connections_per_task: int = 4
    tasks_per_host: int = 8
    send: Callable = urlopen

    def __post_init__(self) -> None:
        if "@" not in self.contact:
            raise ValueError("The contact must be an e-mail address.")

    def get(self, url: str) -> FetchResponse:
        """Fetch a URL, retrying with exponential backoff. Failures are returned, not raised."""
        status, body = self._request(url)
        for retry in range(self.attempts - 1):
            if status is not None and status not in RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            status, body = self._request(url)
        return FetchResponse(status, time.time_ns() // 1000, body)

    def _request(self, url: str) -> tuple[int | None, bytes]:
        try:
            # URLs come from input data and must not give access to an executor's local files.
            if urlsplit(url).scheme not in ("http", "https"):
                return None, b""
            headers = {"User-Agent": f"feedstrata ({self.contact})"}
            request = Request(quote(url, safe="%/:?&=@+,;#"), headers=headers)
            try:
                response = self.send(request, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read()
        except (OSError, HTTPException, ValueError):
            return None, b""


def download(requests_df: DataFrame, client: WebClient, tasks: int) -> DataFrame:
    """Fetch the ``url`` of each row, adding ``status``, ``fetched_at`` and ``body`` columns.

    Each host's URLs are partitioned across at most ``client.tasks_per_host`` tasks, so that a
    large cluster does not overload one server. A task buffers only its in-flight response bodies.
    Every action on the result repeats the downloads, so write it to storage first.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.connections_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, client.connections_per_task):
                    chunk = batch.slice(offset, client.connections_per_task)
                    responses = pool.map(client.get, chunk["url"].to_pylist())
                    statuses, timestamps, bodies = zip(*responses, strict=True)
                    yield (
                        chunk.append_column("status", pa.array(statuses, pa.int32()))
                        .append_column("fetched_at", pa.array(timestamps, pa.int64()))
                        .append_column("body", pa.array(bodies, pa.binary()))
                    )

    schema = StructType([*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    salt = pmod(xxhash64("url"), lit(client.tasks_per_host))
    return (
        requests_df.repartition(tasks, url_origin("url"), salt)
        .mapInArrow(fetch_batches, schema)
        .withColumns(
            {
                "fetched_at": timestamp_micros("fetched_at"),
                "body": col("body").cast("string"),
            }
        )
    )
