"""Test downloads against mocked HTTP responses. No network connections are opened."""

import io
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col, spark_partition_id

from feedstrata.plans.fetching import fetch_sources, get_request_outcomes
from feedstrata.plans.landing import RequestLogs, land_sources
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.tables import SCHEMAS
from feedstrata.sources.web import WebClient, download
from feedstrata.streaming.downloads import stream_file_versions
from tests.comparing import collect_sorted_rows, table

# Placeholder email address.
CONTACT = "desk@example.org"
HOST = "https://stats.example.org"


def make_mock_client(
    responses_by_url: dict[str, list[tuple[int | None, bytes]]],
) -> WebClient:
    """Build a client that receives each URL's mock responses in order, repeating the last one."""
    requested_urls = []

    def mock_send(request, timeout):
        url = request.full_url
        responses = responses_by_url.get(url, [(404, b"")])
        status, body = responses[min(requested_urls.count(url), len(responses) - 1)]
        requested_urls.append(url)
        if CONTACT not in request.get_header("User-agent"):
            status = 403
        if status is None:
            raise URLError("no answer")
        if status >= 400:
            raise HTTPError(url, status, "refused", {}, io.BytesIO(body))
        return addinfourl(io.BytesIO(body), {}, url, status)

    return WebClient(CONTACT, backoff_seconds=0, send=mock_send)


@pytest.mark.parametrize(
    ("statuses", "outcome"),
    [
        ([503, None, 200], 200),
        ([404, 200], 404),
        ([500, 500, 429, 200], 429),
        ([None], None),
    ],
)
def test_retries_only_transient_errors_at_most_twice(statuses, outcome):
    client = make_mock_client({HOST: [(status, b"") for status in statuses]})
    assert client.get(HOST).status == outcome


def test_client_requires_contact_email():
    with pytest.raises(ValueError, match="e-mail"):
        WebClient("")


def test_urls_cannot_access_local_files(tmp_path):
    (tmp_path / "file").write_text("private")
    response = WebClient(CONTACT, backoff_seconds=0).get((tmp_path / "file").as_uri())
    assert (response.status, response.body) == (None, b"")


def test_download_limits_tasks_per_host(spark):
    urls_df = table(spark, "url string", [(f"{HOST}/{n}",) for n in range(60)])
    responses_df = download(
        urls_df, replace(make_mock_client({}), tasks_per_host=3), tasks=16
    )
    partition_ids = [
        row[0] for row in responses_df.select(spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 60 and 1 < len(set(partition_ids)) <= 3


def test_sources_are_downloaded_logged_and_landed_byte_for_byte(spark, tmp_path):
    listing = (
        b'<a href="/pr/a b"><a href="/pr/empty"><a href="/pr/dead"><a href="/pr/sub/">'
    )
    client = make_mock_client(
        {
            f"{HOST}/pr/": [(200, listing)],
            f"{HOST}/pr/a%20b": [(503, b"busy"), (200, b"caf\xe9\r\n")],
            f"{HOST}/pr/empty": [(204, b"")],
            f"{HOST}/down/": [(500, b'<a href="/down/error">')],
            f"{HOST}/api?by=a%2Cb": [(200, b'{"a": 1}')],
        }
    )
    sources_df = table(
        spark,
        SCHEMAS["source_list"],
        [
            (1, "website", f"{HOST}/pr/", "v/pr/"),
            (2, "website", f"{HOST}/down/", "w/pr/"),
            (3, "api", f"{HOST}/api?by=a%2Cb", "v/population.json"),
            (4, "ftp", f"{HOST}/pr/", "x/"),
        ],
    )
    log_dir = str(tmp_path / "requests")
    logs = fetch_sources(sources_df, client, log_dir, tasks=2)
    assert collect_sorted_rows(
        get_request_outcomes(logs), "kind", "url", "status", "succeeded"
    ) == [
        ("document", f"{HOST}/api?by=a%2Cb", 200, True),
        ("file", f"{HOST}/pr/a b", 200, True),
        ("file", f"{HOST}/pr/dead", 404, False),
        ("file", f"{HOST}/pr/empty", 204, False),
        ("listing", f"{HOST}/down/", 500, False),
        ("listing", f"{HOST}/pr/", 200, True),
    ]

    landing_area = LandingArea(spark, str(tmp_path / "landing"))
    land_sources(landing_area, sources_df, logs)
    assert collect_sorted_rows(
        landing_area.files().select("path", col("content").cast("binary"))
    ) == [
        ("v/population.json", b'{"a":1}'),
        ("v/pr/a b", b"caf\xe9\r\n"),
    ]

    next_logs = fetch_sources(sources_df, client, log_dir, tasks=2)
    assert min(collect_sorted_rows(next_logs.downloads, "fetch_id")) > max(
        collect_sorted_rows(logs.downloads, "fetch_id")
    )
    assert RequestLogs.read(spark, log_dir).downloads.count() == 6
    assert collect_sorted_rows(
        stream_file_versions(spark, log_dir), "url", "version_no"
    ) == [(f"{HOST}/pr/a b", 1)]
