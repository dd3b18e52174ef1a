"""Tests for the web archive. All URLs and pages are synthetic."""

import gzip
import hashlib
import json
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ordermill.llm import queries
from ordermill.llm.capture_index import (
    IndexReader,
    list_shards,
    to_surt_key,
    write_index,
)
from ordermill.llm.task_files import RangeReader
from ordermill.llm.web_archive import (
    ArchiveSettings,
    fetch_pages,
    fetch_prefixes,
    fetch_urls,
    write_archive,
)
from tests.llm.texts import assert_matches_sql, prose, with_conflicting_columns
from tests.support import to_multiset, collect_column, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 2, 12, tzinfo=timezone.utc)
SMALL_FILE_SETTINGS = ArchiveSettings(file_bytes=2000, index_block_lines=3)


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org:443/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://someone@blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.org/é b\r\n", "org,example)/%c3%a9%20b"),
        ("http://192.0.2.7/", "192.0.2.7)/"),
        ("http://[broken", "[broken)/"),
        (None, ")/"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(url) == key


def test_index_lookup_matches_full_scan_with_few_reads(
    spark, as_if_large, tmp_path, monkeypatch
):
    lines = [f"key{n % 150 if n % 3 else 7} {n}" for n in range(900)]
    index_uri = tmp_path.as_uri()
    write_index(create_df(spark, "line string", zip(lines)), index_uri, block_lines=10)
    shards = list_shards(spark, index_uri)
    assert len(shards) > 1
    for prefix in ["", "a", "z", "key1", *(f"key{n} " for n in range(151))]:
        actual = IndexReader(index_uri, shards).lines(prefix)
        assert list(actual) == sorted(line for line in lines if line.startswith(prefix))

    read_calls, original_read = [], RangeReader.read
    monkeypatch.setattr(
        RangeReader,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    assert list(IndexReader(index_uri, shards).lines("key50 350")) == ["key50 350"]
    assert len(read_calls) <= 4


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    common_html = prose(100, 1)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    rows = [
        (n, "http://hot.example/", common_html, 10 if n > 10 else None)
        for n in range(10, 60)
    ]
    rows += [
        (1, "http://a.example/1", at_threshold, None),
        (2, None, at_threshold, 1),
        (None, "", at_threshold, 1),
    ]
    rows += [
        (3, "http://a.example/\r\nX: y", below_threshold, None),
        (4, "http://a.example/4", below_threshold, None),
    ]
    rows += [
        (5, None, None, None),
        (6, "not a url", "", None),
        (None, None, prose(200, 4), None),
    ]
    rows += [(7, "http://b.example/", "\r\n\r\nWARC/1.1\r\n" * 20, None)] * 2
    rows += [(8, "http://b.example/long", prose(200_000, 2), None)]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "payload", "digest", "original", "prefix"
    )
    archive_dir = str(tmp_path / "an archive")
    write_archive(pages, archive_dir, NOON, SMALL_FILE_SETTINGS)

    expected = []
    for page_id, _, html, original_id in rows:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    assert to_multiset(fetch_pages(pages, archive_dir).drop("url")) == to_multiset(
        expected
    )
    urls = create_df(
        spark,
        "url string",
        [("https://WWW.hot.example#x",), ("http://absent.example",)],
    )
    assert sorted(collect_column(fetch_urls(urls, archive_dir), "page_id")) == list(
        range(10, 60)
    )
    prefixes = create_df(spark, "prefix string", [("example,a)",)])
    assert sorted(collect_column(fetch_prefixes(prefixes, archive_dir), "page_id")) == [
        1,
        3,
        4,
    ]
    with pytest.raises(FileExistsError):
        write_archive(pages, archive_dir, NOON)


def test_writes_standard_warc_and_detects_corruption(spark, tmp_path):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.example/{n}", prose(60, 1)) for n in (1, 2)],
    )
    write_archive(pages, str(tmp_path), NOON)
    files = list(tmp_path.glob("records/*.warc.gz"))
    text = "".join(gzip.decompress(file.read_bytes()).decode() for file in files)
    assert (
        text.count("WARC/1.1\r\n")
        == text.count("WARC-Date: 2024-01-02T12:00:00Z\r\n")
        == 2
    )
    assert text.count(prose(60, 1)) == 1
    response_id = re.search(r"response\r\nWARC-Record-ID: (<urn:uuid:\S+>)", text)[1]
    assert f"WARC-Refers-To: {response_id}\r\n" in text
    assert all(
        json.loads(Path(file).read_text()) for file in tmp_path.glob("index/*.json")
    )

    # Simulate corruption by zeroing the last nine bytes.
    files[0].write_bytes(files[0].read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException):
        fetch_pages(pages, str(tmp_path)).collect()


def test_empty_archive_returns_no_pages(spark, tmp_path):
    write_archive(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)
    assert (
        fetch_pages(
            create_df(spark, PAGES_SCHEMA, [(1, "x", "")]), str(tmp_path)
        ).collect()
        == []
    )


def test_archive_pages_query(spark, medium_shop):
    result = queries.archive_pages(spark, medium_shop)
    assert_matches_sql(result, medium_shop, "pages", queries.ARCHIVED_PAGES_SQL)
