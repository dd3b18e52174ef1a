"""Archive web pages as deduplicated WARC files and fetch them by URL.

The folder contains ``records/*.warc.gz`` and their capture ``index``. Each index line holds the
URL's SURT key, the page id, and the record's file and byte range. Unindexed records are ignored.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm import warc_records as warc
from ordermill.llm.batches import split_batches
from ordermill.llm.capture_index import (
    IndexReader,
    percent_encode_url,
    list_shards,
    to_surt_key,
    write_index,
)
from ordermill.llm.rows import null_to_empty
from ordermill.llm.task_files import RangeReader, RollingWriter
from ordermill.operators.skew import lookup
from ordermill.session import shuffle_partitions
from ordermill.sources.files import Location
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.workspace import staged

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_NO_URL = "about:blank"
_BATCH_BYTES = 2**22
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class ArchiveSettings:
    """Options for writing an archive.

    ``smallest_revisit`` is the minimum payload size, in bytes, at which a revisit record is
    cheaper than storing a duplicate.
    """

    smallest_revisit: int = 100
    file_bytes: int = 10**9
    compression_level: int = 3
    index_block_lines: int = 1000


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write and index one WARC record per ``(page_id, url, html)`` row in a new folder.

    Payloads are deduplicated: the page with the lowest id gets a response record, and the others
    get revisit records that refer to it. Null HTML becomes an empty payload, and a null or empty
    URL is recorded as ``about:blank``. Duplicate rows each get a record, and rows that tie for the
    lowest id are all responses. A page with a null id is never a revisit target. Extra columns are
    ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    canonical_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    )
    originals = (
        hashed_pages.where(F.length("payload") >= settings.smallest_revisit)
        .groupBy("digest")
        .agg(canonical_page.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_records, str(target / "records"), date, settings)
    with staged(spark, originals) as originals:
        index_lines = map_batches(
            lookup(hashed_pages, originals, "digest", "left"),
            write_partition,
            "line string",
        )
        # Sorting evaluates its input twice, so stage the lines to write the records only once.
        with staged(spark, index_lines) as index_lines:
            write_index(index_lines, str(target / "index"), settings.index_block_lines)


def fetch_pages(queries: DataFrame, folder: str) -> DataFrame:
    """Fetch captures for each distinct ``(url, page_id)``; see ``fetch_prefixes`` for the schema."""
    return fetch_prefixes(
        _build_prefixes(queries.select("url", "page_id"), _page_prefix), folder
    )


def fetch_urls(queries: DataFrame, folder: str) -> DataFrame:
    """Fetch all captures for each distinct ``url``, matching on its canonical SURT key."""
    return fetch_prefixes(_build_prefixes(queries.select("url"), _url_prefix), folder)


def fetch_prefixes(queries: DataFrame, folder: str) -> DataFrame:
    """Fetch captures whose key starts with a ``prefix``, such as ``org,example)`` for a whole host.

    Each row has the record's ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and full ``payload``. A revisit's payload is read from the response it refers
    to. A digest mismatch fails the job. Prefixes are sorted so that each task reads only a few
    index blocks.
    """
    spark = queries.sparkSession
    source = str(Location(spark, folder))
    shards = list_shards(spark, f"{source}/index")
    # Prefixes are tiny compared to their results, so don't coalesce partitions by input size.
    prefixes = queries.select("prefix").repartitionByRange(
        shuffle_partitions(spark), "prefix"
    )
    read_partition = partial(
        _read_captures, source, spark.sparkContext.broadcast(shards)
    )
    sorted_prefixes = prefixes.distinct().sortWithinPartitions("prefix")
    return map_batches(
        sorted_prefixes, read_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def _target_uri(url: str | None) -> str:
    return percent_encode_url((url or "").strip() or _NO_URL)


def _url_prefix(url: str | None) -> str:
    return f"{to_surt_key(_target_uri(url))} "


def _page_prefix(url: str | None, page_id: int | None) -> str:
    return f"{_url_prefix(url)}{'-' if page_id is None else page_id} "


def _build_prefixes(queries: DataFrame, prefix_fn: Callable[..., str]) -> DataFrame:
    def to_prefix_batches(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            prefixes = map(prefix_fn, *(column.to_pylist() for column in batch.columns))
            yield pa.record_batch(
                {"prefix": pa.array(sorted(set(prefixes)), pa.string())}
            )

    return map_batches(queries, to_prefix_batches, "prefix string")


def _write_records(
    folder: str, date: str, settings: ArchiveSettings, batches: RecordBatches
) -> RecordBatches:
    with closing(RollingWriter(folder, ".warc.gz", settings.file_bytes)) as writer:
        for chunk in split_batches(batches, "payload"):
            index_lines = []
            for page in chunk.to_pylist():
                record = warc.pack_record(
                    *_build_record(page, date), settings.compression_level
                )
                location = json.dumps(writer.append(record))
                index_lines.append(
                    _page_prefix(page["url"], page["page_id"]) + location
                )
            yield pa.record_batch({"line": index_lines})


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    def build_response_id(response: dict) -> str:
        # The id is deterministic so that a revisit can refer to a response written by another task.
        name = f"{_target_uri(response['url'])} {response['page_id']} {date} {page['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    original = page["original"]
    http_header = warc.build_http_header(len(page["payload"]))
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_response_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Profile": warc.REVISIT_PROFILE,
        "WARC-Refers-To": build_response_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _read_captures(
    folder: str, shards: Broadcast, batches: RecordBatches
) -> RecordBatches:
    archive = _ArchiveReader(folder, shards.value)
    buffer = []
    buffered_bytes = 0
    for prefix in (
        prefix for batch in batches for prefix in batch["prefix"].to_pylist()
    ):
        for capture in archive.captures(prefix):
            buffer.append(capture)
            buffered_bytes += len(capture["payload"])
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, _CAPTURE_SCHEMA)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CAPTURE_SCHEMA)


class _ArchiveReader:
    def __init__(self, folder: str, shards: list[tuple[str, str]]):
        self._index = IndexReader(f"{folder}/index", shards)
        self._files = RangeReader(f"{folder}/records")
        self._revisited = lru_cache(8)(self._find_response)

    def captures(self, prefix: str) -> Iterator[dict]:
        for fields, payload in self._records(prefix):
            page_id, refers_to = (
                int(fields[name]) if name in fields else None
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            expected_digest = fields["WARC-Payload-Digest"]
            if fields["WARC-Type"] == "revisit":
                payload = self._revisited(
                    fields["WARC-Refers-To-Target-URI"], refers_to, expected_digest
                )
            digest = hashlib.sha256(payload).hexdigest()
            if expected_digest != f"sha256:{digest}":
                raise ValueError(
                    f"the payload of page {page_id} does not match its digest"
                )
            values = page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to
            yield dict(zip(_CAPTURE_SCHEMA.names, (*values, digest, payload)))

    def _records(self, prefix: str) -> Iterator[tuple[dict[str, str], bytes]]:
        for line in self._index.lines(prefix):
            location = json.loads(line.split(" ", 2)[2])
            fields, block = warc.unpack_record(self._files.read(*location))
            yield fields, warc.extract_http_payload(block)

    def _find_response(self, url: str, page_id: int, digest: str) -> bytes:
        for fields, payload in self._records(_page_prefix(url, page_id)):
            if (
                fields["WARC-Type"] == "response"
                and fields["WARC-Payload-Digest"] == digest
            ):
                return payload
        raise ValueError(f"page {page_id} is revisited, but its response is missing")
