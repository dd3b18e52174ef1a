"""A two-level index of web captures, supporting URL lookups with a few range reads.

Each capture is a line prefixed with its URL's SURT key. Lines are sorted and stored in shards of
independently compressed blocks. Each shard has a sidecar directory file: a sparse index of every
block's first line and byte range. A lookup binary-searches the shard list, then the shard's
directory, and reads and decompresses only the blocks that may contain a match.
"""

import gzip
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.task_files import RangeReader, create, new_file_name
from ordermill.sources.shipping import RecordBatches, map_batches

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)", re.ASCII
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))


def percent_encode_url(url: str) -> str:
    """Percent-encode all characters in a URL except visible ASCII."""
    return quote(url, _VISIBLE_ASCII)


def to_surt_key(url: str | None) -> str:
    """Convert a URL to a SURT key, so pages from a site and its subdomains sort together.

    ``https://www.Example.org:443/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``. Any string is
    accepted, and a null URL is treated as an empty string.
    """
    scheme, authority, path, query = _URL.match(
        percent_encode_url((url or "").strip()).lower()
    ).groups()
    host, port = re.fullmatch(r"(.*?)(?::(\d*))?", authority).groups()
    labels = host.strip(".").removeprefix("www.").split(".")
    surt_host = host if labels[-1].isdigit() else ",".join(reversed(labels))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{surt_host}{port}){path or '/'}{query}"


def write_index(lines: DataFrame, folder: str, block_lines: int) -> None:
    """Index the ASCII column ``line``. The shard list is written last and commits the index."""
    sorted_lines = (
        lines.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    write_shard = partial(_write_shard, folder, block_lines)
    map_batches(sorted_lines, write_shard, "first string, name string").write.parquet(
        f"{folder}/shards"
    )


def list_shards(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return sorted ``(first line, name)`` pairs for shards, at most one per shuffle partition."""
    return sorted(map(tuple, spark.read.parquet(f"{folder}/shards").collect()))


class IndexReader:
    """Searches an index from within a task, with LRU caches for directories and blocks."""

    def __init__(self, folder: str, shards: list[tuple[str, str]]):
        self._files = RangeReader(folder)
        self._shards = shards
        self._directory = lru_cache(16)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield all lines that start with ``prefix``, in sorted order."""
        for _, shard in _find_entries_for_prefix(self._shards, prefix):
            for _, offset, length in _find_entries_for_prefix(
                self._directory(shard), prefix
            ):
                block = self._block(shard, offset, length)
                yield from block[
                    bisect_left(block, prefix) : bisect_left(
                        block, _prefix_upper_bound(prefix)
                    )
                ]

    def _read_directory(self, shard: str) -> list[tuple[str, int, int]]:
        return [
            tuple(entry)
            for entry in json.loads(self._files.read(f"{shard}.directory.json"))
        ]

    def _read_block(self, shard: str, offset: int, length: int) -> list[str]:
        block = self._files.read(f"{shard}.lines.gz", offset, length)
        return gzip.decompress(block).decode().splitlines()


def _find_entries_for_prefix(entries: list[tuple], prefix: str) -> list[tuple]:
    """Return entries that may contain a ``prefix`` match. Entries must be sorted by first line."""
    start = max(0, bisect_left(entries, (prefix,)) - 1)
    return entries[start : bisect_left(entries, (_prefix_upper_bound(prefix),))]


def _prefix_upper_bound(prefix: str) -> str:
    return prefix + "\x80"


def _write_shard(
    folder: str, block_lines: int, batches: RecordBatches
) -> RecordBatches:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    if (first_line := next(lines, None)) is None:
        return
    lines = chain([first_line], lines)
    name = new_file_name()
    directory = []
    offset = 0
    with create(folder, f"{name}.lines.gz") as shard:
        while block := list(islice(lines, block_lines)):
            length = shard.write(
                gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
            )
            directory.append((block[0], offset, length))
            offset += length
    with create(folder, f"{name}.directory.json") as file:
        file.write(json.dumps(directory).encode())
    yield pa.record_batch({"first": [first_line], "name": [name]})
