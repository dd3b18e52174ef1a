"""End-to-end queries that run the text operators on a directory of tables (see ``corpus``).

Each query takes ``(spark, data_dir)``. Queries that write files use a new directory under
``spark.checkpoint.dir`` and return results read back from those files. Where all or part of a
result can be expressed in SQL, the function is followed by a DuckDB ``*_SQL`` reference query that
the tests compare it against.
"""

import os
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import mixing, quality, sharding
from ordermill.llm.corpus import read_table
from ordermill.llm.decontamination import find_leaks
from ordermill.llm.html_text import with_main_text
from ordermill.llm.repeated_passages import find_repeated_spans
from ordermill.llm.rows import null_to_empty
from ordermill.llm.simhash import find_near_duplicate_groups
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.web_archive import fetch_pages, write_archive
from ordermill.sources.workspace import new_work_dir

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the evidence for the match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding a shard."""
    text_bytes = null_to_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key("doc_id", SHARDS + 1)
    return sharding.assign_shards(docs, SHARDS).withColumn("grown_shard", new_shard)


def build_source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[mixing.Source, float] | None = None,
) -> DataFrame:
    """Assign documents a training order until the sources can no longer satisfy ``weights``.

    By default each source is weighted by its document count, so every document gets a position.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(
        docs, mixing.count_docs_by_source(docs) if weights is None else weights
    )


def build_token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_work_dir(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated cutoff."""
    docs = read_table(spark, data_dir, "documents")
    assessed = quality.calibrate_and_assess(docs, read_table(spark, data_dir, "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "severity", "worst_rule", "cutoff"]
    return assessed.select("doc_id", *metric_cols, *result_cols)


BASE_QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start,
           word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
                || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY count(five) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC, read them back through the index and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = new_work_dir(spark)
    write_archive(pages, output_dir, captured_at=datetime.now(timezone.utc))
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    captures = fetch_pages(pages, output_dir)
    return captures.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 100 AND page_id > original AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to
FROM originals
"""


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans covered by passages of at least 50 words shared between documents."""
    return find_repeated_spans(read_table(spark, data_dir, "documents"))
