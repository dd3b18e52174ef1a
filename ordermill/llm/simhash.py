"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_digest

from ordermill.llm.hamming import find_hamming_edges
from ordermill.llm.rows import document_key, null_to_empty, pack_columns, unpack_columns
from ordermill.operators.components import connected_components
from ordermill.operators.skew import lookup
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.workspace import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the lowest id in the connected component. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost. Null and empty texts have fingerprint
    0 and are linked as usual. Duplicate rows are preserved. ``component_id`` is null only if every
    id in the component is null. Other columns are ignored.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    members = lookup(
        fingerprints.select("doc_id", "fingerprint"), groups, "fingerprint", "left"
    )
    component_id = F.coalesce("first.doc_id", "doc_id")
    return members.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    members = lookup(fingerprints, groups, "fingerprint", "inner")
    dedup_keys = members.groupBy(
        "key", (F.col("key") == F.col("first.key")).alias("stays")
    ).count()
    dedup_keys = materialise(
        dedup_keys.where(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    packed = pack_columns(docs, key=document_key())
    deduplicated = lookup(
        packed, dedup_keys.select("key"), "key", "left_anti", sized_by=fingerprints
    )
    tied_keys = dedup_keys.where("stays").select("key")
    if not tied_keys.isEmpty():
        tied_rows = lookup(
            packed, materialise(tied_keys), "key", "left_semi", sized_by=fingerprints
        )
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["key"]))
    return unpack_columns(deduplicated)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and, for each fingerprint in a group, its canonical row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = materialise(_compute_fingerprints(docs, shingle_words))
    counts = materialise(fingerprints.groupBy("fingerprint").count())
    components = connected_components(find_hamming_edges(counts, max_distance)).toDF(
        "fingerprint", "root"
    )
    roots = counts.where(F.col("count") > 1).join(components, "fingerprint", "full")
    root = F.coalesce("root", "fingerprint").alias("root")
    roots = materialise(roots.select("fingerprint", root))
    canonical = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    )
    canonical_docs = (
        lookup(fingerprints, roots, "fingerprint", "inner")
        .groupBy("root")
        .agg(canonical.alias("first"))
    )
    return fingerprints, materialise(
        lookup(roots, materialise(canonical_docs), "root", "inner").drop("root")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    text = null_to_empty("text").cast("binary")
    keyed_docs = docs.select("doc_id", document_key().alias("key"), text.alias("text"))
    schema = StructType(
        [*keyed_docs.drop("text").schema, StructField("fingerprint", LongType())]
    )
    return map_batches(keyed_docs, partial(_fingerprint_batches, shingle_words), schema)


def _fingerprint_batches(shingle_words: int, batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )
