"""Exact passage deduplication across documents using a sparse suffix array.

Only suffixes at minimiser positions are selected, about one in twenty (see ``suffixes``). Suffixes
whose seed occurs in a single document are dropped, and the rest are deduplicated by context, so the
cost of a passage is independent of its number of copies. The suffixes are then sorted, adjacent
ones are compared, and matches are extended left and right. Every shared passage of at least the
minimum length is found in full.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import split_batches, align_batches_to_groups
from ordermill.llm.rows import WORD_PATTERN, pack_columns, unpack_columns
from ordermill.llm.suffixes import WORD_CODE_DTYPE, extend_matches, select_suffixes
from ordermill.operators.skew import lookup, prefilter_by_hash
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.workspace import materialise, staged

_OCCURRENCES = "doc_id long, version int, position int, seed long, context long"
_SUFFIXES = "seed long, context long, first_doc long, last_doc long, before binary, after binary"
_MATCHES = "context long, start long, end long, first_doc long"
_BANDS_PER_CUT = 4


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. ``seed_group`` caps the distinct suffixes per seed compared in memory."""

    min_words: int = 50
    seed_words: int = 10
    seed_group: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must be positive and less than min_words")


def find_repeated_spans(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the spans of each document covered by passages that also occur in another document.

    Each row has ``doc_id``, the zero-based word range [``start_word``, ``end_word``), and
    ``first_doc_id``, the lowest id of a document containing any part of the span. ``is_copy`` is
    false when this document is the first. Words are split on ASCII whitespace and compared exactly.

    Null and short texts have no spans. Rows with the same id count as one document and don't match
    each other, and duplicate rows are reported once. Rows with a null id are skipped, and other
    columns are ignored.
    """
    return _find_spans(docs, config).drop("version")


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove each shared passage from ``text`` in all but the first document that contains it.

    All rows are kept, even if their text becomes empty. Other columns are unchanged.
    """
    word_range = F.struct("start_word", "end_word")
    duplicate_spans = _find_spans(docs, config).where("is_copy")
    removals = duplicate_spans.groupBy(F.struct("doc_id", "version").alias("key"))
    removals = materialise(removals.agg(F.collect_list(word_range).alias("cuts")))
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_version())
    joined = lookup(
        pack_columns(docs, key=join_key, text=F.col("text")), removals, "key", "left"
    )

    def should_keep_word(_: Column, index: Column) -> Column:
        return ~F.exists(
            "cuts",
            lambda span: (span["start_word"] <= index) & (index < span["end_word"]),
        )

    words = F.regexp_extract_all("text", F.lit(rf"\s*{WORD_PATTERN}\s*"), 0)
    text = F.when(F.col("cuts").isNull(), F.col("text"))
    text = text.otherwise(F.concat_ws("", F.filter(words, should_keep_word)))
    return unpack_columns(joined.withColumn("text", text), "text")


def _text_version() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.hash("text").alias("version")


def _find_spans(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), _text_version(), "text").dropna()
    occurrences = _find_shared_occurrences(texts, config)
    suffixes = materialise(_distinct_suffixes(texts, occurrences, config))
    # Deduplicate the matches, since duplicate input rows can each emit the same suffix.
    matches = materialise(
        _find_matches(suffixes, config, _band_widths(config)).distinct()
    )
    spans = lookup(occurrences, matches, "context", "inner").select(
        "doc_id",
        "version",
        (F.col("position") + F.col("start")).alias("start"),
        (F.col("position") + F.col("end")).alias("end"),
        "first_doc",
        (F.col("first_doc") < F.col("doc_id")).alias("is_copy"),
    )
    return _merge_spans(spans)


def _find_shared_occurrences(
    texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the occurrences of selected suffixes whose seed appears in multiple documents."""
    occurrences = map_batches(
        texts, partial(_extract_occurrences, config), _OCCURRENCES
    )
    with staged(texts.sparkSession, occurrences) as occurrences:
        seeds = occurrences.groupBy("seed").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared")
        )
        seeds = materialise(seeds.where("shared").select("seed"))
        return materialise(lookup(occurrences, seeds, "seed", "left_semi").drop("seed"))


def _distinct_suffixes(
    texts: DataFrame, occurrences: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Extract the words of each distinct context from the first document that contains it."""
    contexts = occurrences.groupBy("context").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc")
    )
    context_list = F.collect_list(F.struct("context", "last_doc")).alias("wanted")
    contexts_by_doc = materialise(contexts.groupBy("doc_id").agg(context_list))
    candidate_docs = prefilter_by_hash(texts, F.col("doc_id"), contexts_by_doc)
    joined = lookup(candidate_docs, contexts_by_doc, "doc_id", "inner", sized_by=texts)
    return map_batches(joined, partial(_extract_contexts, config), _SUFFIXES)


def _find_matches(
    suffixes: DataFrame, config: PassageSearchConfig, band_widths: list[int]
) -> DataFrame:
    """Compare suffixes that share a seed, splitting skewed seeds into bands, widest first."""
    if not band_widths:
        return _match_by_seed(suffixes, config)
    seed_counts = suffixes.groupBy("seed").count()
    skewed_seeds = materialise(
        seed_counts.where(F.col("count") > config.seed_group).select("seed")
    )
    if skewed_seeds.isEmpty():
        return _match_by_seed(suffixes, config)
    matches = _match_by_seed(
        lookup(suffixes, skewed_seeds, "seed", "left_anti"), config
    )
    skewed_suffixes = lookup(suffixes, skewed_seeds, "seed", "left_semi")
    return matches.unionByName(
        _match_skewed_seeds(skewed_suffixes, config, band_widths)
    )


def _match_by_seed(suffixes: DataFrame, config: PassageSearchConfig) -> DataFrame:
    suffix_array = suffixes.repartition("seed").sortWithinPartitions("seed", "after")
    return map_batches(suffix_array, partial(_compare_neighbours, config), _MATCHES)


def _match_skewed_seeds(
    suffixes: DataFrame, config: PassageSearchConfig, band_widths: list[int]
) -> DataFrame:
    """Match seeds with too many contexts for one task by repartitioning on longer seeds.

    The result is unchanged. Bands inside a common passage are identical and get deduplicated, and
    bands well outside it get distinct seeds. Only bands that cross a passage boundary stay skewed
    and are split again. A single-window band is its own seed, so the last width leaves no skew.
    """
    bands = materialise(_split_into_bands(suffixes, config, band_widths[0]))
    distinct_bands = bands.groupBy(
        F.col("band").alias("context"), "seed", "before", "after"
    ).agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
    matches = _find_matches(materialise(distinct_bands), config, band_widths[1:])
    matches = materialise(matches.withColumnRenamed("context", "band"))
    return lookup(bands.select("context", "band"), matches, "band", "inner").drop(
        "band"
    )


def _split_into_bands(
    suffixes: DataFrame, config: PassageSearchConfig, width: int
) -> DataFrame:
    """Split each context into bands of up to ``width`` consecutive windows.

    A band holds the words covered by any of its windows. Its seed is the words common to all
    windows in its offset range from the suffix, so identical windows still share a seed.
    """
    word_bytes = WORD_CODE_DTYPE.itemsize
    max_offset = config.min_words - config.seed_words

    def take_before(count: Column) -> Column:
        skipped_bytes = F.greatest(F.length("before") - count * word_bytes, F.lit(0))
        return F.substr("before", skipped_bytes + 1).alias("before")

    def take_after(count: Column) -> Column:
        return F.substr("after", F.lit(1), count * word_bytes).alias("after")

    # A window is identified by its offset: the number of its words that precede the suffix.
    first_band = F.floor(
        (config.min_words - F.length("after") / word_bytes) / width
    ).cast("int")
    last_band = F.floor(F.length("before") / word_bytes / width).cast("int")
    low_offset = F.col("number") * width
    high_offset = F.least(low_offset + width - 1, F.lit(max_offset))
    bands = suffixes.withColumn(
        "number", F.explode(F.sequence(first_band, last_band))
    ).select(
        F.xxhash64(
            "seed",
            "number",
            take_before(low_offset),
            take_after(config.min_words - high_offset),
        ).alias("seed"),
        "context",
        "first_doc",
        "last_doc",
        take_before(high_offset),
        take_after(config.min_words - low_offset),
    )
    return bands.withColumn("band", F.xxhash64("seed", "before", "after"))


def _band_widths(config: PassageSearchConfig) -> list[int]:
    """Return the band widths, measured in windows, in descending order down to 1."""
    widths = [1]
    while widths[0] * _BANDS_PER_CUT <= config.min_words - config.seed_words:
        widths.insert(0, widths[0] * _BANDS_PER_CUT)
    return widths


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    group_cols = ["doc_id", "version", "is_copy"]
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("start") > prev_max_end)
    numbered = flagged.withColumn("span", F.count_if("opens").over(window_spec))
    merged = numbered.groupBy(*group_cols, "span").agg(
        F.min("start").alias("start_word"),
        F.max("end").alias("end_word"),
        F.min("first_doc").alias("first_doc_id"),
    )
    return merged.select(
        "doc_id", "version", "start_word", "end_word", "first_doc_id", "is_copy"
    )


def _extract_occurrences(
    config: PassageSearchConfig, batches: RecordBatches
) -> RecordBatches:
    for chunk in split_batches(batches, "text"):
        suffixes = select_suffixes(chunk["text"], config.min_words, config.seed_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(suffixes.row),
                "version": chunk["version"].take(suffixes.row),
                "position": suffixes.position.astype(np.int32),
                "seed": suffixes.seed,
                "context": suffixes.context,
            }
        )


def _extract_contexts(
    config: PassageSearchConfig, batches: RecordBatches
) -> RecordBatches:
    for chunk in split_batches(batches, "text"):
        suffixes = select_suffixes(chunk["text"], config.min_words, config.seed_words)
        requests = chunk["wanted"].flatten()
        parent_idx = pc.list_parent_indices(chunk["wanted"])
        contexts = requests.field("context").to_numpy()
        _, suffix_idx, request_idx = np.intersect1d(
            suffixes.context, contexts, return_indices=True
        )
        yield pa.record_batch(
            {
                "seed": suffixes.seed[suffix_idx],
                "context": suffixes.context[suffix_idx],
                "first_doc": chunk["doc_id"].take(parent_idx.take(request_idx)),
                "last_doc": requests.field("last_doc").take(request_idx),
                "before": suffixes.words(
                    suffixes.start[suffix_idx], suffixes.at[suffix_idx]
                ),
                "after": suffixes.words(
                    suffixes.at[suffix_idx], suffixes.end[suffix_idx]
                ),
            }
        )


def _compare_neighbours(
    config: PassageSearchConfig, batches: RecordBatches
) -> RecordBatches:
    for batch in align_batches_to_groups(batches, "seed"):
        yield extend_matches(batch, config.min_words, config.seed_words)
