"""Detect verbatim or paraphrased benchmark items in training documents.

Documents and items are split into passages and embedded in a shared latent semantic space. Every
document passage is compared with the item passages by cosine similarity, in batches. Candidates are
then verified by longest common subsequence and answer matching on the surrounding text (see
``leak_checks``). No text is shuffled.

The vocabulary is limited to the benchmark, since other words cannot contribute to a passage's dot
product with an item. The vocabulary and latent space are broadcast, so a benchmark larger than
``block_bytes`` is searched one block at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ordermill.llm.batches import split_batches, build_binary_array
from ordermill.llm.latent_space import LatentSpace, TermReader, fit_latent_space
from ordermill.llm.leak_checks import ItemMatcher, LeakRules
from ordermill.llm.passages import (
    FIRST_TERM,
    Passages,
    split_normalized_words,
    encode_terms,
    term_id_dtype,
)
from ordermill.llm.rows import document_key, null_to_empty, pack_columns, unpack_columns
from ordermill.operators.skew import lookup
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.versioned import create_empty_df
from ordermill.sources.workspace import materialise, staged

_EVIDENCE_SCHEMA = (
    "coverage double, answer_found boolean, cosine double, near_word long"
)
_COSINE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    ``min_cosine`` is relative to the cosine similarity of an exact copy of the item in the latent
    space. Passages are searched in overlapping pairs.

    Below ``shortest_item`` words, a leak is indistinguishable from a chance match. Such a text is
    concatenated with its answer, and the item is skipped only if the result is still too short.
    """

    passage_words: int = 16
    rank: int = 256
    svd_passes: int = 1
    min_cosine: float = 0.3
    shortest_item: int = 5
    block_bytes: int = 2**16
    seed: int = 0
    rules: LeakRules = LeakRules()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per pair of document and leaked ``(item_id, text[, answer])`` benchmark item.

    Each row has ``doc_id``, ``item_id`` and the evidence for the best match: ``coverage``,
    ``answer_found``, ``cosine`` (the retrieval score) and ``near_word`` (the approximate word
    offset in the document).

    Matching ignores case and punctuation. Null or empty documents never match, nor do items with
    neither text nor answer. Each row of ``docs_df`` is searched in full and independently,
    regardless of its id, while benchmark items are deduplicated. Other columns are ignored. The
    result is empty if either input is empty.
    """
    schema = StructType.fromDDL(_EVIDENCE_SCHEMA)
    id_fields = docs_df.schema["doc_id"], benchmark_df.schema["item_id"]
    schema = StructType(
        [*(StructField(field.name, field.dataType) for field in id_fields), *schema]
    )
    leak_dfs = (
        _find_block_leaks(docs_df, items, config, schema)
        for items in _iter_item_blocks(benchmark_df, config)
    )
    return reduce(
        DataFrame.unionByName, leak_dfs, create_empty_df(docs_df.sparkSession, schema)
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return documents not flagged by ``find_leaks``, unchanged. Ids may be null or duplicated."""
    leaks_df = find_leaks(
        docs_df.select(document_key().alias("doc_id"), "text"), benchmark_df, config
    )
    leak_keys_df = materialise(leaks_df.select(F.col("doc_id").alias("key")).distinct())
    return unpack_columns(
        lookup(
            pack_columns(docs_df, key=document_key()), leak_keys_df, "key", "left_anti"
        )
    )


def _iter_item_blocks(
    benchmark_df: DataFrame, config: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    answer = null_to_empty("answer") if "answer" in benchmark_df.columns else F.lit("")
    items_df = benchmark_df.select(
        "item_id", null_to_empty("text").alias("text"), answer.alias("answer")
    )
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + 1)
        ).first()[0]
        or 0
    )
    n_blocks = -(-total_bytes // config.block_bytes)
    for block_id in range(n_blocks):
        table = (
            items_df.where(F.pmod(F.xxhash64("*"), n_blocks) == block_id)
            .distinct()
            .toArrow()
        )
        for batch in table.sort_by("text").combine_chunks().to_batches():
            n_words = np.diff(
                split_normalized_words(_concat_text_and_answer(batch)).bounds
            )
            meets_min_length = n_words >= max(1, config.shortest_item)
            if meets_min_length.any():
                yield batch.filter(meets_min_length)


def _concat_text_and_answer(items: pa.RecordBatch) -> pa.Array:
    return pc.binary_join_element_wise(items["text"], items["answer"], " ")


def _find_block_leaks(
    docs_df: DataFrame,
    items: pa.RecordBatch,
    config: LeakSearchConfig,
    schema: StructType,
) -> DataFrame:
    spark = docs_df.sparkSession
    query_texts = _concat_text_and_answer(items)
    vocabulary = split_normalized_words(query_texts).vocabulary.unique()
    queries = Passages.cut(*encode_terms(query_texts, vocabulary), config.passage_words)
    reader = TermReader(term_id_dtype(vocabulary), config.passage_words)

    encode = partial(_encode_term_batches, spark.sparkContext.broadcast(vocabulary))
    encoded_schema = StructType([schema["doc_id"], StructField("terms", BinaryType())])
    with staged(
        spark, map_batches(docs_df.select("doc_id", "text"), encode, encoded_schema)
    ) as corpus_df:
        n_terms = len(vocabulary) + FIRST_TERM
        svd_args = config.rank, config.svd_passes, config.seed
        space = fit_latent_space(
            corpus_df.select("terms"), reader, queries, n_terms, *svd_args
        )
        index = spark.sparkContext.broadcast(
            _ItemIndex(items, vocabulary, queries, space, config)
        )
        return materialise(
            map_batches(corpus_df, partial(_search, reader, index), schema)
        )


class _ItemIndex:
    """Search index over one block of benchmark items, broadcast to every task."""

    def __init__(
        self,
        items: pa.RecordBatch,
        vocabulary: pa.Array,
        queries: Passages,
        space: LatentSpace,
        config: LeakSearchConfig,
    ):
        self.item_ids = items["item_id"]
        self._space = space
        self._search = config
        self._texts, self._answers = (
            np.split(term_ids, offsets[1:-1])
            for term_ids, offsets in (
                encode_terms(items[name], vocabulary) for name in ("text", "answer")
            )
        )
        first_passages, vectors = space.embed(queries)
        self._item = queries.text[first_passages]
        self._offset = queries.first_word[first_passages]
        self._length = np.array(
            [len(t) + len(a) for t, a in zip(self._texts, self._answers)]
        )
        # Scale so that each query scores 1 against itself, however much the projection retains.
        squared_norms = np.maximum(np.square(vectors).sum(axis=1, keepdims=True), 1e-12)
        self._directions = np.ascontiguousarray((vectors / squared_norms).T)

    def check(self, item_idx: int) -> ItemMatcher:
        text = self._texts[item_idx].tolist()
        answer = self._answers[item_idx].tolist()
        config = self._search
        return ItemMatcher(
            text, answer, self._space.idf, config.rules, config.shortest_item
        )

    def candidates(self, passages: Passages) -> Iterator[tuple]:
        """Yield ``(doc_idx, item_idx, cosine, word_offset, start, end)`` for each candidate match.

        ``start`` and ``end`` bound the range of document words that the item may span.
        """
        first_passages, vectors = self._space.embed(passages)
        passage_words = self._search.passage_words
        batch_size = max(1, _COSINE_BATCH_SIZE // len(self._item))
        for batch_start in range(0, len(first_passages), batch_size):
            cosines = (
                vectors[batch_start : batch_start + batch_size] @ self._directions
            ).ravel()
            hits = np.flatnonzero(cosines >= self._search.min_cosine)
            row_idx, query_idx = np.divmod(hits, len(self._item))
            passage_idx = first_passages[batch_start + row_idx]
            item_idx = self._item[query_idx]
            item_offset = self._offset[query_idx]
            word_offset = passages.first_word[passage_idx]
            # Allow a paraphrase to be up to 1.5 times the length of the item.
            start = np.maximum(0, word_offset - passage_words - item_offset * 3 // 2)
            end = (
                word_offset
                + 2 * passage_words
                + (self._length[item_idx] - item_offset) * 3 // 2
            )
            columns = (
                passages.text[passage_idx],
                item_idx,
                cosines[hits],
                word_offset,
                start,
                end,
            )
            yield from zip(*(column.tolist() for column in columns))


def _encode_term_batches(
    vocabulary: Broadcast, batches: RecordBatches
) -> RecordBatches:
    for chunk in split_batches(batches, "text"):
        terms = build_binary_array(*encode_terms(chunk["text"], vocabulary.value))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "terms": terms})


def _search(
    reader: TermReader, shared: Broadcast, batches: RecordBatches
) -> RecordBatches:
    index = shared.value
    get_matcher = cache(index.check)
    for chunk, passages in reader.read(batches):
        doc_terms = [np.frombuffer(t, reader.kind) for t in chunk["terms"].to_pylist()]
        best_matches = {}
        for doc_idx, item_idx, cosine, word_offset, start, end in index.candidates(
            passages
        ):
            current_best = best_matches.get((doc_idx, item_idx), ())
            if current_best[:2] == (1.0, True):
                continue
            if leak := get_matcher(item_idx).leak_in(
                doc_terms[doc_idx][start:end].tolist()
            ):
                best_matches[doc_idx, item_idx] = max(
                    current_best, (*leak, round(min(cosine, 1.0), 3), word_offset)
                )
        if best_matches:
            doc_indices, item_indices = map(list, zip(*best_matches))
            evidence = map(pa.array, zip(*best_matches.values()))
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(doc_indices),
                    index.item_ids.take(item_indices),
                    *evidence,
                ],
                [
                    "doc_id",
                    "item_id",
                    "coverage",
                    "answer_found",
                    "cosine",
                    "near_word",
                ],
            )
