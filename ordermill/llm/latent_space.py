"""Latent semantic analysis of TF-IDF passages via distributed randomised SVD (Halko et al., 2011).

The matrix A has one L2-normalised row per corpus or query passage. It is never materialised: in
each pass, every task multiplies a tall-skinny matrix by its partial Gram matrix (its contribution
to A^T A), and the products are summed. The queries get the same total weight as the corpus, so the
retained components represent the queries and not just the most frequent corpus terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ordermill.llm.batches import split_batches, flatten_binary_array, tree_sum_arrays
from ordermill.llm.passages import BLANK, FIRST_TERM, UNKNOWN, Passages
from ordermill.sources.shipping import RecordBatches

_OVERSAMPLING = 16
_WORD_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights and the right singular vectors (``basis``, one row per term)."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Embed each pair of adjacent passages in a text. Single-passage texts are embedded as is.

        Returns the index of each pair's first passage and the projection of the pair's
        normalised TF-IDF vector.
        """
        vectors = passages.times(self.idf[:, None] * self.basis)
        squared_norms = passages.squared_norms(self.idf)
        is_boundary = np.diff(passages.text, prepend=-1, append=-1) != 0
        first_idx = np.flatnonzero(is_boundary[:-1] | ~is_boundary[1:])
        is_single = is_boundary[1:][first_idx]
        second_idx = first_idx + ~is_single
        norms = np.sqrt(
            (squared_norms[first_idx] + squared_norms[second_idx]) * (1 + is_single)
        ).astype(np.float32)
        embeddings = vectors.take(first_idx, axis=0)
        embeddings += vectors.take(second_idx, axis=0)
        embeddings /= norms[:, None]
        return first_idx, embeddings


@dataclass(frozen=True)
class TermReader:
    """Decodes the binary ``terms`` column into passages, in batches of bounded word count."""

    kind: np.dtype
    passage_words: int

    def read(self, batches: RecordBatches) -> Iterator[tuple[pa.RecordBatch, Passages]]:
        for chunk in split_batches(
            batches, "terms", _WORD_BATCH_SIZE * self.kind.itemsize
        ):
            data, offsets = flatten_binary_array(chunk["terms"])
            term_ids = data.view(self.kind)
            offsets = offsets // self.kind.itemsize
            yield chunk, Passages.cut(term_ids, offsets, self.passage_words)


def fit_latent_space(
    corpus: DataFrame,
    reader: TermReader,
    queries: Passages,
    n_terms: int,
    rank: int,
    passes: int,
    seed: int,
) -> LatentSpace:
    """Compute IDF in one pass over the corpus, then fit the basis in ``passes`` more passes."""
    counts = tree_sum_arrays(
        corpus, partial(_count_terms, reader, n_terms), np.zeros(n_terms + 1)
    )
    doc_freq, n_passages = counts[:-1], counts[-1]
    idf = np.log1p((1 + n_passages) / (1 + doc_freq)).astype(np.float32)
    # Words that appear in no query only affect a passage's norm, so give them the median IDF.
    idf[BLANK], idf[UNKNOWN] = 0, np.median(idf[FIRST_TERM:])

    def multiply_by_gram(subspace: np.ndarray) -> np.ndarray:
        shared = corpus.sparkSession.sparkContext.broadcast((idf, subspace))
        corpus_product = tree_sum_arrays(
            corpus,
            partial(_partial_gram_products, reader, shared),
            np.zeros(subspace.shape),
        )
        shared.destroy()
        query_product = _gram_product(queries, idf, subspace)
        return corpus_product / max(1, n_passages) + query_product / len(queries.terms)

    # Warm-start the power iteration on the queries alone, which needs no pass over the corpus.
    random_matrix = np.random.default_rng(seed).standard_normal(
        (n_terms, rank + _OVERSAMPLING)
    )
    sketch = _gram_product(queries, idf, _orthonormalize(random_matrix))
    for _ in range(passes):
        subspace = _orthonormalize(sketch)
        sketch = multiply_by_gram(subspace)

    # Factor the Nystrom approximation of A^T A, sketch @ pinv(subspace.T @ sketch) @ sketch.T,
    # to recover the right singular vectors of A.
    eigenvalues, eigenvectors = np.linalg.eigh(subspace.T @ sketch)
    above_tolerance = eigenvalues > eigenvalues[-1] * 1e-6
    factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    basis = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
    return LatentSpace(idf, np.ascontiguousarray(basis, np.float32))


def _orthonormalize(sketch: np.ndarray) -> np.ndarray:
    return np.pad(
        np.linalg.qr(sketch[FIRST_TERM:]).Q.astype(np.float32),
        ((FIRST_TERM, 0), (0, 0)),
    )


def _count_terms(
    reader: TermReader, n_terms: int, batches: RecordBatches
) -> Iterator[np.ndarray]:
    for _, passages in reader.read(batches):
        yield np.append(
            np.bincount(passages.terms.ravel(), minlength=n_terms), len(passages.terms)
        )


def _partial_gram_products(
    reader: TermReader, shared: Broadcast, batches: RecordBatches
) -> Iterator[np.ndarray]:
    for _, passages in reader.read(batches):
        yield _gram_product(passages, *shared.value)


def _gram_product(
    passages: Passages, idf: np.ndarray, subspace: np.ndarray
) -> np.ndarray:
    projected = passages.times(idf[:, None] * subspace)
    projected /= passages.squared_norms(idf)[:, None]
    return idf[:, None] * passages.transposed_times(projected, len(idf))
