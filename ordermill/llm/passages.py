"""Encode texts as term IDs and represent their passages as a sparse TF-IDF matrix."""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import (
    Words,
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
    build_binary_array,
    split_words,
)

# Term IDs for padding, out-of-vocabulary words and the first vocabulary entry.
BLANK, UNKNOWN, FIRST_TERM = 0, 1, 2

_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Non-ASCII separators such as spaces, quotation marks and dashes.
_OTHER_SEPARATOR = r"[\x{85}\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"

_CACHE_BLOCK_ROWS = 1024


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words on whitespace and punctuation."""
    data, offsets = flatten_binary_array(
        pc.replace_substring_regex(texts, _OTHER_SEPARATOR, " ")
    )
    normalized = np.frombuffer(data.tobytes().translate(_FOLD_ASCII), np.uint8)
    words = split_words(build_binary_array(normalized, offsets).view(pa.string()))
    return replace(words, vocabulary=pc.utf8_lower(words.vocabulary))


def term_id_dtype(vocabulary: pa.Array) -> np.dtype:
    return np.min_scalar_type(len(vocabulary) + FIRST_TERM)


def encode_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of term IDs, one per word, and each text's offsets into it."""
    words = split_normalized_words(texts)
    vocab_idx = (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(UNKNOWN - FIRST_TERM)
        .to_numpy()
    )
    return (vocab_idx + FIRST_TERM).astype(term_id_dtype(vocabulary)).take(
        words.ids
    ), words.bounds


@dataclass(frozen=True)
class Passages:
    """Fixed-length passages, one per row of ``terms``. In-vocabulary terms are deduplicated per row."""

    terms: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def cut(cls, term_ids: np.ndarray, offsets: np.ndarray, width: int) -> "Passages":
        terms, row_offsets = _to_padded_rows(term_ids, np.diff(offsets), width, BLANK)
        terms.sort(axis=1)
        terms[:, 1:][
            (terms[:, 1:] == terms[:, :-1]) & (terms[:, 1:] >= FIRST_TERM)
        ] = BLANK
        text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(row_offsets))
        return cls(
            terms, text_idx, (np.arange(len(text_idx)) - row_offsets[text_idx]) * width
        )

    def squared_norms(self, idf: np.ndarray) -> np.ndarray:
        return np.square(idf).take(self.terms).sum(axis=1)

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term incidence matrix by a matrix with one row per term."""
        return _sum_rows_by_index(term_matrix, self.terms)

    def transposed_times(self, passage_matrix: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the transposed incidence matrix (in-vocabulary terms only) by a per-passage matrix."""
        width = self.terms.shape[1]
        counts = np.bincount(self.terms.ravel(), minlength=n_terms)
        term_order = np.argsort(self.terms.ravel(), kind="stable")
        postings = term_order[counts[:FIRST_TERM].sum() :] // width
        counts[:FIRST_TERM] = 0
        # Tree reduction: sum each term's postings in fixed-width groups until one sum remains.
        product = np.zeros((n_terms, passage_matrix.shape[1]), passage_matrix.dtype)
        terms = np.flatnonzero(counts)
        sums = passage_matrix
        counts = counts[counts > 0]
        while len(terms):
            rows, offsets = _to_padded_rows(postings, counts, width, len(sums))
            sums = _sum_rows_by_index(np.pad(sums, ((0, 1), (0, 0))), rows)
            counts = np.diff(offsets)
            is_reduced = counts == 1
            product[terms[is_reduced]] = sums[offsets[:-1][is_reduced]]
            terms = terms[~is_reduced]
            counts = counts[~is_reduced]
            postings = concat_ranges(offsets[:-1][~is_reduced], counts)
        return product


def _to_padded_rows(
    values: np.ndarray, lengths: np.ndarray, width: int, pad_value: int
) -> tuple:
    """Split each flattened list into padded fixed-width rows. Return the rows and row offsets."""
    row_offsets = lengths_to_offsets(-(-lengths // width))
    padded = np.full(row_offsets[-1] * width, pad_value, values.dtype)
    padded[concat_ranges(row_offsets[:-1] * width, lengths)] = values
    return padded.reshape(-1, width), row_offsets


def _sum_rows_by_index(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, gather and sum the corresponding rows of ``matrix``."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    ones = np.ones(indices.shape[1], matrix.dtype)
    step = max(1, _CACHE_BLOCK_ROWS // indices.shape[1])
    for start in range(0, len(indices), step):
        gathered = matrix.take(indices[start : start + step].T, axis=0)
        np.dot(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + step].reshape(-1),
        )
    return sums
