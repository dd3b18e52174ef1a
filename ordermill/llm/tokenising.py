"""Encode full texts as token ids with the ``tokenizers`` library.

A byte-level BPE never merges across the boundaries of its split pattern. Texts are therefore
pre-split at positions guaranteed to be such boundaries, and each distinct piece is encoded once.
This gives the same ids as encoding the full text, at a fraction of the cost. Other tokenizers
receive the texts unsplit.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    lengths_to_offsets,
    flatten_binary_array,
    build_binary_array,
)

_REMEMBERED_PIECES = 500_000
_PIECES_PER_CALL = 1000


class TextEncoder:
    """Encodes text without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_presplitting(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        if not self._may_cut:
            ids = self._ids(texts.fill_null("").to_pylist(), is_pretokenized=False)
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = build_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(self._encode_pieces(pieces.dictionary), pa.large_binary())
        ids, piece_offsets = flatten_binary_array(encoded.take(pieces.indices))
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode_pieces(self, distinct: pa.Array) -> list[bytes]:
        if len(self._known) > _REMEMBERED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            for _ in range(len(self._known) - _REMEMBERED_PIECES // 2):
                self._known.popitem()
        pieces = distinct.to_numpy(zero_copy_only=False).tolist()
        uncached = [piece for piece in pieces if piece not in self._known]
        for start in range(0, len(uncached), _PIECES_PER_CALL):
            batch = uncached[start : start + _PIECES_PER_CALL]
            (ids,) = self._ids([list(map(bytes.decode, batch))], is_pretokenized=True)
            token_offsets = lengths_to_offsets(self._token_bytes[ids])
            offsets = np.searchsorted(
                token_offsets, lengths_to_offsets(list(map(len, batch)))
            )
            self._known.update(
                zip(
                    batch,
                    build_binary_array(ids, offsets).to_numpy(zero_copy_only=False),
                )
            )
        return list(map(self._known.__getitem__, pieces))

    def _ids(self, inputs: list, is_pretokenized: bool) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> TextEncoder:
    """Return this Python worker's shared encoder, so its piece cache is reused across tasks."""
    return TextEncoder(tokenizer_json)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark whitespace after a visible character, and a comma or full stop after a letter (a-z)."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current = data[2:]
    previous = data[1:-1]
    lead_byte = data[:-2]
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary[2:-1] = ((current == ord(" ")) | (current == ord("\n"))) & after_visible
    is_boundary[2:-1] |= ((current == ord(",")) | (current == ord("."))) & after_letter
    return is_boundary


def _supports_presplitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    has_word_markers = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    added_tokens_are_safe = all(
        token["content"].isascii()
        and not set(token["content"]) & set(" \n,.")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not (model.get("dropout") or has_word_markers)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and added_tokens_are_safe
    )
