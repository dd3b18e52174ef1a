import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ordermill.llm import queries, rans, tokenising
from ordermill.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import documents, prose, with_conflicting_columns
from tests.support import to_multiset, read_rows

FRAGMENTS = [*" \n\t\r,.'!asdA1é \u0085 　ß漢😀\x00\x1c", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer) -> tokenising.TextEncoder:
    return tokenising.TextEncoder(tokenizer.to_str())


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_each(encoder: tokenising.TextEncoder, texts: list) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_text_splitting_preserves_token_ids(tokenizer, encoder, texts):
    assert encode_each(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenising, "_REMEMBERED_PIECES", 50)
    for seed in range(4):
        assert encode_each(encoder, [prose(4000, seed)]) == [
            get_token_ids(tokenizer, prose(4000, seed))
        ]


def test_other_tokenizer_type_falls_back_to_unsplit_text():
    word_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["Hello,  World.\nAgain", None]
    actual = encode_each(tokenising.TextEncoder(word_tokenizer.to_str()), texts)
    assert actual == [get_token_ids(word_tokenizer, text) for text in texts]


@pytest.mark.parametrize("count", [0, 1, 511, 1025, 300_000])
@pytest.mark.parametrize("alphabet", [1, 3, 70_000])
def test_rans_round_trips_and_compresses_near_entropy(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = rans.FrequencyTable.from_counts(counts)
    states, words = rans.encode(symbols, table)
    assert np.array_equal(rans.decode(states, words, count, table), symbols)
    assert 8 * words.nbytes <= 1.02 * -np.log2(counts[symbols] / max(1, count)).sum()


def test_token_files_contain_all_documents_in_order(
    spark, as_if_large, tmp_path, tokenizer, tokenizer_file
):
    rows = [(n * 7 % 200, prose(n, n)) for n in range(200)]
    rows += [(None, "no id"), (-3, None), (300, ""), (302, prose(90_000, 0))]
    rows += [(301, "twice!")] * 2
    output_dir = str(tmp_path / "tokens")
    docs = with_conflicting_columns(documents(spark, rows), "tie", "start")
    write_token_files(
        docs, output_dir, tokenizer_file, block_tokens=2000, file_bytes=8000
    )
    # Simulate an orphan file left by a failed task attempt.
    Path(output_dir, "blocks", "000000-lost-00000.rans").write_bytes(b"half a block")

    expected, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        token_ids = np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), token_ids.tobytes()))
        offset += len(token_ids)
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(expected)
    docs_in_range = read_token_files(
        spark, output_dir, first=expected[50][1] + 1, last=expected[52][1]
    )
    assert to_multiset(docs_in_range) == to_multiset(expected[50:53])
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_file)


def test_corrupt_block_raises_checksum_error(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, [(1, prose(500, 1))]), str(tmp_path), tokenizer_file
    )
    (file,) = tmp_path.glob("blocks/*.rans")
    content = bytearray(file.read_bytes())
    # Simulate corruption by flipping one bit.
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, tmp_path, tokenizer_file):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_build_token_stream_query(spark, small_shop, tokenizer):
    expected, offset = [], 0
    for row in sorted(
        read_rows(small_shop, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*get_token_ids(tokenizer, row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(queries.build_token_stream(spark, small_shop)) == to_multiset(
        expected
    )
