from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pulseband.llm import queries, tokens
from pulseband.llm.range_coder import CorruptBlockError, decode_block, encode_block
from pulseband.llm.token_store import read_token_store, write_token_store
from pulseband.llm.tokens import Encoder, vocabulary_path
from pulseband.runtime import configured
from tests.llm.corpus import (
    crc32,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import collect_sorted

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"aBz.,!?:;' \n\t\xa0́İΣ1", "'s", "<|endoftext|>"])
).map("".join)


def as_list(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(vocabulary_path(queries.VOCABULARY_FILE)).read_text(),
        specials_as_text=False,
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=st.lists(st.none() | st.text() | EDGE_CASE_TEXTS))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.word_by_word
    assert list(
        map(as_list, encoder.encode(pa.array(texts, pa.string()), 1).to_pylist())
    ) == list(map(encode, texts))


def test_full_word_cache_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2_000)
    for text in [generate_text(seed % 3, 200) for seed in range(5)]:
        assert as_list(encoder.encode(pa.array([text]), 1)[0].as_py()) == encode(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces.\n\nAnd more"
    ids = Encoder(Path(path).read_text(), specials_as_text=False).encode(
        pa.array([text]), 7
    )
    assert as_list(ids[0].as_py()) == [*Tokenizer.from_file(path).encode(text).ids, 7]


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 1 << 19])
def test_block_encoding_round_trips(count, vocabulary_size):
    ids = (
        vocabulary_size - np.random.default_rng(count).zipf(1.2, count)
    ) % vocabulary_size
    assert decode_block(encode_block(ids, vocabulary_size)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    def bits_per_token(ids):
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(0)
    assert 6 < bits_per_token(rng.integers(64, size=200_000)) < 6.4
    assert bits_per_token(np.tile(rng.permutation(61), 3_000)) < 0.5
    # Each token in this cycle has many successors, so predicting the next one requires an order-2 context.
    assert bits_per_token(np.tile(rng.integers(64, size=601), 300)) < 2


def test_detects_corruption_anywhere_in_block():
    block = encode_block(np.arange(100), 100)
    # Corrupt the block by flipping one bit in each byte in turn, and by truncating it.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-4], block[:9]]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_store_round_trips_rows_in_order_across_shards_and_blocks(
    spark, vocabulary, encode, tmp_path
):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 90)) for doc_id in range(40, 0, -1)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            make_documents_df(spark, rows), str(tmp_path), vocabulary, block_ids=1_000
        )
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        expected.append((doc_id, start, len(ids := encode(text)), ids))
        start += len(ids)
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [(*row[:3], as_list(row.ids)) for row in stored_rows] == expected

    blocks = pa.concat_tables(
        pq.read_table(file) for file in sorted(tmp_path.glob("blocks/part-*"))
    )
    assert sum(blocks["doc_ids"].to_pylist(), []) == [row[0] for row in expected]
    assert len(blocks) > len(blocks["shard"].unique()) > 1
    subset_df = read_token_store(spark, str(tmp_path), doc_ids=(3, 20))
    assert collect_sorted(subset_df, "doc_id", "start") == [
        row[:2] for row in expected if row[0] in range(3, 21)
    ]


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, vocabulary, tmp_path
):
    write_token_store(make_documents_df(spark, []), str(tmp_path), vocabulary)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), vocabulary
        )


def test_range_coded_tokens_query_matches_reference_tokenization(
    spark, small_dir, encode
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = list(map(encode, docs["text"]))
    expected = zip(
        docs["doc_id"], np.cumsum([0, *map(len, ids)]), map(len, ids), map(crc32, ids)
    )
    assert collect_sorted(queries.range_coded_tokens(spark, small_dir)) == list(
        expected
    )
