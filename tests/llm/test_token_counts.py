import numpy as np
import pytest

from pulseband.llm import queries
from pulseband.llm.token_counts import to_arrow_uri, count_tokens, list_token_files
from tests.rows import make_df, collect_sorted

EOS_TOKEN_ID = 0x0107


def reference_token_spans(ids):
    ends = [
        i + 1
        for i, token in enumerate(ids)
        if token == EOS_TOKEN_ID or i == len(ids) - 1
    ]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (ordinal, start, end - start, ids[end - 1] == EOS_TOKEN_ID)
        for ordinal, (start, end) in spans
    ]


@pytest.mark.parametrize(("id_type", "block_ids"), [("<u2", 3), ("<u4", 1_000)])
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, id_type, block_ids
):
    files = {
        "mixed": np.random.default_rng(0)
        .choice([5, 6, 7, 8, EOS_TOKEN_ID], 2_000)
        .tolist(),
        "one long": [EOS_TOKEN_ID, *[9] * 2_500, EOS_TOKEN_ID, EOS_TOKEN_ID],
        "unterminated": [9] * 7,
        "separator-across-two-ids": [0x0700, 0x0001, EOS_TOKEN_ID],
        "empty": [],
    }
    for name, ids in files.items():
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(ids, id_type).tobytes() + b"\7" * (name == "unterminated")
        )
    (tmp_path / "notes.txt").write_text("not tokens")
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = make_df(
        spark, "file string, n_bytes long", [(None, 8), ("file:/unknown", None)]
    )
    dirty_files_df = (
        files_df.union(files_df)
        .union(nulls_df)
        .selectExpr("*", "1 AS offset", "2 AS ends")
    )
    token_counts = collect_sorted(
        count_tokens(dirty_files_df, EOS_TOKEN_ID, id_type, block_ids)
    )
    actual = [
        (file.rpartition("/")[2].removesuffix(".bin").replace("%20", " "), *rest)
        for file, *rest in token_counts
    ]
    assert actual == sorted(
        (name, *span)
        for name, ids in files.items()
        for span in reference_token_spans(ids)
    )


def test_empty_directory_produces_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).isEmpty()


def test_token_file_counts_query_finds_all_documents(
    spark, small_dir, encode, tmp_path
):
    texts = collect_sorted(queries.read(spark, small_dir, "documents"), "text")
    documents = [[*encode(text)[:-1], queries.END_OF_TEXT_ID] for (text,) in texts]
    for shard in range(3):
        np.concatenate(documents[shard::3]).astype("<u2").tofile(
            tmp_path / f"{shard}.bin"
        )
    token_counts = collect_sorted(
        queries.token_file_counts(spark, str(tmp_path)), "file", "ordinal", "n_tokens"
    )
    assert [row[-1] for row in token_counts] == [
        len(ids) for shard in range(3) for ids in documents[shard::3]
    ]


@pytest.mark.parametrize(
    ("listed_as", "opened_as"),
    [
        ("file:/a%20b/0.bin", "file:/a%20b/0.bin"),
        ("hdfs://host:8020/0.bin", "hdfs://host:8020/0.bin"),
        ("s3a://bucket/s3a/0.bin", "s3://bucket/s3a/0.bin"),
        (
            "wasbs://box@name.blob.core.windows.net/0.bin",
            "abfss://box@name.dfs.core.windows.net/0.bin",
        ),
    ],
)
def test_converts_hadoop_uris_to_arrow_uris(listed_as, opened_as):
    assert to_arrow_uri(listed_as) == opened_as


def test_unsupported_uri_scheme_fails_before_reading_files(spark):
    with pytest.raises(ValueError, match="from 'oss:' locations"):
        count_tokens(
            make_df(spark, "file string, n_bytes long", [("oss://bucket/0.bin", 8)]),
            EOS_TOKEN_ID,
        )
