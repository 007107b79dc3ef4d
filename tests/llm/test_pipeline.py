import corpus_pipeline
from pulseband.runtime import store
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
    split_words,
)
from tests.rows import make_df, collect_sorted

# Fake credential used only in this test.
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def write_corpus(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    rows = [
        (doc_id, generate_text(doc_id, 400), ["blog", "web"][doc_id % 2])
        for doc_id in range(30)
    ]
    rows += [
        (doc_id, "$$$ ".join(generate_words(doc_id, 60))) for doc_id in range(30, 36)
    ]
    rows += [
        (40, generate_text(0, 405)),
        (41, f"{generate_text(41, 200)} token = {SECRET}", "blog"),
        *make_edge_case_rows(),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 30)) for doc_id in range(0, 36, 2)],
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, deduped, redacted, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )
    assert {*range(30), 40, 41} <= dict(filtered).keys() and not dict(
        filtered
    ).keys() & {*range(30, 36), 901, 902}
    assert deduped == [row for row in dict.fromkeys(filtered) if row[0] != 40]
    assert redacted == [
        (doc_id, text.replace(SECRET, "[SECRET]")) for doc_id, text in deduped
    ]
    assert (
        mixed.count((41, dict(redacted)[41])) == 3
        and len(split_words(dict(mixed)[904])) < 20_000
    )
    assert stage_dfs[-1].selectExpr("sum(length)").first()[0] == sum(
        len(encode(text)) for _, text in mixed
    )


def test_downstream_stages_handle_null_and_empty_text(spark, encode):
    docs_df = make_documents_df(
        spark, [(1, None), (2, "", None), (None, generate_text(3, 30))]
    )
    deduped_df, redacted_df, mixed_df, packed_df = (
        stage(spark, docs_df, "unused") for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert collect_sorted(deduped_df, "doc_id") == [(None,), (1,)]
    assert collect_sorted(redacted_df) == collect_sorted(docs_df)
    assert collect_sorted(mixed_df, "doc_id", "text") == [(None, generate_text(3, 30))]
    assert collect_sorted(packed_df, "doc_id", "length") == [
        (None, len(encode(generate_text(3, 30)))),
        (1, 1),
        (2, 1),
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
