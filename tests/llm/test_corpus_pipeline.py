"""Tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    documents, labels = read_table_rows(data_dir, "documents"), read_table_rows(
        data_dir, "labels"
    )
    high_quality_ids = {doc_id for doc_id, quality, _ in labels if quality}
    clean_text = max(
        (text or "" for doc_id, text, *_ in documents if doc_id in high_quality_ids),
        key=len,
    )
    # The low-quality text and the password are synthetic test data.
    injected_texts = {
        -1: clean_text.upper().replace(" ", "!! "),
        -2: clean_text + " more",
        -3: clean_text,
        -4: clean_text[:900] + ' password = "made-up-for-a-test"',
    }
    documents += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    result = corpus_pipeline.run(
        spark,
        write_data_dir(tmp_path, documents=documents, labels=labels),
        f"{tmp_path}/out",
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(SCHEMAS["documents"]) for df in stage_dfs)
    accepted, deduplicated, redacted, mixed = (
        Counter(collect_rows(df)) for df in stage_dfs
    )
    assert {row[0] for row in accepted if row[0] < 0} == {-2, -3, -4}
    assert len(high_quality_ids - {row[0] for row in accepted}) < 0.02 * len(
        high_quality_ids
    )
    assert deduplicated <= accepted and {
        row[0] for row in deduplicated if row[0] < 0
    } == {-3, -4}
    assert (
        len({row[1] for row in deduplicated})
        == deduplicated.total()
        == redacted.total()
    )
    assert [row[1][-12:] for row in redacted if row[0] == -4] == ['"[REDACTED]"']
    assert set(mixed) < set(redacted) and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        row[0] for row in mixed.elements()
    )


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs, input_dir = with_clashing_columns(
        create_corpus_df(spark, "documents", rows)
    ), write_data_dir(tmp_path)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, input_dir).checkpoint()
        assert_clashing_columns_preserved(docs)
    assert {
        row.doc_id
        for row in corpus_pipeline.encode_tokens(spark, docs, input_dir).collect()
    } == {1, 3, 4, 5, 6}


def test_small_corpus_is_repartitioned_before_scoring(spark, tmp_path):
    input_dir = write_data_dir(tmp_path, documents=[(1, "one text")])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    plan = get_physical_plan(corpus_pipeline.keep_good_quality(spark, docs, input_dir))
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).count() == 0
