"""Tests for the quality classifier, covering reference FTRL updates and held-out accuracy."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from moodatlas.llm import queries
from moodatlas.llm.quality import Ftrl, HashedNgrams, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    create_corpus_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows


def generate_labeled_corpus(size: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents (25% junk, of three kinds) and their labels, with 4% label noise."""
    rng, documents, labels = random.Random(0), [], []
    for doc_id in range(size):
        text = prose(doc_id, rng.randint(20, 200))
        junk_variants = {
            0: text.upper(),
            4: text.replace(" ", " | "),
            8: f"w{doc_id}x " * 40,
        }
        documents.append((doc_id, junk_variants.get(doc_id % 12, text)))
        labels.append((doc_id, int((doc_id % 4 > 0) != (rng.random() < 0.04))))
    return documents, labels


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_stored_corpus(spark, data_dir):
    scored = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scored.items())
    pairs = [
        (scored[n].predicted, label)
        for n, label, _ in read_table_rows(data_dir, "labels")
        if is_held_out(n)
    ]
    assert np.mean([predicted == label for predicted, label in pairs]) > 0.92
    assert np.mean([predicted for predicted, label in pairs if label]) > 0.98


def test_training_tolerates_label_noise_and_ignores_held_out_labels(
    spark, tmp_path_factory
):
    documents, labels = generate_labeled_corpus(1200)
    flipped = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    paths = [
        write_data_dir(tmp_path_factory.mktemp("in"), documents=documents, labels=x)
        for x in (labels, flipped)
    ]
    original_scores, flipped_scores = (
        sorted(collect_rows(queries.quality_scores(spark, path))) for path in paths
    )
    assert original_scores == flipped_scores
    assert [predicted for *_, predicted in original_scores] == [
        int(doc_id % 4 > 0) for doc_id, _ in documents
    ]


def test_sharded_training_on_capped_sample_is_independent_of_row_order(spark):
    documents, labels = generate_labeled_corpus(1500)
    scores = []
    for step in (1, -1):
        docs_df = with_clashing_columns(
            create_corpus_df(spark, "documents", documents[::step])
        )
        labels_df = with_clashing_columns(
            create_corpus_df(spark, "labels", labels[::step])
        )
        model = train_quality_model(
            docs_df, labels_df, max_examples=900, shard_examples=300
        )
        scores.append(sorted(collect_rows(docs_df.select("doc_id", model.score()))))
    assert scores[0] == scores[1]
    assert (
        np.mean([(score > 0.5) == (doc_id % 4 > 0) for doc_id, score in scores[0]])
        > 0.99
    )


def test_scores_match_reference_ftrl_implementation(spark):
    documents, labels = generate_labeled_corpus(150)
    docs_df = create_corpus_df(spark, "documents", documents)
    ftrl = Ftrl()
    features = {
        n: dict(zip(*(part.tolist() for part in HashedNgrams().of(text.encode()))))
        for n, text in documents
    }
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i: int) -> float:
        shrunk_z = z[i] - math.copysign(ftrl.l1, z[i])
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else -shrunk_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)
        )

    def predict(doc_id: int) -> float:
        return 1 / (
            1 + math.exp(-sum(get_weight(i) * x for i, x in features[doc_id].items()))
        )

    for _, doc_id in (
        sorted(collect_rows(docs_df.selectExpr("xxhash64(doc_id, 0)", "doc_id")))
        * ftrl.epochs
    ):
        error = predict(doc_id) - labels[doc_id][1]
        for i, x in features[doc_id].items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / ftrl.alpha * get_weight(i)
            n[i] += (error * x) ** 2
    scores = dict(
        collect_rows(
            docs_df.select(
                "doc_id",
                train_quality_model(
                    docs_df, create_corpus_df(spark, "labels", labels)
                ).score(),
            )
        )
    )
    assert scores == pytest.approx(
        {doc_id: predict(doc_id) for doc_id in features}, abs=1e-5
    )


def test_single_ftrl_update_matches_closed_form():
    example = (np.array([0, 2]), np.array([1.0, 0.1]), 1.0)
    weights = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1).fit([example], 3)
    assert weights == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0])


def test_feature_hashing_does_not_truncate_long_text():
    text = prose(0, 100_000).encode()
    assert set(HashedNgrams().of(text + b" ?!")[0]) > set(HashedNgrams().of(text)[0])


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, None), (2, 0), (2, 1), (3, 1), (4, 1), (77, 0)]]
)
def test_edge_case_rows_are_scored(spark, tmp_path, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "another text")] * 2
    scored = queries.quality_scores(
        spark, write_data_dir(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert len(scored) == len(rows)
    assert all(0 < row.score < 1 and (labels or row.score == 0.5) for row in scored)
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1


def test_empty_input_returns_no_scores(spark, tmp_path):
    assert (
        queries.quality_scores(spark, write_data_dir(tmp_path, labels=[(1, 1)])).count()
        == 0
    )
