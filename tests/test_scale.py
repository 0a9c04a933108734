"""Tests for cluster-scale behaviour: shuffles, broadcast joins and checkpoint locations."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from moodatlas.checkpoints import get_checkpoint_dir
from moodatlas.operators.imputation import impute
from moodatlas.operators.joins import LookupTable, join_group_summary
from moodatlas.operators.ordering import compute_distribution, with_positions
from moodatlas.operators.pairs import label_pairs
from moodatlas.plans.inputs import build_state_scorer
from moodatlas.session import (
    ROWS_PER_TASK_KEY,
    SHUFFLE_PARTITIONS_KEY,
    get_compute_partitions,
)
from moodatlas.sources.posts import filter_geotagged, parse_valid_posts
from moodatlas.sources.tables import load
from tests.support import assert_rows_equal, get_physical_plan, settings


def test_scoring_avoids_shuffle_and_prunes_columns(spark, data_dir):
    scorer = build_state_scorer(spark, data_dir)
    plan = get_physical_plan(
        scorer.score(filter_geotagged(load(spark, data_dir, "posts"))).select(
            "state", "score"
        )
    )
    assert (
        "Exchange hashpartitioning" not in plan
        and "Python" not in plan
        and "NestedLoop" not in plan
    )
    assert (
        "ReadSchema: struct<text:string,coordinates:struct<coordinates:array<double>>>"
        in plan
    )

    posts_df = parse_valid_posts(load(spark, data_dir, "post_lines"))
    plan = get_physical_plan(
        scorer.score(posts_df).where("score > 0").select("state", "score")
    )
    # A single plan node parses each line, including the duplicate-key fallback. Filters must not re-parse it.
    parse_nodes = [node for node in plan.splitlines() if "from_json(" in node]
    assert (
        len(parse_nodes)
        == plan.count("StructField(coordinates,VariantType")
        == plan.count("regexp_extract_all(")
        == 1
    )


def test_lookup_table_over_size_limit_is_not_broadcast(spark, any_size):
    lookup = LookupTable(
        spark.range(3).selectExpr("id AS key", "repeat('x', 9) AS label")
    )
    joined_df = lookup.join(spark.range(100).selectExpr("id % 4 AS key"), "key", "left")
    assert ("Broadcast" in get_physical_plan(joined_df)) == lookup.is_small
    assert_rows_equal(joined_df.groupBy("label").count(), [("x" * 9, 75), (None, 25)])


def test_join_group_summary_handles_skewed_keys(spark, as_if_huge):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 1 THEN id END AS key"
    )
    summary_df = df.where("key != 2").groupBy("key").count()
    joined_df = join_group_summary(df, summary_df, ["key"], "left", size="count").toDF(
        "key", "size"
    )
    assert_rows_equal(
        joined_df.groupBy("size").count(), [(20_000, 20_000), (1, 39_998), (None, 2)]
    )


def test_range_partitioning_is_used_only_with_large_groups(spark):
    df = spark.range(30_000).selectExpr(
        "id AS x", "id % 3000 AS even", "if(id % 3 = 0, -1, id) AS skewed"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        assert "_range" in get_physical_plan(
            compute_distribution(df, "x", ["skewed"]).ranked()
        )
        assert "_range" not in get_physical_plan(
            compute_distribution(df, "x", ["even"]).ranked()
        )


def test_with_positions_is_correct_for_any_group_count(spark, any_size):
    numbered_df = with_positions(
        spark.range(500), down=["-id"], odd_last=["id % 2", "id"]
    )
    assert_rows_equal(
        numbered_df, [(i, 500 - i, i // 2 + 1 + 250 * (i % 2)) for i in range(500)]
    )


def test_label_pairs_uses_equi_join(spark):
    pairs_df = label_pairs(spark.range(3), "id")
    assert_rows_equal(pairs_df, [(0, 1), (0, 2), (1, 2)])
    assert "Cartesian" not in get_physical_plan(
        pairs_df
    ) and "NestedLoop" not in get_physical_plan(pairs_df)


def test_task_retries_do_not_change_results(spark, as_if_huge):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("made-up loss of an executor")

    input_df = spark.range(0, 600, 1, 3).selectExpr(
        "id", "sin(id) AS x", "if(id % 5 = 0, NULL, cos(id)) AS y"
    )
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    assert compute_distribution(flaky_df, "y").size == 480
    assert_rows_equal(
        *(impute(df, "id", ["y"], ["x"], sweeps=1) for df in (flaky_df, input_df))
    )


def make_stub_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_low_cluster_parallelism_does_not_reduce_compute_partitions():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        get_compute_partitions(
            SimpleNamespace(sparkContext=context, conf={SHUFFLE_PARTITIONS_KEY: "800"})
        )
        == 800
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_stub_session("yarn", "hdfs:///shared")
    assert [get_checkpoint_dir(session)] == recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, None)[0])
