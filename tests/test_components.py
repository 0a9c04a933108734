"""Tests for connected components and salted joins."""

import random

import numpy as np
from pyspark.sql.functions import count, spark_partition_id

from moodatlas.operators.components import connected_components
from moodatlas.operators.joins import join_salted
from tests.brute_force import smallest_reachable
from tests.support import collect_rows


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1120), 120)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(4000, 4400)),
        (7, 7),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] * 2
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "node bigint, other bigint")
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    counts_df = df.groupBy("key").agg(count("*").alias("copies"))
    joined_rows = collect_rows(
        join_salted(df, counts_df, "key").select("id", "copies", spark_partition_id())
    )
    assert sorted(row[:2] for row in joined_rows) == [
        (n, 6000 if n < 6000 else 1) for n in range(9000)
    ]
    assert np.bincount([partition for *_, partition in joined_rows]).max() < 2500


def test_salted_join_spreads_identical_rows_across_partitions(spark, as_if_huge):
    df = spark.range(0, 20_000, 1, 40).selectExpr("7 AS key")
    joined_df = join_salted(
        df, df.groupBy("key").agg(count("*").alias("copies")), "key"
    )
    partition_sizes = np.bincount(
        [
            pid
            for pid, _ in collect_rows(joined_df.select(spark_partition_id(), "copies"))
        ]
    )
    assert partition_sizes.sum() == 20_000 and partition_sizes.max() < 7000
