"""Tests for streaming jobs on synthetic files, covering incremental input and crash recovery."""

import datetime
import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodatlas.session import ROWS_PER_TASK_KEY
from moodatlas.sources.folders import Folder
from moodatlas.sources.scores import write_score_csv
from moodatlas.sources.versions import VersionedTable
from moodatlas.streaming.chains import monitor_chains
from moodatlas.streaming.posts import current_posts, hourly_sentiment, score_feed
from moodatlas.streaming.scores import live_ranking, get_ranking_versions
from tests.small_world import (
    ABROAD,
    DISTRICT,
    NORTH,
    make_post_line,
    scorer_paths,
    write_table,
)
from tests.support import assert_rows_equal, settings


@pytest.fixture(scope="module")
def scorer(spark, tmp_path_factory):
    return scorer_paths(spark, tmp_path_factory.mktemp("scorer"))


@pytest.fixture
def paths(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield {
            "source": str(tmp_path / "in"),
            "output": str(tmp_path / "out"),
            "files_per_batch": 1,
        }


@pytest.fixture(params=["100000", "6"], ids=["lexicon in the plan", "lexicon joined"])
def any_lexicon(spark, request):
    with settings(spark, {ROWS_PER_TASK_KEY: request.param}):
        yield


def simulate_crash_before_last_commit(tmp_path):
    """Delete the last batch's checkpoint commit but keep its output, so a restart replays the batch."""
    commits_dir = tmp_path / "out" / "_progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def at(day, hour, minute=0):
    return datetime.datetime(2024, 3, day, hour, minute, tzinfo=datetime.UTC)


def make_post_row(post_id, created_at, received_at, text, point):
    return (
        post_id,
        1,
        created_at,
        received_at,
        "en",
        text,
        point and {"type": "Point", "coordinates": point},
    )


def test_each_line_is_scored_exactly_once(spark, paths, scorer, tmp_path, any_lexicon):
    line = make_post_line(7, "good", NORTH)
    write_table(
        spark,
        paths["source"],
        "post_lines",
        [(1, line), (2, "{cut"), (3, make_post_line(8, "bad", ABROAD))],
    )
    assert_rows_equal(score_feed(spark, **paths, **scorer), [(1, 7, "NÓRTH", 0.5)])
    simulate_crash_before_last_commit(tmp_path)
    write_table(spark, paths["source"], "post_lines", [(4, line)])
    assert_rows_equal(
        score_feed(spark, **paths, **scorer),
        [(1, 7, "NÓRTH", 0.5), (4, 7, "NÓRTH", 0.5)],
    )


def test_ranking_is_published_after_each_batch(spark, paths, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first").write_text("a,0.5\nb, c,0.25\nstate,score\n")
    first_ranking = [("A", 1, 0.5, None, 1), ("B, C", 1, 0.25, None, 2)]
    assert_rows_equal(live_ranking(spark, **paths, as_text=True), first_ranking)
    simulate_crash_before_last_commit(tmp_path)
    (tmp_path / "in" / "second").write_text("A,-0.5\n")
    assert_rows_equal(
        live_ranking(spark, **paths, as_text=True),
        [("A", 2, 0.0, 0.5**0.5, 2), ("B, C", 1, 0.25, None, 1)],
    )
    assert_rows_equal(
        get_ranking_versions(spark, paths["output"]).read([0]), first_ranking
    )


def test_ranking_reads_quoted_csv_from_scoring_job(spark, paths):
    write_score_csv(
        spark.sql("SELECT 'Centre, F.D.' AS state, 0.5D AS score"), paths["source"]
    )
    assert_rows_equal(
        live_ranking(spark, **paths, as_text=True), [("CENTRE, F.D.", 1, 0.5, None, 1)]
    )


def test_late_arriving_post_updates_hourly_window(
    spark, paths, scorer, tmp_path, any_lexicon
):
    on_time_posts = [
        make_post_row(1, at(4, 9, 59), at(4, 10), "good", NORTH),
        make_post_row(2, at(20, 10), at(20, 10), "bad", NORTH),
    ]
    write_table(spark, paths["source"], "posts", on_time_posts)
    hourly_sentiment(spark, **paths, **scorer)
    simulate_crash_before_last_commit(tmp_path)
    write_table(
        spark,
        paths["source"],
        "posts",
        [make_post_row(3, at(4, 9), at(21, 0), "plain", NORTH)],
    )
    expected = [("NÓRTH", at(4, 9), 2, 0.25), ("NÓRTH", at(20, 10), 1, -1.0)]
    assert_rows_equal(hourly_sentiment(spark, **paths, **scorer), expected)


def test_current_posts_keeps_latest_record_regardless_of_arrival_order(
    spark, paths, scorer, tmp_path
):
    initial_posts = [
        make_post_row(post_id, at(4, 0), at(4, 5), "good", NORTH)
        for post_id in (1, 1, 2, 3)
    ]
    write_table(spark, paths["source"], "posts", initial_posts)
    current_posts(spark, **paths, **scorer)
    simulate_crash_before_last_commit(tmp_path)
    stale = (1, at(4, 1), DISTRICT)
    edited = (2, at(4, 6), DISTRICT)
    no_location = (3, at(4, 6), None)
    updates = [
        make_post_row(post_id, at(4, 0), received_at, "bad", point)
        for post_id, received_at, point in (stale, edited, no_location)
    ]
    write_table(spark, paths["source"], "posts", updates)
    assert_rows_equal(
        current_posts(spark, **paths, **scorer),
        [
            (1, at(4, 5), "NÓRTH", 0.5),
            (2, at(4, 6), "CENTRE, F.D.", -1.0),
            (3, at(4, 6), None, None),
        ],
    )


def test_chains_are_monitored_across_restarts(spark, paths, tmp_path):
    write_table(
        spark,
        paths["source"],
        "draws",
        [(1, "mu", 1, 9, 0.1), (1, "mu", 2, 1, 1.0), (1, "mu", 3, 4, None)],
    )
    monitor_chains(spark, **paths)
    simulate_crash_before_last_commit(tmp_path)
    write_table(
        spark,
        paths["source"],
        "draws",
        [(1, "mu", 1, 2, 0.1), (1, "mu", 2, 2, 3.0), (1, "mu", 2, 3, math.inf)],
    )
    assert_rows_equal(
        monitor_chains(spark, **paths),
        [
            (1, "mu", 1, 9, 2, 0, 0.1, 0.0, True),
            (1, "mu", 2, 3, 2, 1, 2.0, 2**0.5, False),
            (1, "mu", 3, 4, 0, 1, None, None, False),
        ],
    )


def test_versioned_table_avoids_reading_metadata_for_every_batch(
    spark, tmp_path, monkeypatch
):
    # The extra attempt for batch 7 simulates a write that failed before its metadata file was committed.
    for batch_id, attempt_id, value in [
        (7, "f0", -1),
        *((n, "a1", n) for n in range(300)),
    ]:
        (tmp_path / f"{batch_id}/{attempt_id}").mkdir(parents=True)
        pq.write_table(
            pa.table({"n": [value]}),
            tmp_path / f"{batch_id}/{attempt_id}/part-0.parquet",
        )
        (tmp_path / f"{batch_id}/_version.json").write_text(
            json.dumps({"folder": f"{batch_id}/{attempt_id}"})
        )
    opened_files, original_read = [], Folder.read_note
    monkeypatch.setattr(
        Folder,
        "read_note",
        lambda folder, name: opened_files.append(name) or original_read(folder, name),
    )
    table = VersionedTable(spark, str(tmp_path), "n bigint")
    assert_rows_equal(table.read(table.finished()), [(n,) for n in range(300)])
    assert opened_files == ["299/_version.json", "7/_version.json"]
