"""Test the batch jobs and CLI end to end on synthetic input files."""

import math

import numpy as np
import pytest

from moodatlas import cli
from moodatlas.jobs import analysis, diagnostics, fitting, scoring
from moodatlas.jobs.running_moments import merge_load
from moodatlas.operators.regions import build_choropleth_table
from moodatlas.sources.folders import read_tables
from moodatlas.sources.posts import FaultyFeedError
from tests.small_world import (
    ABROAD,
    DISTRICT,
    NORTH,
    make_post_line,
    scorer_paths,
    write_table,
)
from tests.support import assert_rows_equal, collect_by_key

SCORES = {
    "NÓRTH": [0.5, 0.75, 1.0, 1.0] * 5,
    "SOUTH": [-0.5, 0.0, 0.0, 0.0] * 5,
    "WEST SOUTH": [0.0, 0.25, 0.25, 0.5],
    "EAST": [0.1, 0.3],
    "CENTRE, F.D.": [0.25],
}
INVALID_LINES = ["state,score", "east,NA", ",0.5", "cut off", ""]
FACTORS_CSV = (
    "code,cost.of.life,sun%\nNO,120.5,40\nSO,90,70\nWS,101,\nEA,99,55\nXX,1,1\n"
)


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("analysis")
    lines = [
        f"{state.title()},{score}"
        for state, scores in SCORES.items()
        for score in scores
    ]
    (input_dir / "scores.csv").write_text(
        "\n".join([*INVALID_LINES, *lines]), encoding="utf-8"
    )
    (input_dir / "factors.csv").write_text(FACTORS_CSV)
    return {
        "scores": str(input_dir / "scores.csv"),
        "factors": str(input_dir / "factors.csv"),
        "codes": write_table(spark, input_dir / "codes", "state_codes"),
    }


def test_scoring_overwrites_partial_output_and_reuses_complete_output(
    spark, tmp_path, files
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "scores"
    feed_dir.mkdir()
    lines = [make_post_line(1, "good", NORTH)] * 2 + [
        make_post_line(2, "so bad", DISTRICT),
        make_post_line(3, "bad", ABROAD),
        "{cut",
    ]
    (feed_dir / "a.json").write_text("\n".join(lines))
    paths = {"posts": str(feed_dir), **scorer_paths(spark, tmp_path)}
    (output_dir / "_temporary").mkdir(parents=True)
    (output_dir / "part-00000-interrupted.csv").write_text("LEFTOVER,1.0\n")

    def run_ranking():
        return scoring.happiest_states(
            spark, **paths, scores=str(output_dir), codes=files["codes"]
        )

    expected = [("NÓRTH", "NO", 2, 0.5, 1), ("CENTRE, F.D.", None, 1, -1.0, 2)]
    assert_rows_equal(run_ranking(), expected)
    output_files = set(output_dir.iterdir())
    assert_rows_equal(run_ranking(), expected)
    assert set(output_dir.iterdir()) == output_files

    (feed_dir / "b.json").write_text(make_post_line(4, "neutral", DISTRICT))
    assert_rows_equal(run_ranking(), [expected[0], ("CENTRE, F.D.", None, 2, -0.5, 2)])

    scores_df = scoring.score_posts(
        spark, **paths, output=str(output_dir), quarantine=str(tmp_path / "rejected")
    )
    assert_rows_equal(
        scores_df,
        [("NÓRTH", 0.5)] * 2 + [("CENTRE, F.D.", -1.0), ("CENTRE, F.D.", 0.0)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected")), [("{cut", "malformed")]
    )
    assert_rows_equal(
        analysis.rank_states(spark, str(output_dir))["states"],
        [("NÓRTH", 2), ("CENTRE, F.D.", 2)],
    )


def test_strict_mode_reports_first_invalid_line_and_preserves_previous_output(
    spark, tmp_path
):
    paths = {
        **scorer_paths(spark, tmp_path),
        "output": f"{tmp_path}/out",
        "tiling": f"{tmp_path}/tiling",
    }

    def run_scoring(name, lines):
        feed_path = write_table(
            spark, tmp_path / f"{name}.parquet", "post_lines", list(enumerate(lines))
        )
        return scoring.score_posts(spark, feed_path, **paths, strict=True)

    valid_lines = [
        make_post_line(1, "good", NORTH),
        '{"text": ""}',
        '{"text": null, "coordinates": null}',
    ]
    assert_rows_equal(run_scoring("clean", valid_lines), [("NÓRTH", 0.5)])
    output_files = sorted(tmp_path.glob("out/*"))
    tile_files = sorted(tmp_path.glob("tiling/*/*/part-*"))
    with pytest.raises(FaultyFeedError, match="4 faulty lines; line 3 is missing_key"):
        run_scoring(
            "raw",
            [*valid_lines, '{"text": null}', "{cut", " ", '{"coordinates": null}'],
        )
    assert sorted(tmp_path.glob("out/*")) == output_files
    assert_rows_equal(
        run_scoring("next", [make_post_line(2, "bad", DISTRICT)]),
        [("CENTRE, F.D.", -1.0)],
    )
    assert tile_files and sorted(tmp_path.glob("tiling/*/*/part-*")) == tile_files


@pytest.mark.parametrize("robust", [True, False])
def test_fit_report_is_accurate_and_reproducible_from_saved_draws(
    spark, tmp_path, robust
):
    values = np.random.default_rng(0).normal(0.2, 0.3, 400)
    (tmp_path / "scores.csv").write_text(
        "".join(f"North,{x}\nEast,{x}\nflat,1\n" for x in values) + "Few,1\nFew,0"
    )
    output_dir = f"{tmp_path}/fit"
    spark.range(3).write.parquet(f"{output_dir}/draws")
    report_df = fitting.fit_states(
        spark, f"{tmp_path}/scores.csv", output_dir, ["north", "FLAT", "few"], robust
    )
    estimates = collect_by_key(report_df, "state", "param")
    assert set(estimates) == {("NORTH", "mu"), ("NORTH", "sigma")}
    mu = estimates["NORTH", "mu"]
    std_error = values.std() / 20
    assert (
        (mu.n, mu.chains, mu.draws) == (400, 3, 20_001)
        and mu.ess > 10_000
        and mu.psrf < 1.01
    )
    expected = values.mean() + std_error * np.array([0, 0, 0, -1.96, 1.96])
    assert (mu.mean, mu.median, mu.mode, mu.hdi_low, mu.hdi_high) == pytest.approx(
        expected, abs=0.4 * std_error
    )

    tables = read_tables(spark, output_dir)
    assert_rows_equal(tables["histogram"].groupBy("param").sum("n"), [("mu", 20_001)])
    assert_rows_equal(tables["trace"].groupBy("param").count(), [("mu", 20_001)])
    assert_rows_equal(
        diagnostics.summarise_draws(spark, f"{output_dir}/draws"), tables["summary"]
    )
    diagnostic_tables = diagnostics.diagnose_chains(spark, f"{output_dir}/draws", "mu")
    assert_rows_equal(
        diagnostic_tables["report"], tables["report"].where("param = 'mu'")
    )
    assert set(tables) == {*diagnostic_tables, "summary", "histogram"}


def test_compare_states_filters_pairs_by_full_state_name(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("South,0.1\nWest South,0.2\nEast,0.3\n")
    pairs_df = analysis.compare_states(spark, f"{tmp_path}/scores.csv", state="south")[
        "chosen_pairs"
    ]
    assert_rows_equal(pairs_df.select("pair"), [("EAST-SOUTH",), ("SOUTH-WEST SOUTH",)])


def test_scoring_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    (tmp_path / "part-00000").write_text(make_post_line(1, "good", NORTH))
    with pytest.raises(ValueError, match="lie apart"):
        scoring.score_posts(
            spark, str(tmp_path), "places", "lexicon", output=f"file:{tmp_path}/"
        )
    assert (tmp_path / "part-00000").exists()


def test_rank_states_builds_ranking_and_summary(spark, files):
    tables = analysis.rank_states(spark, files["scores"])
    assert_rows_equal(
        tables["ranking"],
        [
            ("CENTRE, F.D.", 1, 0, 0.25, 0.25, 1, 2, 3, 1),
            ("EAST", 3, 1, 0.2, None, 3, 4, 2, 2),
            ("NÓRTH", 20, 0, 0.8125, 0.8125, 5, 1, 5, 3),
            ("SOUTH", 20, 0, -0.125, -0.125, 6, 5, 1, 4),
            ("STATE", 1, 1, None, None, 2, 6, 6, 5),
            ("WEST SOUTH", 4, 0, 0.25, 0.25, 4, 3, 4, 6),
        ],
    )
    assert [row.label for row in tables["bar_chart"].collect()][:2] == ["SOUTH", "EAST"]
    all_scores = np.concatenate(list(SCORES.values()))
    min_score, q1, median, q3, max_score = np.quantile(
        all_scores, [0, 0.25, 0.5, 0.75, 1]
    )
    assert tables["score_summary"].first()[:7] == (52, 6, 3, 4, min_score, q1, median)
    assert tables["score_summary"].first()[-2:] == (q3, max_score)


def test_map_states_builds_choropleth_table(spark, files):
    assert_rows_equal(
        analysis.map_states(spark, files["scores"], files["codes"])["map"],
        [
            ("south", -0.125, "SO", 1, "south<br>-0.1250"),
            ("east", 0.2, "EA", 2, "east<br>0.2000"),
            ("centre, f.d.", 0.25, None, 4, "centre, f.d.<br>0.2500"),
            ("west south", 0.25, "WS", 4, "west south<br>0.2500"),
            ("nórth", 0.8125, "NO", 8, "nórth<br>0.8125"),
        ],
    )
    with pytest.raises(ValueError, match="missing: .'value'"):
        build_choropleth_table(spark.sql("SELECT 'east' AS region"))


def test_correlations_match_observed_and_imputed_data(spark, files):
    tables = analysis.correlate_factors(spark, **files)
    imputed_pdf = tables["completed_states"].toPandas().set_index("code")
    assert imputed_pdf.sun_pct["WS"] in (40, 70, 55) and len(imputed_pdf) == 4
    correlations = collect_by_key(tables["correlations"], "var_a", "var_b")
    assert len(correlations) == 9
    for (a, b), row in correlations.items():
        observed_pdf = imputed_pdf.drop("WS") if "sun_pct" in (a, b) else imputed_pdf
        expected = (
            4,
            len(observed_pdf),
            observed_pdf[a].corr(observed_pdf[b]),
            imputed_pdf[a].corr(imputed_pdf[b]),
        )
        assert row[2:] == pytest.approx(expected)


def test_selected_pairs_match_all_pairs_comparison(spark, files):
    tables = analysis.compare_states(spark, files["scores"], pattern="nórth")
    all_pairs = collect_by_key(tables["all_pairs"], "pair")
    selected_pairs = collect_by_key(tables["chosen_pairs"], "pair")
    assert (len(all_pairs), len(selected_pairs)) == (10, 4)
    rank_test = tables["rank_test"].first()
    for pair, row in selected_pairs.items():
        assert row == (
            *all_pairs[pair],
            pytest.approx(rank_test.statistic),
            4,
            pytest.approx(rank_test.p_value),
        )
    assert [pair for pair, row in all_pairs.items() if row.differs] == ["NÓRTH-SOUTH"]


@pytest.mark.parametrize(
    "job", [analysis.estimate_means, analysis.estimate_robust_means]
)
def test_single_state_estimate_matches_full_run(spark, files, job):
    estimates = collect_by_key(job(spark, files["scores"])["posterior"], "state")
    assert {state for state, row in estimates.items() if row.mu_mean is None} == {
        "EAST",
        "CENTRE, F.D.",
    }
    assert estimates["SOUTH"][1:4] == pytest.approx(
        (20, -0.125, np.std(SCORES["SOUTH"], ddof=1))
    )
    assert_rows_equal(
        job(spark, files["scores"], state="sOUTH")["posterior"], [estimates["SOUTH"]]
    )


def test_national_estimate_uses_deterministic_sample(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("A,0\n" * 30_000 + "B,1\n" * 10_000)

    def estimate_mean(sample_size):
        return analysis.estimate_national_mean(spark, str(tmp_path), sample_size)[
            "posterior"
        ].first()

    row = estimate_mean(2_000)
    std_error = row.sample_sd / math.sqrt(2_000)
    assert (
        row[:3] == (40_000, 0.25, 2_000)
        and 0 < abs(row.sample_mean - 0.25) < 4 * std_error
    )
    assert row.hdi_high - row.mu_mode == pytest.approx(1.96 * std_error, rel=0.01)
    assert estimate_mean(2_000) == pytest.approx(tuple(row))
    assert estimate_mean(50_000)[2:4] == pytest.approx((40_000, 0.25))


def test_analysis_report_writes_all_tables_over_partial_output(spark, files, tmp_path):
    (tmp_path / "ranking").mkdir()
    (tmp_path / "ranking" / "part-00000-interrupted.parquet").write_text("cut off")
    overview = collect_by_key(
        analysis.analysis_report(spark, **files, output=str(tmp_path)), "state"
    )
    tables = read_tables(spark, str(tmp_path))
    assert {
        "ranking",
        "map",
        "correlations",
        "rank_test",
        "all_pairs",
        "posterior",
    } < set(tables)
    assert set(overview) == set(SCORES)
    assert overview["EAST"] == ("EAST", "EA", 2, 0.2, 4, 2, 0, None, None)
    north = collect_by_key(tables["posterior"], "state")["NÓRTH"]
    assert overview["NÓRTH"] == (
        "NÓRTH",
        "NO",
        20,
        0.8125,
        1,
        8,
        1,
        north.hdi_low,
        north.hdi_high,
    )
    assert_rows_equal(
        tables["posterior"],
        analysis.estimate_means(spark, files["scores"])["posterior"],
    )
    assert_rows_equal(
        tables["all_pairs"],
        analysis.compare_states(spark, files["scores"])["all_pairs"],
    )


def test_merge_load_is_idempotent_and_atomic(spark, tmp_path):
    first_path = write_table(
        spark,
        tmp_path / "first",
        "scores",
        [(1, "a", 1.0), (2, "A", 2.0), (3, "b", None)],
    )
    second_path = write_table(
        spark, tmp_path / "second", "scores", [(4, "a", 6.0), (5, "b", 0.5)]
    )
    (tmp_path / "broken").write_text("made-up bytes that are no Parquet file")
    store_path = str(tmp_path / "store")
    merge_load(spark, first_path, store_path, "monday")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        merge_load(spark, str(tmp_path / "broken"), store_path, "tuesday")
    assert_rows_equal(
        merge_load(spark, "not read again", store_path, "monday"),
        [("A", 2, 1.5, 0.5**0.5, 1, 2)],
    )
    for _ in range(2):
        merged_df = merge_load(spark, second_path, store_path, "tuesday")
        assert_rows_equal(
            merged_df, [("A", 3, 3.0, 7**0.5, 1, 6), ("B", 1, 0.5, None, 0.5, 0.5)]
        )


def test_cli_runs_jobs_and_analyses(spark, files, data_dir, tmp_path, capsys):
    cli.main(
        [
            "estimate-means",
            "--scores",
            files["scores"],
            "--state",
            "South",
            "--mass",
            "0.5",
        ]
    )
    stdout = capsys.readouterr().out
    assert "SOUTH" in stdout and "EAST" not in stdout

    options = [
        "--states",
        "new tarvessa",
        "--chains",
        "2",
        "--draws",
        "9",
        "--save",
        str(tmp_path / "draws"),
    ]
    cli.main(["analyse", "state-posterior-draws", "--data-dir", data_dir, *options])
    assert spark.read.parquet(str(tmp_path / "draws")).count() == 10

    with pytest.raises(SystemExit):
        cli.main(["geocode-by-outline", "--posts", "somewhere"])
    assert "--boundaries" in capsys.readouterr().err


def test_fit_states_forwards_hdi_mass_and_thresholds(spark, files, tmp_path):
    options = {
        "robust": False,
        "draws": 3000,
        "mass": 0.5,
        "comparison": 0.8125,
        "rope": (-9.0, 9.0),
    }
    fitting.fit_states(spark, files["scores"], f"{tmp_path}/fit", ["nórth"], **options)
    tables = read_tables(spark, f"{tmp_path}/fit")
    expected_df = diagnostics.summarise_draws(
        spark, f"{tmp_path}/fit/draws", None, 0.5, 0.8125, (-9.0, 9.0)
    )
    assert_rows_equal(tables["summary"], expected_df)
    mu = tables["summary"].where("param = 'mu'").first()
    first_bin = tables["histogram"].orderBy("bin").first()
    assert first_bin.bin_high - first_bin.bin_low == pytest.approx(
        (mu.hdi_high - mu.hdi_low) / 18
    )
