"""Test posterior predictive checks against values simulated from independent fits."""

import numpy as np
import pytest

from moodatlas.jobs.fitting import check_models
from tests import brute_force
from tests.support import assert_rows_equal, collect_by_key


@pytest.fixture(scope="module")
def states():
    rng = np.random.default_rng(3)
    return {
        "BELL": rng.normal(0.1, 0.3, 500).round(2),
        "TIED, F.D.": np.concatenate(
            [np.zeros(150), -np.zeros(150), rng.uniform(-1, 1, 200).round(2)]
        ),
        "ON THE EDGE": np.array([0.05, -0.05, 0.0, 1.0, -1.0] * 8),
        "THREE": np.array([-0.2, 0.1, 0.7]),
        "TWO": np.array([0.0, 1.0]),
        "FLAT": np.full(9, 0.5),
    }


@pytest.fixture(scope="module")
def score_file(states, tmp_path_factory):
    path = tmp_path_factory.mktemp("checks") / "scores.csv"
    path.write_text(
        "bell,NA\n"
        + "".join(f"{state.title()},{x}\n" for state in states for x in states[state])
    )
    return str(path)


def test_predictions_match_simulated_values(spark, states, score_file):
    checks = collect_by_key(check_models(spark, score_file), "state", "model")
    assert set(checks) == {
        (state, model) for state in list(states)[:4] for model in ("normal", "robust")
    }
    for (state, model), row in checks.items():
        scores = states[state]
        assert (row.n, row.obs_neutral) == pytest.approx(
            (len(scores), np.mean(abs(scores) < 0.05))
        )
        assert row[4:] == pytest.approx(
            brute_force.predictive_check(scores, model),
            abs=0.006 if len(scores) >= 30 else 0.02,
        )
    assert (
        checks["BELL", "normal"].max_gap
        < 0.05
        < 0.25
        < checks["TIED, F.D.", "normal"].max_gap
    )


def test_filters_states_and_matches_on_large_table_code_path(
    spark, score_file, request, tmp_path
):
    baseline_df = check_models(
        spark, score_file, ["bell", "two", "nowhere"], output=f"{tmp_path}/checks"
    )
    assert sorted(row[:2] for row in baseline_df.collect()) == [
        ("BELL", "normal"),
        ("BELL", "robust"),
    ]
    request.getfixturevalue("as_if_huge")
    assert_rows_equal(check_models(spark, score_file, ["BELL"]), baseline_df)
    assert check_models(spark, score_file, ["flat"]).count() == 0
