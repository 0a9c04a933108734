"""Infer authors' home states and measure sentiment shifts elsewhere, separating location from author effects."""

from pyspark.sql import DataFrame

from moodatlas.functions.sql import named
from moodatlas.functions.times import utc_date


def aggregate_user_states(posts: DataFrame) -> DataFrame:
    """Aggregate distinct UTC ``days``, the count of ``posts`` and ``total`` score per ``user_id`` and ``state``.

    Posts are pre-aggregated by day, so an account's shuffle volume depends on its active days, not its post count.
    """
    return (
        posts.groupBy("user_id", "state", *named(day=utc_date("created_at")))
        .agg(*named(posts="count(*)", total="sum(score)"))
        .groupBy("user_id", "state")
        .agg(*named(days="count(day)", posts="sum(posts)", total="sum(total)"))
    )


def infer_home_states(user_states: DataFrame) -> DataFrame:
    """Return each author's ``home_state``, with their ``days``, ``posts`` and mean score ``home_avg`` there.

    The home state has the most active days, so one busy holiday does not outweigh weeks at home.
    Ties are broken by highest post count, then alphabetically by state.
    """
    top_state_expr = (
        "min(struct(-days, -posts, state, days, posts, total / posts AS home_avg))"
    )
    home_states = user_states.groupBy("user_id").agg(*named(home=top_state_expr))
    return home_states.select(
        "user_id",
        *named(home_state="home.state"),
        "home.days",
        "home.posts",
        "home.home_avg"
    )


def mood_shifts(user_states: DataFrame, home_states: DataFrame) -> DataFrame:
    """Compute ``n`` posts, ``authors``, ``avg_sent``, ``mood_shift`` and ``shift_se`` per ``home_state`` and ``state``.

    An author's shift is their mean score in the state minus their mean at home, and authors are weighted
    equally. The shift is null in the home state, and the standard error is null for a single author.
    """
    return (
        user_states.join(
            home_states.select("user_id", "home_state", "home_avg").hint("merge"),
            "user_id",
        )
        .select(
            "*", *named(shift="if(state = home_state, NULL, total / posts - home_avg)")
        )
        .groupBy("home_state", "state")
        .agg(
            *named(
                n="sum(posts)",
                authors="count(*)",
                avg_sent="sum(total) / sum(posts)",
                mood_shift="avg(shift)",
                shift_se="stddev_samp(shift) / sqrt(count(*))",
            )
        )
    )
