"""Pair generation for pairwise comparisons between groups."""

from pyspark.sql import DataFrame

from moodatlas.functions.sql import named, quoted
from moodatlas.operators.joins import with_scalar_columns
from moodatlas.operators.ordering import with_positions


def label_pairs(summary: DataFrame, label: str) -> DataFrame:
    """Self-join a per-group summary to produce one row per unordered pair of groups.

    Columns get the suffixes ``_a`` and ``_b``, the lower label first. Each row is exploded to all
    later positions and equi-joined on position, so the cost is proportional to the output size.
    """
    numbered = with_positions(summary, _position=[quoted(label)])

    def suffix_columns(suffix: str) -> dict[str, str]:
        return {name + suffix: quoted(name) for name in summary.columns}

    return (
        with_scalar_columns(numbered, numbered.agg(*named(_last="int(count(*))")))
        .where("_position < _last")
        .select(
            *named(
                **suffix_columns("_a"),
                _position="explode(sequence(_position + 1, _last))"
            )
        )
        .join(numbered.select(*named(**suffix_columns("_b")), "_position"), "_position")
        .drop("_position")
    )
