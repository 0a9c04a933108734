"""Size-aware joins that broadcast small tables and otherwise mitigate skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.sql import named, quoted
from moodatlas.session import get_broadcast_threshold, get_shuffle_partitions

_NUM_SALTS = 16
_ROWS_PER_SALT = 100
# A key is hot if it has more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 10_000


class LookupTable:
    """A dimension table, checkpointed and sized once, for joins with much larger tables."""

    def __init__(self, table: DataFrame):
        self.table, metrics = checkpoint_with_metrics(
            table, rows="count(*)", bytes=_total_bytes_expr(table)
        )
        self.rows: int = metrics["rows"]
        self.is_small: bool = metrics["bytes"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(self, df: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if the table is small and a salted join otherwise.

        Salting spreads a hot key over several tasks; adaptive query execution splits those further.
        """
        if self.is_small:
            return df.join(broadcast(self.table), on, how)
        replicated_lookup = self.table.select(
            "*", *named(_salt=f"explode(sequence(0, {_NUM_SALTS - 1}))")
        )
        salted_df = df.select("*", *named(_salt=f"spark_partition_id() % {_NUM_SALTS}"))
        return salted_df.join(replicated_lookup.hint("merge"), [on, "_salt"], how).drop(
            "_salt"
        )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    size: str = "n",
) -> DataFrame:
    """Join each row to its group's ``summary`` row, whose ``size`` column holds the group's row count.

    A small summary is broadcast in full. For a large one only the hot keys are broadcast, so their rows
    avoid the shuffle and the remaining rows shuffle evenly. ``how`` is ``inner`` or ``left``.
    """
    if not by:
        return with_scalar_columns(df, summary)
    keys = list(by)
    summary, metrics = checkpoint_with_metrics(
        summary, rows=f"sum({quoted(size)})", bytes=_total_bytes_expr(summary)
    )
    if metrics["bytes"] <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(summary), keys, how)

    hot_summary = broadcast(
        summary.where(f"{quoted(size)} > {metrics['rows'] // _MAX_HOT_KEYS}")
    )
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    unskewed_df = df.where(keys_not_null).join(hot_summary, keys, "left_anti")
    joined = df.join(hot_summary, keys).unionByName(
        unskewed_df.join(summary.hint("merge"), keys, how)
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        df.where(f"NOT ({keys_not_null})"), allowMissingColumns=True
    )


def join_salted(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, salting hot keys to handle skew.

    ``groups`` is read twice; it must have one row per ``key``, with that key's row count in ``copies``.
    Rows with a hot key are spread across many tasks. Only a bounded list of keys is broadcast.
    """
    num_salts_expr = f"int(least(copies div {_ROWS_PER_SALT}, {4 * get_shuffle_partitions(df.sparkSession)}))"
    hot_keys = broadcast(
        groups.where(f"copies >= {2 * _ROWS_PER_SALT}")
        .select(key, "copies")
        .orderBy(desc("copies"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, *named(_salts=num_salts_expr))
    )

    def add_salt(table: DataFrame, salt_expr: str) -> DataFrame:
        return (
            table.join(hot_keys, key, "left")
            .select("*", *named(_salt=salt_expr))
            .drop("_salts")
        )

    salted_df = add_salt(
        df, "int(pmod(xxhash64(*, spark_partition_id()), coalesce(_salts, 1)))"
    )
    replicated_groups = add_salt(
        groups, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_groups.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_aggregates(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join two per-group aggregates; if ``by`` is empty, ``right`` must have at most one row."""
    return (
        left.join(right, list(by), "left") if by else with_scalar_columns(left, right)
    )


def with_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row, using a scalar subquery."""
    subquery = single_row_df.select(struct("*")).scalar()
    return df.withColumn("_single", subquery).select("*", "_single.*").drop("_single")


def _total_bytes_expr(table: DataFrame) -> str:
    field_sizes = [_bytes(quoted(field.name), field.dataType) for field in table.schema]
    return f"coalesce(sum(8L + {' + '.join(field_sizes)}), 0)"


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression estimating a value's in-memory size: eight bytes plus its contents."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        item_size = _bytes("item", data_type.elementType)
        if "item" not in item_size:
            return f"24 + ({item_size}) * bigint(coalesce(array_size({expr}), 0))"
        return f"24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    return "8"
