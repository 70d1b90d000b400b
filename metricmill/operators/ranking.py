"""Row numbers and ranks within groups that are too large for a window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Equivalent to ``row_number``, but without processing each group in a single task. A range sort
    spreads every group over as many partitions as needed. A row's position is its local row number
    plus the group's row count in earlier partitions. Tied rows get consecutive positions.
    """
    sorted_df = materialize(
        # Break ties by input partition ID so that many duplicate rows do not cause skew.
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    window = Window.partitionBy(*keys)
    preceding_count = F.sum("_rows").over(window.orderBy("_range")) - F.col("_rows")
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .select(
            *keys,
            "_range",
            (preceding_count + 1 - F.col("_first_serial")).alias("_shift"),
            F.sum("_rows").over(window).alias("group_size"),
        )
    )
    return join_lookup(sorted_df, offsets_df, [*keys, "_range"]).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_size",
    )


def add_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add each row's 1-based rank within its group. Ties share a rank and leave gaps."""
    rank_keys = [*keys, *order_by]
    numbered_df = add_row_number(df.dropna(subset=rank_keys), keys, order_by)
    ranks_df = numbered_df.groupBy(*rank_keys).agg(F.min("position").alias(rank_col))
    return join_lookup(numbered_df.select(df.columns), ranks_df, rank_keys)


def get_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key, breaking ties on the other columns.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_by)]
    first_df = df.groupBy(*keys).agg(
        F.min(F.struct(order_by, *other_cols)).alias("_first")
    )
    return first_df.select(*keys, "_first.*")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with their row number as ``place``.

    Spark applies the limit in every task before the shuffle, which avoids shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)
