import pytest
from pyspark.sql import functions as F

from metricmill.operators import joins
from metricmill.sources.scratch import materialize, get_materialized_size
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 101)
    return spark.range(0, 4000, 1, 8).select("id", key.alias("key"))


@pytest.fixture
def names(frame):
    rows = [(key, f"name {key}") for key in range(60)] + [
        (0, "again"),
        (None, "nobody"),
    ]
    return frame(rows, "key long, name string")


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 250)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_lookup_table_is_broadcast(skewed, names):
    joined = joins.join_lookup(skewed, names, ["key"])
    assert "hashpartitioning" not in get_executed_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(skewed.join(names, "key"))


def test_compressed_table_over_row_limit_is_not_broadcast(spark):
    keys = materialize(spark.range(joins.MAX_BROADCAST_ROWS + 1))
    assert get_materialized_size(keys) < joins.BROADCAST_BYTES
    assert not joins._fits_broadcast(keys)


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, names, how):
    joined = joins.join_lookup(skewed, names, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(names, "key", how)
    )


@pytest.mark.usefixtures("too_large_to_broadcast", "many_partitions")
def test_salting_distributes_hot_key_across_partitions(skewed, names):
    joined = joins.join_lookup(skewed, names, ["key"]).select(
        "key", F.spark_partition_id()
    )
    assert len({partition_id for key, partition_id in joined.collect() if key == 0}) > 2


@pytest.mark.usefixtures("too_large_to_broadcast", "many_partitions")
def test_rows_per_slice_controls_hot_key_partition_count(skewed, names):
    def count_hot_key_partitions(rows_per_slice: int) -> int:
        joined = joins.join_lookup(
            skewed, names, ["key"], rows_per_slice=rows_per_slice
        )
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
        return len({partition_id for key, partition_id in key_partitions if key == 0})

    assert count_hot_key_partitions(skewed.count()) == 1 < count_hot_key_partitions(100)


@pytest.mark.usefixtures("too_large_to_broadcast", "many_partitions")
def test_salting_distributes_hot_key_from_single_input_partition(skewed, names):
    unhashable_col = F.create_map(F.lit("id"), "id")
    df = skewed.withColumn("extra", unhashable_col).coalesce(1)
    joined = joins.join_lookup(df, names, ["key"]).select("key", F.spark_partition_id())
    assert len({partition_id for key, partition_id in joined.collect() if key == 0}) > 2


@pytest.mark.usefixtures("too_large_to_broadcast", "many_partitions")
def test_salting_distributes_duplicate_hot_key_rows(skewed, names):
    joined = joins.join_lookup(skewed.drop("id"), names, ["key"]).select(
        "key", F.spark_partition_id()
    )
    assert len({partition_id for key, partition_id in joined.collect() if key == 0}) > 2


def test_single_row_lookup_avoids_join(skewed):
    enriched = joins.join_lookup(skewed, skewed.agg(F.max("id").alias("top")), [])
    assert "Join" not in get_executed_plan(enriched)
    assert set(collect_sorted_rows(enriched, "top")) == {(3999,)}


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    def make_lookup_table(text_length: int):
        entry_col = F.struct(F.repeat(F.lit("x"), text_length).alias("text")).alias(
            "entry"
        )
        return materialize(
            spark.range(20_000).select(F.xxhash64("id").alias("key"), entry_col)
        )

    assert joins._fits_broadcast(make_lookup_table(10))
    assert not joins._fits_broadcast(make_lookup_table(4000))


@pytest.mark.parametrize("entry", ["text", "array(text, null)", "map(1, struct(text))"])
def test_small_file_with_repeated_long_string_is_not_broadcast(spark, entry):
    texts = spark.range(0, 1000, 1, 1).withColumn("text", F.repeat(F.lit("x"), 100_000))
    table = materialize(texts.selectExpr("id AS key", f"{entry} AS entry"))
    assert get_materialized_size(table) < 100_000
    assert not joins._fits_broadcast(table, ["key"])
    assert joins._fits_broadcast(materialize(table.filter("key < 10")), ["key"])
