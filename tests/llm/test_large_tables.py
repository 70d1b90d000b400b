"""Test the large-corpus code paths on small tables by disabling broadcast joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from metricmill.llm import html_extraction, near_duplicates, queries, warc
from metricmill.operators import joins
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def everything_is_large(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins for all lookups and salt any key with more than a few rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SLICE", 10)
        for module in (html_extraction, near_duplicates, warc):
            patch.setattr(module, "TEXTS_PER_SLICE", 3)
        spark.conf.set(BROADCAST_THRESHOLD_SETTING, -1)
        try:
            yield
        finally:
            spark.conf.unset(BROADCAST_THRESHOLD_SETTING)


@pytest.mark.parametrize(
    "query", [queries.main_texts, queries.archived_pages, queries.stored_tokens]
)
def test_salted_joins_match_broadcast_joins(spark, sample_dir, query: Callable):
    expected = collect_sorted_rows(query(spark, sample_dir))
    with everything_is_large(spark):
        assert collect_sorted_rows(query(spark, sample_dir)) == expected


def test_keeps_one_document_per_skewed_duplicate_group(spark, frame):
    exact_dupes = [generate_text(1, 80)] * 30
    near_dupes = [f"{generate_text(2, 80)} ending{i}" for i in range(30)]
    partial_overlaps = [
        f"{generate_text(3, 60)} {generate_text(100 + i, 25)}" for i in range(30)
    ]
    rows = list(enumerate(exact_dupes + near_dupes + partial_overlaps))
    with everything_is_large(spark):
        deduplicated = collect_sorted_rows(
            near_duplicates.drop_near_duplicates(
                frame(rows + rows[:1] * 9, DOCS_SCHEMA)
            )
        )
    assert deduplicated == [rows[0], rows[30], *rows[60:]]
