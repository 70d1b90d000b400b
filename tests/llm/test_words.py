import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from metricmill.llm.batches import BATCH_BYTES, chunks, merge_spans, use_small_batches
from metricmill.llm.words import ASCII_NON_ALPHANUMERIC, WHITE_SPACE, split_words

TEXTS = st.lists(st.none() | st.text("aZ9 É\t\n\x1c\xa0_.語", max_size=12), max_size=6)


@given(TEXTS)
def test_split_words_matches_reference_regex(texts):
    patterns = {
        WHITE_SPACE: rb"[^ \t-\r]+",
        ASCII_NON_ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+",
    }
    for separators, pattern in patterns.items():
        words = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
        actual = [
            words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
        ]
        assert actual == [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]


@given(TEXTS)
def test_chunks_cover_each_value_exactly_once(texts):
    assert [
        t
        for row_slice in chunks(pa.array(texts, pa.string()), 8)
        for t in texts[row_slice]
    ] == texts


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans([(8, 9), (0, 4), (1, 2), (4, 6)]) == [(0, 6), (8, 9)]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    use_small_batches(spark)
    texts = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('x', 10000) || id AS text"
    )
    assert (
        max(texts.mapInArrow(get_batch_sizes, "size long").collect()).size
        < 1.01 * BATCH_BYTES
    )
