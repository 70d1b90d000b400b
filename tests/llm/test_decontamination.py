import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from metricmill.llm import decontamination, sql, wu_manber
from metricmill.llm.decontamination import drop_contaminated, find_contamination
from metricmill.llm.queries import benchmark_overlap
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_sql,
    collect_by_key,
    generate_text,
)
from tests.support import get_executed_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


@given(
    st.integers(1, 10), st.integers(2, 30), st.integers(0, 400), st.integers(0, 2**32)
)
def test_wu_manber_matches_brute_force_search(pattern_len, vocab_size, text_len, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(vocab_size, size=text_len)
    starts = range(text_len - pattern_len + 1)
    substrings = [text[start : start + pattern_len] for start in starts[::37]]
    patterns = np.array([*substrings, *rng.integers(vocab_size, size=(5, pattern_len))])
    actual = zip(*wu_manber.search(wu_manber.build_tables(patterns), text), strict=True)
    expected_matches = (
        (s, np.flatnonzero((patterns == text[s : s + pattern_len]).all(axis=1)))
        for s in starts
    )
    assert sorted(actual) == [
        (start, row) for start, rows in expected_matches for row in rows
    ]


def test_edge_case_rows_in_single_and_multiple_passes(frame):
    items = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, "ten, ELEVEN twelve more"),
        (None, "É"),
        (3, "?!"),
    ]
    benchmark_df = frame([*items, (4, None)], ITEMS_SCHEMA)
    prefix, suffix = TWELVE_WORDS.split(" ten ")
    texts = [
        None,
        "",
        f"x {TWELVE_WORDS.upper()}-more y",
        prefix,
        f"ten {suffix}",
        "é É É",
    ]
    texts.append(f"{generate_text(1, 200_000)} {TWELVE_WORDS}")
    docs_df = frame(
        [(i, text, "clash") for i, text in enumerate(texts)],
        f"{DOCS_SCHEMA}, n_hit string",
    )
    expected = [
        (0, 0, []),
        (0, 0, []),
        (15, 13, ["10", "9"]),
        (9, 0, []),
        (3, 0, []),
        (3, 2, [""]),
    ]
    for pass_bytes in (1000, 30):
        rows_by_id = collect_by_key(
            find_contamination(docs_df.coalesce(1), benchmark_df, pass_bytes=pass_bytes)
        )
        summary = [
            (row.n_words, row.n_hit, row.item_ids)
            for _, row in sorted(rows_by_id.items())
        ]
        assert summary == [*expected, (200_012, 12, ["10"])]
        assert list(map(tuple, rows_by_id[2].hit_spans)) == [(1, 14)]


def test_preserves_clean_rows_with_one_udf_evaluation_and_no_shuffle(frame):
    docs_df = frame(
        [(1, TWELVE_WORDS, 0), (None, "clean", 5), (None, "clean", 5)],
        f"{DOCS_SCHEMA}, n_hit int",
    )
    clean_df = drop_contaminated(docs_df, frame([(1, TWELVE_WORDS)], ITEMS_SCHEMA))
    assert collect_sorted_rows(clean_df) == [(None, "clean", 5)] * 2
    plan = get_executed_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_is_indexed_on_executors(frame, monkeypatch):
    split_words = decontamination.split_words

    def split_words_on_executor(*args):
        if TaskContext.get() is None:
            raise RuntimeError("items were read outside a task")
        return split_words(*args)

    monkeypatch.setattr(decontamination, "split_words", split_words_on_executor)
    benchmark_df = frame([(1, TWELVE_WORDS), (2, "two three")], ITEMS_SCHEMA)
    result_df = find_contamination(
        frame([(1, TWELVE_WORDS)], DOCS_SCHEMA), benchmark_df, pass_bytes=40
    )
    assert collect_sorted_rows(result_df, "n_hit") == [
        (12,)
    ] and result_df.first().item_ids == ["1", "2"]


def test_empty_tables(frame):
    docs_df = frame([(1, TWELVE_WORDS)], DOCS_SCHEMA)
    assert collect_sorted_rows(
        find_contamination(docs_df, frame([], ITEMS_SCHEMA)), "n_words", "n_hit"
    ) == [(12, 0)]
    assert (
        find_contamination(
            docs_df.limit(0), frame([(1, TWELVE_WORDS)], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), sql.BENCHMARK_OVERLAP, sample_dir
    )
