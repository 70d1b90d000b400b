import random
from itertools import combinations

import numpy as np
import pytest

from metricmill.llm import sql
from metricmill.llm.components import connected_components
from metricmill.llm.minhash import SimilarityConfig, compute_sketch, make_minhasher
from metricmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from metricmill.llm.queries import near_duplicates
from tests.llm.support import DOCS_SCHEMA, assert_matches_sql, generate_text
from tests.support import collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_deduplicate(
    texts: list[str | None], is_candidate_pair=lambda a, b: True
) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y) and is_candidate_pair(a, b)
    ]
    labels = find_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_set), labels[i], labels[i] == i)
        for i, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate sliding windows, a shared prefix with variable-length suffixes, and near-threshold edits."""
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    prefix = generate_text(2, 64)
    windows = [" ".join(words[i : i + 100]) for i in range(0, 300, 12)]
    suffix_variants = [
        f"{prefix} {generate_text(100 + i, rng.randint(6, 30))}" for i in range(60)
    ]
    original = generate_text(3, 120).split()
    edits = [
        " ".join(w + "x" * (rng.random() < 0.025) for w in original) for _ in range(60)
    ]
    texts = windows + suffix_variants + edits + edits[:5]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_comparison(frame):
    texts = make_near_duplicate_texts()
    assert collect_sorted_rows(
        find_near_duplicates(frame(list(enumerate(texts)), DOCS_SCHEMA))
    ) == brute_force_deduplicate(texts)


def test_finds_all_bucket_matches_despite_dissimilar_pivot_or_small_blocks(frame):
    texts = make_near_duplicate_texts()
    single_band_config = SimilarityConfig(bands=1, band_rows=1)
    docs_df = frame(list(enumerate(texts)), DOCS_SCHEMA)
    bucket_by_id = dict(
        docs_df.select(
            "doc_id", compute_sketch(docs_df.text, single_band_config).buckets[0]
        ).collect()
    )
    result_df = find_near_duplicates(docs_df, single_band_config, block_shingles=400)
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(
        texts, lambda a, b: bucket_by_id[a] == bucket_by_id[b]
    )


def test_edge_case_texts_and_threshold_boundary(frame):
    long_text = generate_text(5, 200_000)
    texts = [None, None, "", " \n", "Hi  there", "hi\tTHERE", "É", "é", "hi there you"]
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f", "x " * 9, "x " * 5]
    texts += [
        long_text,
        f"new start {long_text}",
        long_text[:200_000] + generate_text(6, 50_000),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(frame(list(enumerate(texts)), DOCS_SCHEMA))
    ) == brute_force_deduplicate(texts)


def test_deduplicates_with_null_ids_duplicate_rows_and_conflicting_columns(frame):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a + " x"),
        (7, text_b),
        *[(None, text_c)] * 2,
    ]
    docs_df = frame(
        [(*row, 1, 2) for row in rows + [(8, None)] * 2],
        f"{DOCS_SCHEMA}, identity int, row int",
    )
    expected = [(5, text_a), (7, text_b), (8, None), (8, None), (None, text_c)]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, 1, 2) for row in expected
    ]


def test_empty_table(frame):
    assert find_near_duplicates(frame([], DOCS_SCHEMA)).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicates(spark, sample_dir), sql.NEAR_DUPLICATE_GROUPS, sample_dir
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    minhash = make_minhasher(128)
    unions = rng.integers(2**64, size=(200, size), dtype=np.uint64)
    matches = [
        minhash(np.sort(u)) == minhash(np.sort(u[: size * 3 // 4])) for u in unions
    ]
    assert np.mean(matches) == pytest.approx(0.75, abs=0.02)


def test_connected_components_when_graph_exceeds_per_task_edge_limit(frame):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(100, i) for i in range(101, 160)]
        + [(200, 201)] * 2
    )
    edges += combinations(range(300, 310), 2)
    actual = connected_components(
        frame(edges, "a long, b long"), links_per_task=40
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted((node, expected[label]) for node, label in actual) == sorted(
        expected.items()
    )
    assert len({label for _, label in actual}) == 4
