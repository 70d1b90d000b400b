from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricmill.llm import language_id
from metricmill.llm.language_id import (
    identify_language,
    filter_by_language,
    learn_profiles,
)
from metricmill.llm.queries import document_languages
from metricmill.operators.reshape import create_literal_df
from metricmill.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    SYLLABLES,
    collect_by_key,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    (name, generate_text(seed, 200, name)) for name in SYLLABLES for seed in range(3)
]
LETTERS = language_id._letter_table()


def count_ngrams(text: str) -> Counter:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ngrams = (
        f" {w} "[i : i + n]
        for w in words
        for n in (1, 2, 3)
        for i in range(len(w) + 3 - n)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(text: str, top_k: int) -> dict[str, int]:
    counts = count_ngrams(text)
    return {
        g: rank
        for rank, g in enumerate(sorted(counts, key=lambda g: (-counts[g], g))[:top_k])
    }


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "no label"), ("aa", None), ("dd", "123")]
    return materialize(
        learn_profiles(
            create_literal_df(spark, EXAMPLES + invalid_rows, LABELLED_SCHEMA)
        )
    )


@given(st.text("aB é語𐐀.1\n", max_size=30))
def test_counts_ngrams_of_padded_words(text):
    ngrams, counts = language_id._count_ngrams(text, LETTERS)
    decoded = map(language_id.spell_ngram, ngrams)
    assert dict(zip(decoded, counts, strict=True)) == count_ngrams(text)


def test_predictions_match_reference_out_of_place_distance(frame, profiles):
    reference_profiles = {
        name: rank_ngrams(
            " ".join(text for lang, text in EXAMPLES if lang == name), 1000
        )
        for name in SYLLABLES
    }
    texts = [generate_text(9, n, name) for name in SYLLABLES for n in (1, 40)]
    predictions = collect_by_key(
        identify_language(frame(list(enumerate(texts)), DOCS_SCHEMA), profiles)
    )
    for doc_id, text in enumerate(texts):
        doc_profile = rank_ngrams(text, 300)
        distance, nearest_lang = min(
            (
                sum(
                    abs(profile[g] - r) if g in profile else 1000
                    for g, r in doc_profile.items()
                ),
                name,
            )
            for name, profile in reference_profiles.items()
        )
        assert predictions[doc_id].lang_pred == nearest_lang
        assert predictions[doc_id].score == pytest.approx(
            1 - distance / 1000 / len(doc_profile)
        )


def test_edge_case_rows(frame, profiles):
    mixed_language_text = (
        generate_text(1, 1000) + (" " + generate_text(2, 1000, "bb")) * 100
    )
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, "12 !?", 0),
        (None, mixed_language_text, 0),
        (3, "12 !?", 0),
    ]
    docs_df = frame(rows, "doc_id long, text string, lang_pred int")
    predictions = collect_sorted_rows(
        identify_language(docs_df, profiles), "doc_id", "lang_pred", "score"
    )
    assert predictions[:4] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (3, "und", 0),
    ]
    assert len(mixed_language_text) > 1_000_000 and predictions[4][1] == "bb"
    assert identify_language(docs_df.limit(0), profiles).count() == 0


def test_breaks_ties_by_language_name(frame):
    tied_profiles_df = learn_profiles(
        frame([("zz", "kari"), ("yy", "kari")], LABELLED_SCHEMA)
    )
    assert (
        identify_language(frame([(1, "kari")], DOCS_SCHEMA), tied_profiles_df)
        .first()
        .lang_pred
        == "yy"
    )


def test_filter_drops_text_matching_no_language_profile(frame, profiles):
    texts = [
        generate_text(7, 30),
        generate_text(7, 30, "bb"),
        "这是 另一种 文字",
        "123",
        None,
    ]
    docs_df = frame(
        [(i, text, 7) for i, text in enumerate(texts)], f"{DOCS_SCHEMA}, found int"
    )
    assert collect_sorted_rows(filter_by_language(docs_df, profiles)) == [
        (0, texts[0], 7),
        (1, texts[1], 7),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, profiles, ["bb"]), "doc_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        filter_by_language(docs_df, profiles.limit(0)), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_language_is_undetermined_without_training_data(frame):
    predictions_df = identify_language(
        frame([(1, "kari")], DOCS_SCHEMA), learn_profiles(frame([], LABELLED_SCHEMA))
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.98
