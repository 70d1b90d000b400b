"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased, space-padded
words. A text is assigned the language whose profile has the smallest out-of-place distance from
its own.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.batches import (
    chunked_udf,
    chunks,
    text_or_empty,
    use_small_batches,
    with_struct_fields,
)
from metricmill.operators.ranking import get_top_n_per_group

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 300
# Roughly the score of random letters in a known script. Distinguishing between languages requires
# learned thresholds.
MIN_SCORE = 0.3
# A language's threshold is this fraction of the median score of its examples.
TYPICAL_SCORE_SHARE = 0.6
# Size limits for the profiles collected to the driver and their n-gram by language rank matrix.
MAX_PROFILE_ROWS = 500_000
MAX_RANK_CELLS = 50_000_000

_SLICE_CHARS = 1_000_000
# An n-gram packs three code points into one integer; shorter n-grams are right-padded with zeros.
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_BLANK = ord(" ")
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

Counts = tuple[np.ndarray, np.ndarray]


def learn_profiles(
    labelled_docs: DataFrame,
    size: int = LANGUAGE_NGRAMS,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Return the top ``size`` n-grams per language as ``lang``, ``ngram`` and 0-based ``rank``.

    All labelled rows are counted, including duplicates. Counts are pre-aggregated before the
    shuffle, so a dominant language does not become a hot key. Ties are broken by code point order.
    """
    use_small_batches(labelled_docs.sparkSession)
    examples = labelled_docs.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    totals = (
        examples.mapInArrow(
            _count_by_language, "lang string, ngram long, occurrences long"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    ranked = get_top_n_per_group(
        totals, ["lang"], [F.desc("occurrences"), "ngram"], size
    )
    return ranked.select("lang", "ngram", (F.col("place") - 1).alias("rank"))


def learn_min_scores(
    labelled_docs: DataFrame,
    profiles: DataFrame,
    text: str = "text",
    label: str = "lang",
) -> dict[str, float]:
    """Learn per-language score thresholds for :func:`filter_by_language` from all labelled rows."""
    prediction = _predict_language(
        labelled_docs, _collect_profiles(profiles), text
    ).alias("found")
    medians = (
        labelled_docs.filter(F.col(label).isNotNull())
        .select(prediction)
        .filter(F.col("found.lang_pred") != UNDETERMINED)
        .groupBy("found.lang_pred")
        # Round to limit the number of distinct values the median has to track.
        .agg(F.median(F.round("found.score", 3)))
    )
    return {
        language: TYPICAL_SCORE_SHARE * median for language, median in medians.collect()
    }


def identify_language(
    docs: DataFrame, profiles: DataFrame, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred``, and its ``score``, based on the full text.

    The distance is the sum of rank differences over the text's most frequent n-grams, with the
    profile size as the penalty for n-grams the language lacks. The score is 1 minus the ratio of
    that distance to its maximum. Ties are broken by language name in ascending order.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if there are no
    profiles. Rows are scored independently, so duplicates are preserved and empty input yields
    empty output. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, _predict_language(docs, _collect_profiles(profiles), text)
    )


def filter_by_language(
    docs: DataFrame,
    profiles: DataFrame,
    languages: Sequence[str] | None = None,
    min_score: float | Mapping[str, float] = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in one of ``languages`` (default: any known one).

    The default threshold only rejects unknown scripts. To reject other languages in a known
    script, pass the thresholds from :func:`learn_min_scores`. These are relaxed for short texts,
    whose scores have higher variance.

    Texts that are null or have no letters are always dropped. If there are no profiles, all other
    rows are kept unless specific languages are requested. Rows are returned unchanged.
    """
    profile_table = _collect_profiles(profiles)
    if not profile_table.num_rows and languages is None:
        return docs.filter(text_or_empty(text).rlike(r"\p{L}"))
    prediction = F.col("found")
    is_known = prediction.lang_pred != UNDETERMINED
    is_allowed = (
        is_known if languages is None else prediction.lang_pred.isin(list(languages))
    )
    scored_docs = docs.select(
        F.struct("*").alias("row"),
        _predict_language(docs, profile_table, text).alias("found"),
    )
    if isinstance(min_score, Mapping):
        threshold = F.lit(MIN_SCORE)
        if min_score:
            thresholds = F.create_map(
                *(F.lit(part) for pair in min_score.items() for part in pair)
            )
            threshold = F.try_element_at(thresholds, prediction.lang_pred)
        sample_size = F.least(
            F.length(text_or_empty(f"row.{text}")) + 1, F.lit(DOCUMENT_NGRAMS)
        )
        min_score = F.greatest(
            F.lit(MIN_SCORE), threshold * (1 - 1 / F.sqrt(sample_size))
        )
    return scored_docs.filter(is_allowed & (prediction.score >= min_score)).select(
        "row.*"
    )


def spell_ngram(ngram: int) -> str:
    """Decode a profile's packed ``ngram`` into a string."""
    return "".join(
        chr(ngram >> shift & _CODE_POINT_MASK)
        for shift in (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
    ).rstrip("\0")


def _collect_profiles(profiles: DataFrame) -> pa.Table:
    profile_table = (
        profiles.select("lang", "ngram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if profile_table.num_rows > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have over {MAX_PROFILE_ROWS} rows; are these languages?"
        )
    return profile_table


def _predict_language(docs: DataFrame, profiles: pa.Table, text: str) -> Column:
    languages, language_indices = np.unique(
        profiles["lang"].to_numpy(), return_inverse=True
    )
    known_ngrams, ngram_indices = np.unique(
        profiles["ngram"].to_numpy(), return_inverse=True
    )
    if len(known_ngrams) * len(languages) > MAX_RANK_CELLS:
        raise ValueError(
            f"{len(languages)} languages with {len(known_ngrams)} n-grams are too many"
        )
    penalty = int(profiles["rank"].to_numpy().max(initial=LANGUAGE_NGRAMS - 1)) + 1
    # The extra last row represents out-of-vocabulary n-grams.
    ranks = np.full(
        (len(known_ngrams) + 1, len(languages)),
        2 * penalty,
        np.min_scalar_type(2 * penalty),
    )
    ranks[ngram_indices, language_indices] = profiles["rank"].to_numpy()
    model = docs.sparkSession.sparkContext.broadcast(
        (np.append(known_ngrams, -1), ranks)
    )

    def predict(content: str, letter_table: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(content, letter_table)
        if not len(ngrams) or not len(languages):
            return UNDETERMINED, 0.0
        vocabulary, rank_table = model.value
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:DOCUMENT_NGRAMS]]
        rows = np.searchsorted(vocabulary[:-1], top_ngrams)
        rows[vocabulary[rows] != top_ngrams] = -1
        rank_diffs = np.abs(rank_table[rows] - np.arange(len(top_ngrams))[:, None])
        distances = np.minimum(rank_diffs, penalty).sum(axis=0)
        best_idx = distances.argmin()
        return languages[best_idx], 1 - distances[best_idx] / (
            penalty * len(top_ngrams)
        )

    def predict_batch(texts: pa.Array) -> list[tuple[str, float]]:
        letter_table = _letter_table()
        return [predict(content, letter_table) for content in texts.to_pylist()]

    return chunked_udf(predict_batch, _PREDICTION_TYPE)(text_or_empty(text))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            joined = (" ".join(texts[rows].to_pylist()) for rows in chunks(texts))
            ngrams, counts = _merge_counts(
                [_count_ngrams(content, letter_table) for content in joined]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "occurrences": counts,
                }
            )


def _letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to themselves and all other code points to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, _BLANK)


def _count_ngrams(text: str, letter_table: np.ndarray) -> Counts:
    """Return a text's distinct n-grams in ascending order, with their counts."""
    padded = f" {text.lower()}  "
    slice_counts = []
    for start in range(0, len(padded) - 2, _SLICE_CHARS):
        encoded = padded[start : start + _SLICE_CHARS + 2].encode("utf-32-le")
        codes = letter_table[np.frombuffer(encoded, np.uint32)].astype(np.int64)
        trigrams = (
            codes[:-2] << 2 * _CODE_POINT_BITS
            | codes[1:-1] << _CODE_POINT_BITS
            | codes[2:]
        )
        slice_counts.append(np.unique(trigrams, return_counts=True))
    trigrams, counts = (
        slice_counts[0] if len(slice_counts) == 1 else _merge_counts(slice_counts)
    )

    # Every position starts a trigram, so unigrams and bigrams are counted from trigram prefixes.
    first_is_letter = trigrams >> 2 * _CODE_POINT_BITS != _BLANK
    second_is_letter = trigrams >> _CODE_POINT_BITS & _CODE_POINT_MASK != _BLANK
    prefix_specs = (
        (first_is_letter, 2),
        (first_is_letter | second_is_letter, 1),
        (second_is_letter, 0),
    )
    return _merge_counts(
        [
            (
                trigrams[mask] >> trim * _CODE_POINT_BITS << trim * _CODE_POINT_BITS,
                counts[mask],
            )
            for mask, trim in prefix_specs
        ]
    )


def _merge_counts(partial_counts: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)
