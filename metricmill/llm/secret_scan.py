"""Detect credentials in text using three regex rules and formats learned from examples."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.llm.batches import (
    chunked_udf,
    merge_spans,
    rechunk,
    text_or_empty,
    temp_column_name,
    use_small_batches,
)
from metricmill.llm.format_automata import (
    ALPHABET,
    Automaton,
    BackgroundModel,
    count_transitions,
    infer_automaton,
    shape_of,
)
from metricmill.sources.scratch import materialize, scratch_scope

# Maps each kind to a regex and the minimum length of its ``secret`` capture group.
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<secret>[0-9a-f]{32,})", 32),
}
FORMAT_KIND = "format"
KINDS = (*SECRET_RULES, FORMAT_KIND)

# Tokens of at least this length that mix letters and digits are key-like. All others are plain.
KEY_CHARS = 16
PLAIN_SUFFIX = " (plain)"
# With fewer examples, plain values are treated as noise (e.g. "token: required"), not a format.
MIN_PLAIN_EXAMPLES = 10
MIN_EVIDENCE_BITS = 10.0
EXAMPLES_PER_FORMAT = 1000
MAX_EXAMPLE_CHARS = 256
MAX_FORMATS = 64

_MIXED_CLASSES = ("[0-9]", "[A-Za-z]")
# Every rule match and key-like token contains one of these, so most texts can be skipped.
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[a-f]{32}|[0-9]"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
        }
    )
)

Span = tuple[str, int, int, float | None]


def rule_labelled_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return each ``secret`` matched by a rule, with the rule's kind as its ``label``."""

    def extract_credentials(texts: pa.Array) -> list[list[tuple[str, str]]]:
        return [
            [
                (kind, content[start:end])
                for kind, start, end, _ in _find_rule_spans(content)
            ]
            for content in _prefilter_texts(texts)
        ]

    return_type = pa.list_(pa.struct({"label": pa.string(), "secret": pa.string()}))
    matches_df = docs.select(
        chunked_udf(extract_credentials, return_type)(text_or_empty(text)).alias(
            "found"
        )
    )
    return matches_df.select(F.inline("found"))


@scratch_scope()
def learn_formats(
    credentials: DataFrame, examples_per_format: int = EXAMPLES_PER_FORMAT
) -> dict[str, Automaton]:
    """Infer an automaton per ``label`` from a hash-based sample of distinct ``secret`` values.

    Only values the scanner could match as a single token are used, so null and very long values are
    skipped. Values that are short or lack a letter or digit train a second format, whose name ends
    in ``PLAIN_SUFFIX``. Only hashes and shapes are shuffled or stored, never the secrets.
    """
    secret = F.col("secret")
    valid_df = credentials.select("label", "secret").filter(
        F.col("label").isNotNull()
        & F.length(secret).between(1, MAX_EXAMPLE_CHARS)
        & (F.translate(secret, ALPHABET, "") == "")
    )
    is_key_like = F.length(secret) >= KEY_CHARS
    for char_class in _MIXED_CLASSES:
        is_key_like &= secret.rlike(char_class)
    shape = F.translate(secret, ALPHABET, shape_of(ALPHABET)).alias("shape")
    secret_hash = F.xxhash64(secret).alias("lot")
    examples_df = materialize(
        valid_df.select(
            "label", secret_hash, shape, is_key_like.alias("key")
        ).distinct()
    )
    shapes_by_label = _sample_shapes(examples_df.filter("key"), examples_per_format)
    plain_shapes = _sample_shapes(
        examples_df.filter("NOT key"), max(examples_per_format, MIN_PLAIN_EXAMPLES)
    )
    for label, shapes in plain_shapes.items():
        if len(shapes) >= MIN_PLAIN_EXAMPLES:
            shapes_by_label[f"{label}{PLAIN_SUFFIX}"] = shapes
    return {label: infer_automaton(shapes) for label, shapes in shapes_by_label.items()}


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    min_bits: float = MIN_EVIDENCE_BITS,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``, ``bits``) spans in code points.

    Each rule yields its leftmost non-overlapping matches. A token is also reported as a ``format``
    span if one of the ``formats`` scores it at least ``min_bits`` above a background model fitted
    on ``docs``. A format applies to the lengths and character classes seen in its examples. A
    key-like token also qualifies if it beats a random-character baseline by the same margin. Spans
    of different kinds may overlap and are sorted by start offset, then by ``KINDS`` order.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the name being
    assigned to; the minimum length still applies to the value alone.

    The background model is fitted in one pass. Texts are then scanned in full without a shuffle.
    Null and empty texts have no spans, duplicate rows are preserved, and empty input gives empty
    output. An existing ``secrets`` column is overwritten.
    """
    scan_batch = _make_scanner(docs, formats, min_bits, text, whole_matches)
    return docs.withColumn(
        "secrets", chunked_udf(scan_batch, _SPANS_TYPE)(text_or_empty(text))
    )


def redact_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    min_bits: float = MIN_EVIDENCE_BITS,
    placeholder: str = "[SECRET]",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Merge the spans reported by :func:`find_secrets` and replace each with ``placeholder``.

    If given, the ``length`` column is updated for redacted rows. All other rows are unchanged.
    """
    scan_batch = _make_scanner(docs, formats, min_bits, text)

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact_spans(content.as_py(), spans, placeholder) if spans else None
            for content, spans in zip(texts, scan_batch(texts), strict=True)
        ]

    redact_udf = chunked_udf(redact_batch, pa.string())
    redacted_col = temp_column_name()
    updates = {text: F.coalesce(redacted_col, text)}
    if length:
        updates[length] = F.coalesce(F.length(redacted_col), length)
    redacted_df = docs.withColumn(redacted_col, redact_udf(text_or_empty(text)))
    return redacted_df.withColumns(updates).drop(redacted_col)


def _sample_shapes(examples_df: DataFrame, size: int) -> dict[str, list[str]]:
    """Return, per label, the shapes of the ``size`` examples with the smallest hash (``lot``).

    Hashes are uniform, so a label's count gives a hash threshold that retains enough examples with
    a safety margin. Only those are collected, regardless of task count or label frequency.
    """
    counts = dict(examples_df.groupBy("label").count().limit(MAX_FORMATS + 1).collect())
    if len(counts) > MAX_FORMATS:
        raise ValueError(f"the credentials have more than {MAX_FORMATS} labels")
    if not counts:
        return {}
    count_by_label = F.create_map(
        *(F.lit(part) for pair in counts.items() for part in pair)
    )
    expected_rank = (F.col("lot") / 2.0**64 + 0.5) * count_by_label[F.col("label")]
    margin = 10 * math.sqrt(size) + 100
    sampled_rows = sorted(examples_df.filter(expected_rank <= size + margin).collect())
    return {
        label: [row.shape for row in sampled_rows if row.label == label][:size]
        for label in counts
    }


def _prefilter_texts(texts: pa.Array, pattern: str = _PREFILTER_PATTERN) -> list[str]:
    """Replace texts that cannot contain a secret with empty strings, in one fast regex pass."""
    return pc.if_else(pc.match_substring_regex(texts, pattern), texts, "").to_pylist()


def _redact_spans(content: str, spans: Iterable[Span], placeholder: str) -> str:
    merged_spans = merge_spans(span[1:3] for span in spans)
    offsets = [0, *(offset for span in merged_spans for offset in span), len(content)]
    unredacted = (
        content[start:end]
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
    return placeholder.join(unredacted)


def _learn_background(docs: DataFrame, text: str) -> BackgroundModel:
    """Fit the background model on all tokens not matched by a rule."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter(count_transitions(""))
        for batch in rechunk(batches, "text"):
            pairs = zip(
                batch["text"].to_pylist(), _prefilter_texts(batch["text"]), strict=True
            )
            redacted = (
                _redact_spans(t, _find_rule_spans(t), " ") if candidate else t
                for t, candidate in pairs
            )
            totals.update(count_transitions(" ".join(redacted)))
        yield pa.record_batch({"step": list(totals), "n": list(totals.values())})

    use_small_batches(docs.sparkSession)
    counts_df = docs.select(text_or_empty(text).alias("text")).mapInArrow(
        count_partition, "step string, n long"
    )
    return BackgroundModel(dict(counts_df.groupBy("step").sum("n").collect()))


def _make_scanner(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    min_bits: float,
    text: str,
    whole_matches: bool = False,
) -> Callable[[pa.Array], list[list[Span]]]:
    """Build an executor-side function that returns the sorted secret spans of each text."""
    background = _learn_background(docs, text) if formats else None
    min_lengths = [
        span.start
        for automaton in formats.values()
        for span in automaton.lengths.values()
    ]
    # The last two characters may be padding.
    token_pattern = (
        rf"[A-Za-z0-9+/_.-]{{{max(1, min([KEY_CHARS, *min_lengths]) - 2)},}}={{0,2}}"
    )
    prefilter = (
        f"{_PREFILTER_PATTERN}|{token_pattern}"
        if any(map(_is_plain, formats))
        else _PREFILTER_PATTERN
    )

    def scan(content: str) -> list[Span]:
        spans = list(_find_rule_spans(content, whole_matches))
        for match in re.finditer(token_pattern, content) if formats else ():
            shape = shape_of(match[0].rstrip("."))
            if (bits := _evidence_bits(shape, formats, background)) >= min_bits:
                spans.append(
                    (FORMAT_KIND, match.start(), match.start() + len(shape), bits)
                )
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    return lambda texts: [*map(scan, _prefilter_texts(texts, prefilter))]


def _find_rule_spans(content: str, whole_matches: bool = False) -> Iterator[Span]:
    group = 0 if whole_matches else "secret"
    for kind, (pattern, min_length) in SECRET_RULES.items():
        matches = (
            match
            for match in re.finditer(pattern, content)
            if len(match["secret"]) >= min_length
        )
        yield from ((kind, *match.span(group), None) for match in matches)


def _is_plain(name: str) -> bool:
    return str(name).endswith(PLAIN_SUFFIX)


def _evidence_bits(
    shape: str, formats: Mapping[str, Automaton], background: BackgroundModel
) -> float:
    """Return the highest log-likelihood ratio, in bits, of any format against its baselines."""
    is_key_like = (
        "0" in shape and len(shape) >= KEY_CHARS and any(map(str.isalpha, shape))
    )
    bits = -math.inf
    for name, automaton in formats.items():
        if is_key_like and not _is_plain(name):
            bits = max(bits, automaton.evidence(shape))
        if automaton.has_examples_like(shape):
            bits = max(
                bits, automaton.log_likelihood(shape) - background.log_likelihood(shape)
            )
    return bits
