"""Classify pages by URL using site rules, falling back to a weighted vocabulary."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm.batches import (
    chunked_udf,
    lower_ascii,
    text_or_empty,
    with_struct_fields,
)

# Starter vocabulary for pornography, gambling, pharma spam, piracy and advertising. Strict terms
# are rarely false positives. Soft terms often are, so more common words have lower weights.
STRICT_TERMS = "camgirl casino casinos cialis hentai keygen porn porno viagra warez xxx"
SOFT_TERMS_BY_WEIGHT = {
    1.5: "adult bets betting erotic escort gambling jackpot nude payday pills sex spam",
    1.0: "ads adserver affiliate bet crack dating pharmacy poker popup slots torrent track tracker",
    0.5: "bonus buy cash cheap click farm free girls hot live loans prize webcam win",
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})
_TERM_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


class SiteRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _soft_weights() -> dict[str, float]:
    return {
        t: weight
        for weight, terms in SOFT_TERMS_BY_WEIGHT.items()
        for t in terms.split()
    }


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any strict term, or distinct soft terms meeting both thresholds."""

    strict: Sequence[str] = tuple(STRICT_TERMS.split())
    soft: Mapping[str, float] = field(default_factory=_soft_weights)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
    url: str = "url",
) -> DataFrame:
    """Add a ``verdict`` of ``allow`` or ``block`` to every row, with columns that explain it.

    The longest matching rule applies, and ``block`` wins ties. If no rule matches, the verdict
    depends on the vocabulary terms found in one Aho-Corasick pass over the lowercased,
    percent-decoded URL. A term must have no adjacent letters, so ``sex`` does not match ``essex``.
    Rules are looked up by domain, so ``rules`` can be a large blocklist.

    Also adds ``host``, ``path``, ``rule`` (null if none matches), ``strict_hits`` (occurrences),
    ``soft_hits`` (distinct terms), their ``soft_weight`` and all matched ``terms``, overwriting
    existing columns with those names. Rows are classified independently, with no length limit or
    shuffle, so duplicates are preserved and empty input gives empty output. A URL that is null or
    lacks ``://`` has an empty host and path. Null and empty URLs are allowed.
    """
    url_expr = text_or_empty(url)
    hits_df = with_struct_fields(pages, _term_hits(url_expr, vocabulary))
    parsed_df = hits_df.withColumns(
        {"host": url_host(url_expr), "path": url_path(url_expr)}
    )
    matched_df = with_struct_fields(
        parsed_df, _match_longest_rule(pages.sparkSession, rules)
    )
    blocked_by_terms = (F.col("strict_hits") > 0) | (
        (F.col("soft_hits") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )
    term_verdict = F.when(blocked_by_terms, "block").otherwise("allow")
    return matched_df.withColumn("verdict", F.coalesce("verdict", term_verdict))


def _match_longest_rule(spark: SparkSession, rules: Sequence[SiteRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    rules_by_host = defaultdict(list)
    for verdict, host, path in rules:
        rules_by_host[host.lower()].append((len(host + path), verdict, host, path))
    max_labels = 1 + max((host.count(".") for host in rules_by_host), default=0)
    broadcast_rules = spark.sparkContext.broadcast(dict(rules_by_host))

    def match_rule(host: str, path: str) -> tuple[str, str] | None:
        labels = host.rsplit(".", max_labels)[-max_labels:]
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            rule for domain in domains for rule in broadcast_rules.value.get(domain, ())
        )
        if not (matches := [rule for rule in candidates if path.startswith(rule[-1])]):
            return None
        _, verdict, rule_host, prefix = max(matches)
        return rule_host + prefix, verdict

    def match_batch(hosts: pa.Array, paths: pa.Array) -> list[tuple[str, str] | None]:
        return list(map(match_rule, hosts.to_pylist(), paths.to_pylist()))

    return chunked_udf(match_batch, _RULE_MATCH_TYPE)("host", "path")


def _term_hits(url_expr: Column, vocabulary: Vocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in strict_terms | weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def count_hits(url: str) -> tuple[int, int, float, list[str]]:
        padded = f" {unquote(url).lower()} "
        matches = [
            term
            for end_index, term in (automaton.iter(padded) if len(automaton) else ())
            if not padded[end_index - len(term)].isalpha()
            and not padded[end_index + 1].isalpha()
        ]
        terms = sorted(set(matches))
        soft_weights = [weights[term] for term in terms if term not in strict_terms]
        return (
            sum(term in strict_terms for term in matches),
            len(soft_weights),
            float(sum(soft_weights)),
            terms,
        )

    return chunked_udf(
        lambda urls: [count_hits(url) for url in urls.to_pylist()], _TERM_HITS_TYPE
    )(url_expr)
