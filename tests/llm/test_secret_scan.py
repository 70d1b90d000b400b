"""All credentials here are fake, generated from seeded random characters."""

import hashlib
import math
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from metricmill.llm.format_automata import infer_automaton, shape_of
from metricmill.llm.queries import secret_spans
from metricmill.llm.secret_scan import (
    MAX_FORMATS,
    find_secrets,
    learn_formats,
    redact_secrets,
    rule_labelled_credentials,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX = "0123456789abcdef"


def make_fake_secret(seed: int, prefix: str, alphabet: str, length: int) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_rule_spans(text: str, whole: bool = False) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A), 2, 8),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    ]
    valid_matches = [
        (k, m, g)
        for k, matches, g, min_len in rules
        for m in matches
        if len(m[g]) >= min_len
    ]
    spans = [(k, *m.span(0 if whole else g)) for k, m, g in valid_matches]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(1)
    examples = [
        "g_" + "0" * (1 + int(math.log(rng.random(), 0.8))) for _ in range(1000)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.moves) == 4
    assert automaton.log_likelihood("g_" + "0" * 100) == pytest.approx(
        math.log2(0.8**99 / 5), 0.1
    )
    assert automaton.log_likelihood("g0") == automaton.log_likelihood("g_") == -math.inf


def test_learned_formats_detect_held_out_credentials_without_false_positives(frame):
    specs = {
        "service": ("zz_test_", ascii_letters + digits, 32),
        "upper": ("", HEX.upper(), 40),
    }
    examples = [
        (name, make_fake_secret(i, *spec))
        for name, spec in specs.items()
        for i in range(300)
    ]
    invalid_examples = [
        (None, "a1" * 10),
        ("service", None),
        ("word", "onlylowercaseletters"),
    ]
    formats = learn_formats(
        frame(examples + invalid_examples, "label string, secret string")
    )
    assert formats.keys() == specs.keys()

    held_out = [
        make_fake_secret(i, *spec) for spec in specs.values() for i in range(1000, 1100)
    ]
    non_secrets = "internationalization2024 mail7.example.com 4000000000000000 2024-03-14T10-37-00Z"
    rows = [
        (1, " and ".join(f"{token}." for token in held_out)),
        (2, f"{non_secrets} {generate_text(1, 500)}"),
    ]
    rows.append((3, "1 " + "." * 1_000_000))
    results = collect_by_key(find_secrets(frame(rows, DOCS_SCHEMA), formats))
    detected = {rows[0][1][span.start : span.end] for span in results[1].secrets}
    assert detected <= set(held_out) and len(detected) >= 0.95 * len(held_out)
    assert results[2].secrets == results[3].secrets == []


def test_learn_formats_samples_smallest_hashes_for_common_and_rare_labels(frame):
    examples = [
        ("common" if i % 500 else "rare", make_fake_secret(i, "k1", HEX, 20))
        for i in range(5000)
    ]
    credentials = frame(examples * 2, "label string, secret string").repartition(7)
    sorted_by_hash = sorted(
        {*credentials.selectExpr("xxhash64(secret)", "label", "secret").collect()}
    )
    assert learn_formats(credentials, examples_per_format=50) == {
        label: infer_automaton(
            [shape_of(row.secret) for row in sorted_by_hash if row.label == label][:50]
        )
        for label in ("common", "rare")
    }


def test_rejects_too_many_labels(frame):
    examples = [
        (str(i), make_fake_secret(i, "k1", HEX, 20)) for i in range(MAX_FORMATS + 1)
    ]
    with pytest.raises(ValueError, match="labels"):
        learn_formats(frame(examples, "label string, secret string"))


def test_rules_match_reference_on_edge_cases(frame):
    texts = [
        None,
        "",
        f'😀 ApiKey" : "{make_fake_secret(1, "", HEX, 40)}" token=short secret=token=abc',
        f"{make_fake_secret(2, 'AKIA', ascii_uppercase, 12)} {make_fake_secret(2, 'AKIA', ascii_uppercase, 11)}",
        f"{'f' * 31} {'f' * 32} toKen=abcdefgh",
        "PASSWD=abcdefgh",
        f"{generate_text(1, 200_000)} password: abcdefgh",
    ]
    docs = frame([(None, text, 1) for text in texts * 2], f"{DOCS_SCHEMA}, secrets int")
    results = find_secrets(docs, {}).collect()
    assert len(results) == 2 * len(texts)
    assert all(
        [s[:3] for s in row.secrets] == reference_rule_spans(row.text or "")
        for row in results
    )


def test_redacts_secrets_matched_only_by_learned_format(frame):
    labelled = [
        f'token = "{make_fake_secret(i, "", HEX.upper(), 40)}"' for i in range(30)
    ]
    texts = [
        *labelled,
        f"é {make_fake_secret(99, '', HEX.upper(), 40)} end",
        "clean",
        None,
    ]
    docs = frame([(text, -1) for text in texts], "text string, n_chars long")
    redacted = redact_secrets(
        docs, learn_formats(rule_labelled_credentials(docs)), length="n_chars"
    )
    assert redacted.dtypes == docs.dtypes
    expected_redacted = [('token = "[SECRET]"', 18)] * 30 + [("é [SECRET] end", 14)]
    assert collect_sorted_rows(redacted) == [
        ("clean", -1),
        *expected_redacted,
        (None, -1),
    ]


@pytest.mark.parametrize(
    "kind",
    [(ascii_letters + digits, 32), (ascii_letters + digits, 12), (ascii_letters, 24)],
)
def test_detects_unprefixed_short_and_alphabetic_keys_outside_assignments(frame, kind):
    held_out = [make_fake_secret(i, "", *kind) for i in range(1000, 1040)]
    texts = [
        f"{generate_text(i, 100)} token={make_fake_secret(i, '', *kind)}"
        for i in range(300)
    ]
    texts += [
        f"{generate_text(i, 50).capitalize()} {key} end."
        for i, key in enumerate(held_out)
    ]
    docs = frame(list(enumerate(texts)), DOCS_SCHEMA)
    rows = find_secrets(docs, learn_formats(rule_labelled_credentials(docs))).collect()
    detected = {
        r.text[s.start : s.end] for r in rows if r.doc_id >= 300 for s in r.secrets
    }
    assert detected <= set(held_out) and len(detected) >= 0.95 * len(held_out)


def test_handles_empty_input(frame):
    docs = frame([], DOCS_SCHEMA)
    assert (
        find_secrets(docs, learn_formats(rule_labelled_credentials(docs))).count() == 0
    )


def test_query_assignment_spans_start_at_key_name(spark, frame, tmp_path):
    cases = [
        (f'😀 token = "{make_fake_secret(1, "", HEX, 40)}"', "assign:2:51,hex:11:51"),
        (
            f"API_KEY:{make_fake_secret(2, 'AKIA', ascii_uppercase, 12)}",
            "assign:0:24,access:8:24",
        ),
        ("password=abcdefg my_passwd=abcdefgh", "assign:20:35"),
        (None, ""),
    ]
    docs = frame([(i, text) for i, (text, _) in enumerate(cases)], DOCS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_key(secret_spans(spark, str(tmp_path)))
    for i, (_, rule_spans) in enumerate(cases):
        row = results[i]
        assert (
            ",".join(span for span in row.spans.split(",") if "format" not in span)
            == rule_spans
        )
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == rule_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_query_preserves_rule_spans_and_adds_learned_format_spans(spark, sample_dir):
    results = collect_by_key(secret_spans(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        row = results[doc["doc_id"]]
        expected = reference_rule_spans(doc["text"], whole=True)
        rule_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            rule_spans.count("assign"),
            rule_spans.count("hex"),
        )
        assert (
            ",".join(span for span in row.spans.split(",") if "format" not in span)
            == rule_spans
        )
    assert sum(row.n_format for row in results.values()) > 0
