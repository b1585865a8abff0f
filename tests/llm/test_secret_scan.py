"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from earnmark.llm import queries, secret_scan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_df, get_sample_data_dir

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

# Fake values that follow real credential formats.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIAMADEUP012345"
KEY = "q7ZxK2vN9pLw4RtY8bHs3Jd"
FRAGMENTS = [
    *"😀é=: \n'\"x",
    "token=",
    "API_Key : '",
    "ſecret=",
    "passwd",
    "1234567",
    HEX,
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*make_edge_case_rows(10), *((n, generate_text(n, 100)) for n in range(100))],
    )
    return secret_scan.train_model(secret_scan.generate_training_samples(docs))


def reference_secret_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_secret_edge_case_rows():
    rng = random.Random(2)
    fragments = [*FRAGMENTS, HEX[1:], ACCESS, ACCESS[:-1], KEY, "\ufeff"]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(300)
    ]
    return [*make_edge_case_rows(), *random_rows, (400, f"é token={HEX} " * 3000)]


def test_known_pattern_spans_match_regex_reference(spark, model):
    rows = make_secret_edge_case_rows()
    findings = secret_scan.find_secrets(documents(spark, rows), model).collect()
    pattern_matches = [
        (doc_id, *(s for s in spans if s.kind != "random"))
        for doc_id, spans in findings
    ]
    assert to_multiset(pattern_matches) == to_multiset(
        (doc_id, *reference_secret_spans(text)) for doc_id, text in rows
    )


def test_redaction_replaces_exactly_the_detected_spans(spark, model):
    docs = documents(spark, make_secret_edge_case_rows())
    expected = []
    scanned = docs.select("text", secret_scan.secret_spans(col("text"), model))
    for text, spans in scanned.collect():
        characters = list(text or "")
        for _, start, end in spans:
            characters[start:end] = "\uffff" * (end - start)
        expected.append([text and re.sub("\uffff+", "[SECRET]", "".join(characters))])
    redacted = secret_scan.redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert to_multiset(redacted.select("text")) == to_multiset(expected)


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.digits + letters
        for letters in (string.ascii_letters, string.ascii_uppercase)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = """
        AbstractSingletonProxyFactoryBean maximum_retry_attempts DEFAULT_TIMEOUT_SECONDS
        getElementsByTagName internationalization com/example/project/settings 4111111111111111
        convertUtf8ToString Donaudampfschifffahrt state-of-the-art-results annual_report_2024
    """.split()
    rows = list(enumerate(f"see {value}, then" for value in [*keys, *identifiers]))
    findings = dict(secret_scan.find_secrets(documents(spark, rows), model).collect())
    assert sum(
        findings[n] == [("random", 4, 36)] for n in range(len(keys))
    ) >= 0.97 * len(keys)
    assert [text for n, text in rows[len(keys) :] if findings[n]] == []


def test_likelihood_ratio_reflects_training_labels(spark):
    samples = (
        [("abab", True)] * 50 + [("aabb", False)] * 50 + [(None, True), ("é", False)]
    )
    model = secret_scan.train_model(
        make_df(spark, "value string, is_random boolean", samples)
    )
    values = make_df(spark, "value string", [["baba"], ["aaaa"]])
    alternating, constant = values.select(model.evidence(col("value"))).collect()
    assert alternating[0] > 10 and constant[0] < -10


def test_sample_data_is_scanned_without_python_udfs_or_shuffles(spark):
    result = queries.secret_findings(spark, get_sample_data_dir("sf0.01"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", size="sf0.01"):
        spans = reference_secret_spans(text, whole_matches=True)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(s[0] == rule[0] for s in spans) for rule in SECRET_PATTERNS),
                digest,
            )
        )
    rows = result.collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    assert sum(bool(row.spans) and not row.n_assign for row in rows) <= len(rows) // 200


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f"😀 token = '{HEX}' passwd=short"),
        (2, f"API_KEY:{ACCESS}"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {1: "assign:2:43,hex:11:43", 2: "assign:0:24,access:8:24", 3: ""}
    actual = queries.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "base_sha256"
    )
    assert dict(actual.collect()) == {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected_spans.items()
    }


def test_empty_input_returns_no_findings(spark):
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()
