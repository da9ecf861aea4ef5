"""Test secret scanning against a Python reference. All credentials and tokens are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sproutline.llm import queries, randomness, secret_scan
from tests.compare import sort_rows, rows
from tests.llm.corpus import documents, generate_text
from tests.test_physical_plans import get_query_plan

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX_DIGITS = "0123456789abcdef"


def reference_spans(text):
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    matches = [("assign", m) for m in assignments if len(m[2]) >= 12]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def spans_by_id(docs):
    findings = secret_scan.find_secrets(docs).select("doc_id", "spans").collect()
    return {doc_id: [tuple(span) for span in spans] for doc_id, spans in findings}


def token(rng, encoding, length):
    return "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))


def test_base_rule_spans_match_reference_regexes(spark):
    fragments = [
        "token",
        "Api_Key",
        "SECRET",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    fragments += ["AKIA", "AKIAZZZZZZZ", "0123456", "abcdef01", "x"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts.append(f"😀 {HEX_DIGITS} " * 5000)
    for doc_id, spans in spans_by_id(documents(spark, texts)).items():
        assert [span for span in spans if span[0] != "random"] == reference_spans(
            texts[doc_id]
        )


def test_randomness_statistics_match_reference_formulas(spark):
    rng = random.Random(0)
    tokens = [token(rng, name, 300) for name in randomness.ENCODINGS] + [
        "ab" * 20,
        HEX_DIGITS * 3,
    ]
    text = col("text")
    encoding = randomness.infer_encoding(text)
    actual = rows(
        documents(spark, tokens),
        "doc_id",
        encoding,
        randomness.run_randomness_tests(text, encoding),
    )
    assert [name for _, name, _ in actual] == [*randomness.ENCODINGS, "hex", "hex"]
    for symbols, (_, name, scores) in zip(tokens, actual):
        alphabet, n = randomness.ENCODINGS[name], len(symbols)
        k, p_digit = len(alphabet), np.mean([symbol.isdigit() for symbol in alphabet])
        values = np.array([alphabet.index(symbol) for symbol in symbols]) - (k - 1) / 2
        chi_squared = sum(
            (symbols.count(symbol) - n / k) ** 2 / (n / k) for symbol in alphabet
        )
        n_runs = 1 + np.count_nonzero(np.diff(values > 0))
        assert list(scores.values()) == pytest.approx(
            [
                max(chi_squared - (k - 1), 0) ** 2 / (2 * (k - 1) * (n - 1) / n),
                (sum(map(str.isdigit, symbols)) - n * p_digit) ** 2
                / (n * p_digit * (1 - p_digit)),
                (n_runs - (n + 1) / 2) ** 2 / ((n - 1) / 4),
                (values[1:] @ values[:-1] / np.var(range(k)) / math.sqrt(n - 1)) ** 2,
            ]
        )


def test_detects_random_keys_among_long_words_with_low_false_discovery_rate(spark):
    rng = random.Random(0)
    encodings = [name for name in randomness.ENCODINGS if name != "hex"]
    keys = [
        token(rng, name, rng.randint(32, 64)) for name in encodings for _ in range(30)
    ]
    parts = "get user account balance from remote service factory config item list v2".split()
    styles = ["".join, "_".join, "/".join, lambda words: "".join(map(str.title, words))]
    non_secrets = [
        rng.choice(styles)(rng.choices(parts, k=rng.randint(4, 9))) for _ in range(3000)
    ]
    non_secrets += ["A" * 40, string.ascii_letters + string.digits, "Ab1" * 15]
    texts = [f"é {text} end" for text in keys + non_secrets]

    findings = spans_by_id(documents(spark, texts))

    hits = [
        n for n, spans in findings.items() if ("random", 2, len(texts[n]) - 4) in spans
    ]
    true_positives = sum(n < len(keys) for n in hits)
    assert true_positives >= 0.9 * len(keys) and len(
        hits
    ) - true_positives <= 0.01 * len(hits)


def test_detection_threshold_rises_with_same_length_token_count(spark):
    key = token(random.Random(0), "base36", 24)
    word = "internationalizationwork"
    for other_tokens, is_detected in [
        ([], True),
        ([word] * 2000, False),
        ([word * 2] * 2000, True),
    ]:
        assert (
            bool(spans_by_id(documents(spark, [key, " ".join(other_tokens)]))[0])
            == is_detected
        )


def test_masks_overlapping_spans_and_preserves_other_text(spark):
    key = token(random.Random(1), "base64", 48)
    clean_text = generate_text(random.Random(0), 500)
    cases = {
        f'\ufeff😀 token = "{HEX_DIGITS}" \ufeffé {key}==.': '\ufeff😀 [SECRET]" \ufeffé [SECRET].',
        f"{HEX_DIGITS}AKIA{'Z' * 14}": "[SECRET]",
        f"passwd={HEX_DIGITS}x{HEX_DIGITS}-tail {clean_text}": f"[SECRET] {clean_text}",
        f"token=short {clean_text}": f"token=short {clean_text}",
    }
    masked_df = secret_scan.mask_secrets(documents(spark, list(cases)))
    assert rows(masked_df) == list(enumerate(cases.values()))


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs, no_docs):
    assert rows(secret_scan.mask_secrets(odd_docs)) == rows(odd_docs)
    assert not any(spans_by_id(odd_docs).values())
    assert spans_by_id(no_docs) == {}


def test_scans_sample_without_python_udfs_or_shuffle(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = reference_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        )
        expected.append(
            (doc_id, *(counts[k] for k in secret_scan.BASE_RULES), digest.hexdigest())
        )
    findings_df = queries.secret_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(findings_df))
    assert rows(findings_df.drop("spans")) == sort_rows(expected)
