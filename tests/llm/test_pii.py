"""Finding and masking personal data. All names, numbers and keys here are made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cohortsmith.llm import PiiDetector, jobs
from cohortsmith.llm.label_model import PRIOR_ACCURACY, estimate_accuracies
from cohortsmith.llm.pii import PII_TYPES
from cohortsmith.llm.pii_rules import BASE_PATTERNS
from tests.llm import plain, plain_models
from tests.llm.corpora import read_texts_by_id, table
from tests.support import collect_as_dict

MASKING_CASES = {
    "😀 Write to jo@example.org, or 10.0.0.255.": "😀 Write to [EMAIL], or [IP].",
    "Pay 4111 1111 1111 1111 or ring +1 (555) 555-0100!": "Pay [CARD] or ring [PHONE]!",
    "Both +192.168.100.200 overlap": "Both [PHONE] overlap",
    "Please call 555-555-0142 today": "Please call [NUMBER] today",
    "SSN: 900-12-3456": "SSN: [NUMBER]",
    "Dear Alice Smith, hello": "Dear [PERSON], hello",
    "ask Dr. Jones": "ask [PERSON]",
    "who lives at 12 Maple Street now": "who lives at [ADDRESS] now",
    "jo [at] example [dot] com": "[CONTACT]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "The General Public License applies in New York.",
    "See commit 0123456789abcdef0123456789abcdef for version 300.1.2.3.",
    "ISBN 978-3-16-148410-0 sold from 1999-2004, at 3.14159265 each.",
    "Kalo Kalo and Mine Ruta have 4111111111111112 of them.",
]


@pytest.fixture(scope="module")
def untaught(no_docs):
    return PiiDetector.fit(no_docs)


def test_pii_job_matches_reference(spark, medium_dir):
    texts = read_texts_by_id(medium_dir)
    for row in jobs.personal_data(spark, medium_dir).collect():
        text = texts.pop(row.doc_id)
        spans = plain.base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS
        )
        assert row.spans.startswith(serialized) and (
            "secret" in row.spans or 'token = "' not in text
        )
        assert any(map(str.isdigit, text)) or not row.spans
        assert row.n_spans == row.spans.count(":") // 2
    assert not texts


def test_optimized_patterns_match_reference_patterns(spark, untaught):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+ ()0é😀\n",
        "1.",
        "255.",
        "0256",
        "007.",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49",
    ]
    rows = [(i, "".join(rng.choices(fragments + ["1.2."], k=60))) for i in range(600)]
    spans_by_id = collect_as_dict(untaught.find(table(spark, rows)), "doc_id", "spans")
    kind_counts = Counter()
    for doc_id, text in rows:
        base_spans = [
            (s.kind, s.start, s.end)
            for s in spans_by_id[doc_id]
            if s.kind in BASE_PATTERNS
        ]
        assert sorted(base_spans) == sorted(plain.base_spans(text))
        kind_counts.update(span[0] for span in base_spans)
    assert min(kind_counts[kind] for kind in BASE_PATTERNS) > 20


def test_label_model_adds_spans_without_redacting_non_pii(spark):
    docs = table(spark, list(enumerate([*MASKING_CASES, *NON_PII_TEXTS])))
    detector = PiiDetector.fit(docs)
    redacted = collect_as_dict(detector.redact(docs), "doc_id", "text")
    assert redacted == dict(enumerate([*MASKING_CASES.values(), *NON_PII_TEXTS]))
    assert detector.accuracies["person"]["gazetteer: family name"] > PRIOR_ACCURACY


def test_label_model_spans_match_reference(spark):
    rng = random.Random(0)
    words = " ".join([*MASKING_CASES, *NON_PII_TEXTS]).split()

    def sample_snippet():
        return " ".join(
            words[(start := rng.randrange(len(words))) : start + rng.randint(1, 7)]
        )

    texts = {i: " ".join(sample_snippet() for _ in range(12)) for i in range(300)}
    docs = table(spark, texts.items())
    detector = PiiDetector.fit(docs)
    expected = {
        i: plain_models.find_pii_spans(detector.weights, text)
        for i, text in texts.items()
    }
    assert collect_as_dict(detector.find(docs), "doc_id", "spans") == expected
    assert {kind for spans in expected.values() for *_, kind in spans} == set(PII_TYPES)


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs, untaught):
    assert Counter(untaught.redact(odd_docs).collect()) == Counter(odd_docs.collect())
    assert untaught.redact(no_docs).collect() == []


def test_handles_long_character_runs_and_many_spans(spark, untaught):
    texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "é a@b.cd " * 20_000]
    redacted = collect_as_dict(
        untaught.redact(table(spark, list(enumerate(texts)))), "doc_id", "text"
    )
    assert redacted == dict(enumerate([*texts[:3], "é [EMAIL] " * 20_000]))


def test_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)
