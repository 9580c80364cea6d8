"""Test secret spans against a reference regex scan, and entropy against per-window counts. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickfold.llm import queries
from clickfold.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    get_physical_plan,
    stored,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
# Fake key, used only for testing.
RANDOM_KEY = "q7Zp2LxV9mRt4KcW8bNy3HdF"


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_scan(spark, sample_site):
    actual = by_id(queries.secret_spans(spark, sample_site))
    for doc in stored(sample_site):
        spans, row = reference_secret_spans(doc["text"]), actual[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == kind for s in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)


def test_spans_and_redaction_on_fuzzed_texts(spark):
    # Fake credential fragments, concatenated at random.
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        "abc12",
        "AKIA",
        "Z" * 15,
        "0f" * 6,
        RANDOM_KEY,
    ]
    fragments += [" ", "\n", "é\U0001f600", "\ufeff"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        "token=token: abcdefgh",
    ]
    texts.append("é passwd=madeup1 " * 20_000)
    actual = by_id(
        redact_secrets(scan_secrets(awkward(documents(spark, texts), "secrets")))
    )
    for doc_id, text in enumerate(texts):
        spans = [tuple(span)[:3] for span in actual[doc_id].secrets]
        assert [
            span for span in spans if span[0] in PATTERNS
        ] == reference_secret_spans(text)
        redacted_positions = {
            pos for _, start, end in spans for pos in range(start, end)
        }
        remaining_text = text and "".join(
            character
            for pos, character in enumerate(text)
            if pos not in redacted_positions
        )
        assert (
            actual[doc_id].text and actual[doc_id].text.replace("[SECRET]", "")
        ) == remaining_text
        assert not reference_secret_spans(actual[doc_id].text)


@pytest.mark.parametrize(
    "of_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, of_class):
    rng, width = random.Random(1), of_class.window
    values = [
        "".join(rng.choices(of_class.alphabet[:size], k=rng.randint(width, 70)))
        for size in range(1, 100)
    ]

    def entropy(window: str) -> float:
        return -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )

    for text, actual in (
        documents(spark, values)
        .select("text", max_window_entropy(F.col("text"), of_class))
        .collect()
    ):
        assert actual == pytest.approx(
            max(entropy(text[i : i + width]) for i in range(len(text) - width + 1)),
            abs=1e-5,
        )


def test_detects_random_keys_of_every_character_class(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ]
    texts = [
        f"use {''.join(rng.choices(alphabet, k=40))} here"
        for alphabet in alphabets
        for _ in range(100)
    ]
    actual = [
        [(s.start, s.end) for s in row.secrets]
        for row in scan_secrets(documents(spark, texts)).collect()
    ]
    assert actual.count([(4, 44)]) >= 0.98 * len(texts)


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    benign_texts = [
        "Zwanzigjahrpflichtversicherung",
        "AbstractSingletonProxyFactoryBean",
        "src/main/java/org/widgets/QuickFoxJumps",
        "3f2b8c1e-9d47-4a65-b0e3-7c19d5f8a246",
        "integrity sha384-" + RANDOM_KEY,
        "EXAMPLE" + RANDOM_KEY,
    ]
    docs = documents(spark, [*benign_texts, "password=example"])
    assert [
        doc_id for doc_id, row in by_id(scan_secrets(docs)).items() if row.secrets
    ] == [len(benign_texts)]
    assert sum(
        bool(row.secrets) for row in scan_secrets(docs, allowed=AllowList()).collect()
    ) >= len(benign_texts)


def test_plan_has_no_python_udf_or_shuffle(spark, sample_site):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(queries.secret_spans(spark, sample_site)),
    )


def test_empty_table(spark):
    assert redact_secrets(scan_secrets(documents(spark, []))).collect() == []
