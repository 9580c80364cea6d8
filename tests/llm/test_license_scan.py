"""Test that the pruned license scan matches a brute-force comparison of every passage and window with every template."""

import random
import re
import textwrap
from itertools import pairwise

import pytest
import regex

from clickfold.llm import license_templates as known
from clickfold.llm import queries
from clickfold.llm.license_scan import PASSAGE_DELIMITERS, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    get_physical_plan,
    generate_text,
    stored,
)


def bigrams(text: str) -> list:
    normalized = (
        text.lower()
        .replace("licenc", "licens")
        .replace("https:", "http:")
        .replace("&", " and ")
    )
    return list(pairwise(regex.findall(r"[\p{L}\p{N}]+", normalized)))


TEMPLATE_BIGRAMS = [
    (template.license, set(bigrams(template.text))) for template in known.TEMPLATES
]
TEMPLATE_LENGTHS = [len(bigrams(template.text)) for template in known.TEMPLATES]


def score_dice_match(a: set, b: set, license_id: str) -> tuple:
    return 2 * len(a & b) / (len(a) + len(b)), len(a & b), license_id


def reference_window_matches(doc_bigrams: list, threshold: float) -> list[tuple]:
    candidates = []
    selected = []
    covered_positions = set()
    for (license_id, template_bigrams), length in zip(
        TEMPLATE_BIGRAMS, TEMPLATE_LENGTHS
    ):
        for start in range(len(doc_bigrams) - length + 1):
            dice, num_shared, _ = match = score_dice_match(
                set(doc_bigrams[start : start + length]), template_bigrams, license_id
            )
            if dice >= threshold:
                positions = [
                    pos
                    for pos in range(start, start + length)
                    if doc_bigrams[pos] in template_bigrams
                ]
                candidates.append(
                    (
                        dice * num_shared,
                        match,
                        positions[0],
                        positions[0] - positions[-1] - 1,
                    )
                )
    for _, match, span_start, negated_length in sorted(candidates, reverse=True):
        if covered_positions.isdisjoint(
            span := range(span_start, span_start - negated_length)
        ):
            covered_positions.update(span)
            selected.append(match)
    return selected


def reference_license_scores(text: str, threshold: float) -> dict[str, float]:
    passages = map(
        bigrams,
        {
            text,
            *(
                part
                for pattern in PASSAGE_DELIMITERS
                for part in regex.split(pattern, text)
            ),
        },
    )
    best_matches = [
        max(score_dice_match(a, b, license_id) for license_id, b in TEMPLATE_BIGRAMS)
        for a in map(set, passages)
    ]
    best_matches += reference_window_matches(bigrams(text), threshold)
    return {
        license_id: dice
        for dice, _, license_id in sorted(best_matches)
        if dice >= threshold
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_corrupted_license_scores_match_brute_force(spark, threshold):
    rng, texts = random.Random(4), []
    # Deliberately corrupt the license texts and embed them in filler text.
    for seed, template in enumerate(
        [*known.TEMPLATES[:24], *rng.sample(known.TEMPLATES, 60)] * 2
    ):
        corruption_rate = rng.choice([0, 0.05, 0.1, 0.2])
        words = [
            word if rng.random() >= corruption_rate else generate_text(seed, seed % 3)
            for word in template.text.split(" ")
        ]
        texts.append(
            rng.choice(["\n", "\n\n", ". ", " "]).join(
                [generate_text(seed, seed % 9), " ".join(words), "end"]
            )
        )
    actual = by_id(scan_licenses(documents(spark, texts), threshold=threshold))
    for doc_id, text in enumerate(texts):
        assert {
            match.license: match.dice for match in actual[doc_id].licenses
        } == reference_license_scores(text, threshold)


def test_detects_licenses_in_headers_full_files_and_footers(spark):
    header = textwrap.indent(
        f"Copyright 2020 A. Person\n\n{known.MIT_GRANT}\n{known.MIT_TERMS}\n",
        " * ",
        bool,
    )
    texts = {
        "MIT": f"/*\n{header} */\n{generate_text(1, 50_000)}",
        "BSD-3-Clause": known.BSD_GRANT + known.BSD_THIRD_CLAUSE + known.BSD_TERMS,
        "LicenseRef-All-Rights-Reserved": f"{generate_text(2, 40)}. © 2020 Nobody. ALL RIGHTS RESERVED. Contact",
        "GPL-2.0": "Distributed under the GNU General Public Licence, version 2.",
    }
    actual = by_id(scan_licenses(documents(spark, texts.values())))
    assert [actual[doc_id].licenses[0].license for doc_id in range(len(texts))] == list(
        texts
    )


FULL_LICENSE_TEXTS = {
    "MIT": known.MIT_GRANT + known.MIT_TERMS,
    "ISC": known.ISC_GRANT + known.ISC_TERMS,
    "BSD-2-Clause": known.BSD_GRANT + known.BSD_TERMS,
    "BSD-3-Clause": known.BSD_GRANT + known.BSD_THIRD_CLAUSE + known.BSD_TERMS,
    **{
        spdx: (known.GNU_GRANT + known.GNU_TERMS).format(name=n, version=v)
        for spdx, n, v in known.GNU_LICENSES
    },
}


def test_detects_licenses_in_long_texts_regardless_of_layout(spark):
    cases = [
        (license_id, formatted_text)
        for license_id, text in FULL_LICENSE_TEXTS.items()
        for formatted_text in (
            textwrap.fill(text, 80),
            re.sub(r"([.:])\n", r"\1\n\n", text),
            text.replace(" ", "\n\n"),
        )
    ]
    actual = by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{generate_text(1, 900)}\n{text}\n{generate_text(2, 900)}"
                    for _, text in cases
                ],
            )
        )
    )
    best_matches = [
        [(match.license, match.dice) for match in actual[n].licenses[:1]]
        for n in range(len(cases))
    ]
    assert sum(
        match == [(license_id, 1.0)]
        for match, (license_id, _) in zip(best_matches, cases)
    ) == len(cases)


def test_reports_all_adjacent_licenses_but_not_similar_variants(spark):
    notices = {
        **FULL_LICENSE_TEXTS,
        "CC-BY-NC-4.0": "This work is licensed under CC BY-NC 4.0",
    }
    # The copyright holder is fictitious.
    custom_holder_text = FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Nobody Ltd"
    )
    texts = [
        f"{generate_text(1, 900)} {text} {generate_text(2, 900)}"
        for text in (" ".join(notices.values()), custom_holder_text)
    ]
    actual = by_id(
        scan_licenses(
            documents(spark, [re.sub(r"\.?\s+", " ", text) for text in texts])
        )
    )
    assert {match.license: match.dice for match in actual[0].licenses} == dict.fromkeys(
        notices, 1.0
    )
    assert actual[0].licenses[-1].passage == "this work is licensed under cc by nc 4 0"
    assert [match.license for match in actual[1].licenses] == ["BSD-3-Clause"]


def test_query_flags_only_documents_with_license_notices(spark, sample_site):
    result = queries.license_matches(spark, sample_site)
    expected_ids = {
        doc["doc_id"]
        for doc in stored(sample_site)
        if re.search("[Ll]icense|rights reserved", doc["text"])
    }
    assert {
        doc_id for doc_id, row in by_id(result).items() if row.license
    } == expected_ids
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_edge_case_rows_and_empty_tables(spark):
    docs = awkward(documents(spark, EDGE_CASE_TEXTS), "licenses")
    assert [row.licenses for row in scan_licenses(docs.union(docs)).collect()] == [
        []
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert not any(
        row.licenses
        for row in scan_licenses(docs, [known.LicenseTemplate("x", "one")]).collect()
    )
    assert scan_licenses(documents(spark, [])).collect() == []
