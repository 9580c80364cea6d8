"""Test BM25 retrieval against exhaustive scoring, and detection of full, partial and obfuscated benchmark leaks."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from clickfold.llm import bm25, decontamination, queries
from clickfold.llm.decontamination import (
    LeakThresholds,
    decontaminate,
    find_leaks,
    split_benchmark_items,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    generate_text,
    stored,
    table,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.7, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "CURSORS_AT_ONCE", 2000)
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 500).tolist() for _ in range(200)]
    passages = [
        *((rng.zipf(1.3, rng.integers(0, 80)) % 600).tolist() for _ in range(100)),
        *entries[::9],
        entries[-1],
    ]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    idf = {
        word: math.log(1 + (len(entries) - n + 0.5) / (n + 0.5))
        for word, n in doc_freq.items()
    }
    avg_length = np.mean(list(map(len, entries)))

    def bm25_score(query: list, entry: list) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        return sum(
            idf[word] * tf * 2.2 / (tf + length_norm)
            for word, tf in Counter(entry).items()
            if word in query
        )

    index = bm25.BlockMaxIndex(
        np.concatenate(entries),
        np.array(list(map(len, entries))),
        pd.Series(idf),
        avg_length,
    )
    pairs = np.array(
        [
            (n, index.terms.get_loc(w))
            for n, words in enumerate(passages)
            for w in words
            if w in idf
        ]
    )
    hits = [hit for batch in index.search(*pairs.T, threshold) for hit in zip(*batch)]
    all_scores = {
        (i, j): bm25_score(p, e) / bm25_score(e, e)
        for i, p in enumerate(passages)
        for j, e in enumerate(entries)
    }
    expected = {
        pair: score for pair, score in all_scores.items() if score >= threshold - 1e-9
    }
    assert len(hits) == len(expected) > 0
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_site):
    items = [item["text"] for item in stored(sample_site, "benchmark")]
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items)
        for doc in stored(sample_site)
    }
    actual = by_id(queries.benchmark_leaks(spark, sample_site))
    assert {
        doc_id: row.contaminated for doc_id, row in actual.items()
    } == expected and any(expected.values())


@pytest.mark.parametrize("index_words", [1_000_000, 900])
def test_detects_partial_and_obfuscated_leaks_at_any_offset(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    items = [
        (n, generate_text(n, 40), generate_text(100 + n, 20)) for n in range(30)
    ] + [(30, generate_text(30, 400), "B"), (31, "a b", None)]
    _, question, answer = items[7]
    edited_words = [
        word if pos % 12 else "zzz"
        for pos, word in enumerate(f"{question} {answer}".split())
    ]
    cases = [
        (f"Q: {question.upper().replace(' ', ',  ')}\nA: {answer}", (7, 1.0, 1.0)),
        (question, (7, 1.0, 0.0)),
        (answer, (7, 0.0, 1.0)),
        (" ".join(edited_words), (7, 0.825, 0.95)),
        (f"{items[30][1]} b", (30, 1.0, 1.0)),
        (" ".join(sorted(f"{question} {answer}".split())), None),
        (" ".join(question.split()[:6]) + " a b", None),
    ]
    padded_cases = [
        (f"{generate_text(999, offset)} {text} {generate_text(998, offset % 5)}", leak)
        for offset in range(70)
        for text, leak in cases
    ]
    padded_cases.append((f"{generate_text(997, 200_000)} {question}", (7, 1.0, 0.0)))
    actual = by_id(
        find_leaks(
            documents(spark, [text for text, _ in padded_cases]),
            table(spark, items * 2, ITEMS_SCHEMA),
        )
    )
    assert {
        i: (row.item_id, row.question_overlap, row.answer_overlap)
        for i, row in actual.items()
    } == {doc_id: leak for doc_id, (_, leak) in enumerate(padded_cases) if leak}


def reference_contamination(
    text: str, question: str, answer: str, overlap=0.5, words=10, run=13
) -> tuple | None:
    def count_matched_words(part: list, ngram_size: int) -> int:
        starts = (
            n
            for n in range(len(part) - ngram_size + 1)
            if f" {' '.join(part[n : n + ngram_size])} " in f" {text} "
        )
        return len({start + offset for start in starts for offset in range(ngram_size)})

    parts = question.split(), answer.split()
    counts = [
        (count_matched_words(part, min(4, len(part))), len(part)) for part in parts
    ]
    leaked = sum(count for count, size in counts if count >= overlap * size) >= min(
        words, sum(map(len, parts))
    )
    leaked = leaked or count_matched_words(parts[0] + parts[1], run)
    return (
        tuple(count / size if size else None for count, size in counts)
        if leaked
        else None
    )


@pytest.mark.parametrize(
    "limits", [{}, {"overlap": 0.2, "words": 3}, {"overlap": 1.0, "run": 8}]
)
def test_find_leaks_matches_exhaustive_verification(spark, limits):
    sizes = [(q, a) for q in (3, 9, 10, 12, 14, 40) for a in (1, 3, 18, 50, 120)] + [
        (0, 12),
        (4, 0),
    ]
    items = [
        (n, generate_text(n, q), generate_text(100 + n, a))
        for n, (q, a) in enumerate(sizes)
    ]
    items.append(
        (len(items), " ".join([generate_text(50, 2)] * 8), generate_text(51, 30))
    )
    texts = []
    # Deliberately split the synthetic items into fragments and embed them in filler text.
    for n, question, answer in items:
        words = f"{question} {answer}".split()
        ngrams = [
            " ".join(words[start : start + 4]) for start in range(0, len(words), 7)
        ]
        for fragments in (
            [question],
            [answer],
            [answer, question],
            ngrams,
            [" ".join(words[n % 5 :][:14])],
        ):
            texts.append(
                f"{generate_text(200 + n, n)} {f' {generate_text(300 + n, 150)} '.join(fragments)} {generate_text(400 + n, 9)}"
            )
    all_overlaps = {
        (i, n): reference_contamination(text, q, a, **limits)
        for i, text in enumerate(texts)
        for n, q, a in items
    }
    expected = {pair: overlaps for pair, overlaps in all_overlaps.items() if overlaps}
    actual = find_leaks(
        documents(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        LeakThresholds(**limits),
    ).collect()
    assert len(actual) == len(expected) > 0
    assert {
        (row.doc_id, row.item_id): (row.question_overlap, row.answer_overlap)
        for row in actual
    } == expected


def test_long_contiguous_match_is_a_leak_regardless_of_overlap_ratio(spark):
    long_question = generate_text(1, 400).split()
    completion = generate_text(2, 59).split()
    benchmark = [
        (0, f"{' '.join(long_question)}? Answer: {generate_text(3, 40)}"),
        (1, " ".join(completion)),
    ]
    cases = [
        (long_question[100:299], (0, 199 / 400, 0.0)),
        (long_question[7:20], (0, 13 / 400, 0.0)),
        (completion[16:44], (1, 14 / 30, 14 / 29)),
        (completion[24:37], (1, 6 / 30, 7 / 29)),
        (completion[28:41], (1, 0.0, 11 / 29)),
        (completion[24:36], None),
        ([*long_question[:12], "zzz", *long_question[9:21]], None),
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(4, 50)} {' '.join(words)} {generate_text(5, 50)}"
            for words, _ in cases
        ],
    )
    actual = by_id(
        find_leaks(
            docs,
            split_benchmark_items(table(spark, benchmark, "item_id long, text string")),
        )
    )
    assert {
        i: (row.item_id, row.question_overlap, row.answer_overlap)
        for i, row in actual.items()
    } == {doc_id: leak for doc_id, (_, leak) in enumerate(cases) if leak}


def test_contiguous_match_can_span_answer_label(spark):
    question = generate_text(1, 40).split()
    answer = generate_text(2, 40).split()
    benchmark = table(
        spark,
        [(0, " ".join([*question, "Answer:", *answer]))],
        "item_id long, text string",
    )
    runs = [
        [*question[-n:], *label, *answer[: 13 - n]]
        for n in range(1, 13)
        for label in ([], ["Answer:"])
    ]
    runs += [[*question[40 - n :], "Answer:", *answer[: 12 - n]] for n in range(13)]
    too_short = [*question[-6:], "Answer:", *answer[:5]]
    actual = by_id(
        find_leaks(
            documents(spark, map(" ".join, [*runs, too_short])),
            split_benchmark_items(benchmark),
        )
    )
    assert sorted(actual) == list(range(len(runs)))


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? Pick one. Answer: so",
        "Who? When?\nThen",
        "a b c d e",
        "Is it?",
        None,
    ]
    actual = split_benchmark_items(
        table(spark, enumerate(texts), "item_id long, text string")
    ).collect()
    expected = [
        ("Why? Pick one. ", " so"),
        ("Who? When?", "Then"),
        ("a b c", "d e"),
        ("Is", "it?"),
        ("", ""),
    ]
    assert [tuple(row)[1:] for row in actual] == expected


def test_decontaminate_drops_leaks_and_keeps_edge_case_rows(spark):
    unspaced_text = "这是一个为测试而编造的问题没有任何空格"
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "fine")]
    leaked_rows = [(3, generate_text(1, 30)), (None, f"前言{unspaced_text}。")]
    docs = awkward(
        table(spark, clean_rows + leaked_rows, DOCUMENTS_SCHEMA), "row_hash", "bm25"
    )
    decontaminated_df = decontaminate(
        docs,
        table(
            spark,
            [(None, generate_text(1, 30)), (1, None, None), (2, "", unspaced_text)],
            ITEMS_SCHEMA,
        ),
    )
    assert decontaminated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in decontaminated_df.collect()
    ) == Counter(clean_rows)


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["a text"]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            documents(spark, []),
            table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, [None]),
            table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA),
        ).count()
        == 0
    )
