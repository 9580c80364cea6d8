"""Test that each pipeline stage is applied and that clean documents pass through unchanged."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickfold.llm.queries import read_table
from clickfold.runtime import stage_to_parquet
from clickfold.sources.files import Files
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    generate_text,
    stored,
    table,
)


def test_output_of_each_stage(spark, sample_site):
    results = [read_table(spark, sample_site)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_to_parquet(stage(spark, results[-1], sample_site)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, language_filtered, deduplicated, decontaminated, redacted = map(
        by_id, results[:-1]
    )

    assert len(language_filtered) >= 0.995 * len(raw)
    assert (
        0.98 * len({row.text for row in language_filtered.values()})
        <= len(deduplicated)
        == len({r.text for r in deduplicated.values()})
    )
    items = [item["text"] for item in stored(sample_site, "benchmark")]
    assert decontaminated == {
        i: raw[i]
        for i, row in deduplicated.items()
        if not any(item in row.text for item in items)
    }

    credential_pattern = re.compile(r"password=|token = |AKIA")
    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    for doc_id, row in redacted.items():
        assert not credential_pattern.search(row.text) and row.n_chars == len(row.text)
        assert row == decontaminated[doc_id] or credential_pattern.search(
            decontaminated[doc_id].text
        )

    mixed = results[-1].collect()
    assert set(Counter(row.doc_id for row in mixed).values()) >= {1, 2}
    total_words = sum(len(row.text.split()) for row in redacted.values())
    assert sum(row.size for row in mixed) == pytest.approx(total_words, rel=0.02)


def write_corpus_tables(spark, data_dir, docs, items) -> str:
    awkward(
        table(spark, docs, DOCUMENTS_SCHEMA), "secrets", "size", "lang_pred"
    ).write.parquet(f"{data_dir}/documents.parquet")
    awkward(table(spark, items, "item_id long, text string"), "question").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_edge_case_rows(spark, tmp_path):
    # The password is a fake test value.
    texts = [
        generate_text(1, 80),
        generate_text(1, 80),
        f"{generate_text(2, 80)} password=madeup1",
        generate_text(3, 80),
        generate_text(4, 60_000),
    ]
    docs = [(100 + n, text, "aa", "web") for n, text in enumerate(texts)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        docs[0],
        (None, generate_text(5, 80)),
    ]
    result = corpus_pipeline.run(
        spark,
        write_corpus_tables(
            spark,
            tmp_path,
            [*docs, *edge_case_rows],
            [(1, generate_text(3, 40)), (None, None)],
        ),
    )
    rows = result.collect()
    assert {row.doc_id for row in rows} & {None, 0, 1, 2, 5, 101, 103} == set()
    assert {3, 4, 104} <= {row.doc_id for row in rows}
    assert all(
        "madeup1" not in row.text and row.secrets == row.lang_pred == "extra"
        for row in rows
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_deletes_staging_tables_and_rejects_work_dir_of_another_corpus(
    spark, tmp_path, monkeypatch, capsys
):
    staging_files = []

    def keep_first_document(spark, docs, sf_dir):
        staged_df = stage_to_parquet(docs.filter("doc_id = 1"))
        staging_files.extend(staged_df.inputFiles())
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("choice", keep_first_document)])
    corpus_dir, other_corpus_dir = (
        write_corpus_tables(spark, tmp_path / name, [(1, name), (2, name)], [])
        for name in ("one", "other")
    )
    work_dir = str(tmp_path / "work")
    corpus_pipeline.main([corpus_dir, work_dir])
    assert capsys.readouterr().out.startswith("1 documents after choice")
    assert staging_files and not any(map(Files(spark).exists, staging_files))
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, other_corpus_dir, work_dir)
    assert [
        row.text
        for row in corpus_pipeline.run(spark, f"{corpus_dir}/", work_dir).collect()
    ] == ["one"]


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    calls = []

    def append_word(spark, docs, sf_dir):
        calls.append(docs.first().text)
        suffix = F.raise_error(F.lit("lost")) if len(calls) == 3 else F.lit(" more")
        return docs.withColumn("text", F.concat("text", suffix))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, append_word) for name in ("one", "two", "three")],
    )
    argv = [
        write_corpus_tables(spark, tmp_path, [(1, "text")], []),
        str(tmp_path / "work"),
    ]
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["text", "text more", "text more more", "text more more"]
    assert (
        spark.read.parquet(capsys.readouterr().out.split()[-1]).first().text
        == "text more more more"
    )
    assert (
        not list(tmp_path.glob("work/one-*"))
        and read_table(spark, str(tmp_path)).count() == 1
    )
