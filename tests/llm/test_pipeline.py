"""Test each stage of the corpus pipeline on a synthetic corpus."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    brute_force_contamination,
)
from txnrisk.runtime import create_local_dataframe
from txnrisk.storage import is_file, materialize

ITEM = generate_text(25, "item")
FOOTER = "All rights reserved by the publisher"
CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(30, doc_id)} snarfblatt" for doc_id in range(200, 260)
}
EDGE_CASE_DOCS = {
    300: f"{generate_text(40, 300)}\n{FOOTER}",
    301: f"{generate_text(40, 301)}\n{FOOTER}",
    302: FOOTER,
    303: CLEAN_DOCS[0],
    304: replace_random_words(CLEAN_DOCS[1], 1, 0),
    305: f"{generate_text(40, 305)} {ITEM}",
    306: None,
    307: "",
    308: f"{generate_text(40, 308)}\n{generate_text(51, 'passage')}",
    309: f"{generate_text(40, 309)}\n{generate_text(51, 'passage')}",
    310: f"{generate_text(200, 310)}\n{generate_text(10, 'end')}",
    311: f"{generate_text(200, 310)}\n{generate_text(10, 'other end')}",
}


def write_data_dir(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars", "7 AS n_lines_dropped"
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(0, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [*(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(), (5, CLEAN_DOCS[5])]
    output = tmp_path / "output"
    tokens = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, rows), str(output)
    )
    results = [
        spark.read.parquet(str(output / name)) for name, _ in corpus_pipeline.STAGES
    ]

    remaining_ids = {doc_id for doc_id, _ in rows}
    for result, removed_ids in zip(
        results, [TOXIC_DOCS.keys(), {302}, {303, 304, 311}, {305}, set()], strict=True
    ):
        remaining_ids -= removed_ids
        assert collect_by_id(result).keys() == remaining_ids
    schema = spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
    assert [result.dtypes for result in results[:-1]] == [schema] * 4
    cleaned = collect_by_id(
        results[-2].select("doc_id", "text", "n_chars", "n_lines_dropped")
    )
    assert cleaned[301] == (301, generate_text(40, 301), len(generate_text(40, 301)), 7)
    assert (cleaned[308].text, cleaned[309].text) == (
        EDGE_CASE_DOCS[308],
        generate_text(40, 309),
    )
    assert all(cleaned[doc_id].text == text for doc_id, text in CLEAN_DOCS.items())
    assert tokens.count() == len(remaining_ids)
    assert {row.doc_id for row in tokens.filter("size(ids) = 0").collect()} == {
        306,
        307,
    }


def test_decontamination_matches_brute_force_after_line_deduplication(spark, tmp_path):
    item_lines = [
        [
            generate_text(8, f"{n} first"),
            generate_text(3 + n % 14, f"{n} inner"),
            generate_text(8, f"{n} last"),
        ]
        for n in range(28)
    ]
    items = ["\n".join(lines) for lines in item_lines]
    texts = [
        "\n".join([generate_text(9, n), *(inner for _, inner, _ in item_lines)])
        for n in range(2)
    ]
    texts += [
        f"{generate_text(20 + n, f'{n} before')}\n{item}\n{generate_text(20, f'{n} after')}"
        for n, item in enumerate(items)
    ]
    create_local_dataframe(
        spark, enumerate(items), "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = materialize(
        corpus_pipeline.drop_recurring_lines(
            spark, documents(spark, texts), str(tmp_path)
        )
    )
    texts_by_id = dict(docs.select("doc_id", "text").collect())
    assert len(texts_by_id) == len(texts) and not any(
        item in text for item in items for text in texts_by_id.values()
    )

    clean_ids = {
        doc_id
        for doc_id, matches in zip(
            texts_by_id, brute_force_contamination(texts_by_id.values(), items)
        )
        if not matches
    }
    assert 2 < len(clean_ids) < len(texts_by_id) / 2
    assert (
        collect_by_id(
            corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
        ).keys()
        == clean_ids
    )


def test_resume_skips_completed_stages_and_intermediate_tables_are_deleted(
    spark, tmp_path, monkeypatch
):
    calls, intermediate_files = [], []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            materialized = materialize(docs)
            intermediate_files.extend(materialized.inputFiles())
            if calls == [0, 1]:
                raise InterruptedError
            return materialized.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3))))
    data_dir = write_data_dir(spark, tmp_path, list("abcd"))
    output = str(tmp_path / "output")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output)
    assert collect_by_id(
        corpus_pipeline.run(spark, data_dir, output, resume=True)
    ).keys() == {3}
    assert calls == [0, 1, 1, 2]
    assert collect_by_id(corpus_pipeline.run(spark, data_dir, output)).keys() == {3}
    assert calls[4:] == [0, 1, 2]
    assert intermediate_files and not any(
        is_file(spark, path) for path in intermediate_files
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "null"])
def test_empty_or_null_corpus_passes_through(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, rows)
    ).count() == len(rows)
