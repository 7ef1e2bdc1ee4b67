from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    split_words,
    table,
    write_table,
)
from timbreline.sources.scratch import materialize

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 300), "abc"[doc_id % 3]) for doc_id in range(240)
]
# "zorg" and "blap" are synthetic toxic terms.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, doc_id - 270)} zorg blap", "a")
    for doc_id in range(300, 340)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[7][1], "b"),
    (401, CLEAN_DOCS[8][1].replace(" ", "\n"), "c"),
]
CONTAMINATED_DOC = (500, f"{generate_text(500)} {generate_text(777, 20)}", "a")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 0) for row in CLEAN_DOCS[:100]] + [
        (row[0], 1) for row in TOXIC_DOCS[:30]
    ]
    write_table(snapshot_dir / "labels.parquet", labels, LABELS_SCHEMA)
    write_table(
        snapshot_dir / "benchmark.parquet",
        [(1, generate_text(777, 20))],
        BENCHMARK_SCHEMA,
    )
    write_table(snapshot_dir / "documents.parquet", [], DOCUMENTS_SCHEMA)
    return str(snapshot_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs = table(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *make_edge_case_documents(),
        ],
    )
    columns, results = docs.columns, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.collect())
    id_counts = [Counter(row.doc_id for row in rows) for rows in results]
    assert id_counts[0] - id_counts[1] == Counter(row[0] for row in TOXIC_DOCS)
    assert id_counts[1] - id_counts[2] == Counter([400, 401, 902, 903, None, 905])
    assert id_counts[2] - id_counts[3] == Counter([500])

    words_before, words_after = (
        Counter(row.source for row in rows for _ in split_words(row.text))
        for rows in results[3:5]
    )
    assert (
        words_after["c"] == 2 * words_before["c"]
        and words_after["a"] < 2 * words_before["a"]
        and set(id_counts[4]) < set(id_counts[3])
    )
    assert (
        id_counts[5] == id_counts[4]
        and len({(row.shard, row.slot) for row in results[5]}) == id_counts[5].total()
    )


def test_run_deletes_intermediate_outputs_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    def increment_doc_ids(spark, docs, sf_dir):
        return docs.withColumn("doc_id", docs.doc_id + 1)

    write_table(tmp_path / "documents.parquet", CLEAN_DOCS[:5], DOCUMENTS_SCHEMA)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("shift", increment_doc_ids)] * 3)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(urlparse(result_df.inputFiles()[0]).path).parent
    assert sorted(row.doc_id for row in result_df.collect()) == [3, 4, 5, 6, 7]
    assert (
        list(output_dir.parent.iterdir()) == [output_dir]
        and (tmp_path / "documents.parquet").exists()
    )


def test_empty_input_produces_empty_output(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        "shard",
        "slot",
    ]
