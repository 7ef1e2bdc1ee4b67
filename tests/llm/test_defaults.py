import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents, write_table
from tests.rows import to_multiset
from timbreline.llm import defaults


def test_single_small_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("one core is never idle")
    write_table(
        tmp_path / "documents.parquet", make_edge_case_documents(), DOCUMENTS_SCHEMA
    )
    docs = defaults.documents(spark, str(tmp_path))
    assert docs.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert to_multiset(docs) == to_multiset(make_edge_case_documents())


def test_table_with_one_file_per_core_is_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "documents.parquet").mkdir()
    for i in range(spark.sparkContext.defaultParallelism):
        write_table(
            tmp_path / "documents.parquet" / f"{i}.parquet",
            [(i, "text")],
            DOCUMENTS_SCHEMA,
        )
    defaults.documents(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out
