"""Check physical plans to verify that JVM-only operators avoid Python execution."""

import pytest
from pyspark.sql import DataFrameWriter

from cityreach.llm.queries import benchmark_contamination, document_shards


@pytest.mark.parametrize("job", [document_shards, benchmark_contamination])
def test_plans_use_only_equi_joins_and_built_in_functions(
    spark, sample_dir, capsys, monkeypatch, job
):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or original_parquet(writer, path),
    )
    job(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3
    for operator in ("CartesianProduct", "NestedLoop", "Python", "InPandas", "InArrow"):
        assert operator not in plans
