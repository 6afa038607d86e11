"""Test the pipeline end to end on a corpus with injected test cases."""

import random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    create_df,
    collect_sorted,
)


def run_pipeline_on_rows(spark, base_dir, rows, benchmark_items):
    documents(spark, rows).write.parquet(f"{base_dir}/documents.parquet")
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    run(spark, str(base_dir), f"{base_dir}/out")
    paths = {"input": "documents.parquet"} | {name: f"out/{name}" for name, _ in STAGES}
    return {
        name: spark.read.parquet(f"{base_dir}/{path}") for name, path in paths.items()
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 20)
    rows = [
        (n, random_text(rng, 120, lang), lang, rng.choice("hhhab"))
        for n, lang in enumerate(list(SYLLABLES) * 100)
    ]
    rows += [
        (400, rows[0][1]),
        (401, rows[1][1] + " more"),
        (402, f"{benchmark_text} {random_text(rng, 100)}", "aa"),
    ]
    rows += [
        (403, f"{benchmark_text} {random_text(rng, 500)}", "aa"),
        (404, "совсем другой язык"),
    ]
    return run_pipeline_on_rows(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows + edge_case_rows(),
        [(1, benchmark_text)],
    )


def test_each_filter_drops_only_expected_rows(stages):
    dropped_ids, input_rows = {}, collect_sorted(stages["input"])
    for name in ("language_id", "near_duplicates", "decontamination"):
        assert stages[name].columns == stages["input"].columns
        output_rows = collect_sorted(stages[name])
        for row in output_rows:
            input_rows.remove(row)
        dropped_ids[name], input_rows = {row[0] for row in input_rows}, output_rows
    assert dropped_ids == {
        "language_id": {None, -1, -2, -3, -7, 404},
        "near_duplicates": {-5, 400, 401},
        "decontamination": {402},
    }


def test_samples_subset_and_shards_all_sampled_rows_evenly(stages):
    assert (
        set()
        < set(collect_sorted(stages["mixing"]))
        < set(collect_sorted(stages["decontamination"]))
    )
    assert collect_sorted(stages["sharding"].drop("shard", "slot")) == collect_sorted(
        stages["mixing"].drop("shard", "slot")
    )
    shard_sizes = dict(stages["sharding"].groupBy("shard").count().collect())
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_empty_tables_pass_through(spark, tmp_path):
    assert all(
        result_df.isEmpty()
        for result_df in run_pipeline_on_rows(spark, tmp_path, [], []).values()
    )
