"""Tests for input readers, table storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from cityreach.plans.ingest.geometry import validate_features
from cityreach.plans.ingest.layers import extract_city_layers, load_flat_tables
from cityreach.plans.reports.cities import analyze_with_missing_sources, city_metrics
from cityreach.sources.files import Target, write_files
from cityreach.sources.inputs import SourceError, read_input
from cityreach.sources.scratch import materialize, shared_folder
from cityreach.sources.tables import StoredTable, store
from tests.odd_tables import edge_case_tables, polygon
from tests.support import assert_same_rows, frame, reference_sql_result


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    invalid_streets = pd.DataFrame(
        {"street_id": ["street_0"], "city_id": [1], "street_length": ["long"]}
    )
    invalid_streets.to_parquet(tmp_path / "streets.parquet")
    with pytest.raises(
        SourceError,
        match="street_length is string, not double; column street_width is missing",
    ):
        read_input(spark, str(tmp_path), "streets")


def test_unreadable_optional_sources_are_treated_as_empty(spark, make_tables, caplog):
    data_dir = make_tables(**edge_case_tables())
    # Deliberately corrupt both files: one is not Parquet at all, the other has a valid footer but corrupt pages.
    Path(data_dir, "green_spaces.parquet").write_bytes(b"not a table")
    stops_path = Path(data_dir, "transport_stops.parquet")
    stops_path.write_bytes(b"PAR1" + b"\xff" * 96 + stops_path.read_bytes()[100:])

    actual = city_metrics(spark, data_dir, allow_missing=True)
    empty_sources_dir = make_tables(
        **edge_case_tables() | {"green_spaces": [], "transport_stops": []}
    )
    assert_same_rows(actual, reference_sql_result(empty_sources_dir, "city_metrics"))
    assert (
        "empty green_spaces table" in caplog.text
        and "empty transport_stops table" in caplog.text
    )
    with pytest.raises(SourceError):
        city_metrics(spark, data_dir)


def test_missing_buildings_table_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="buildings"):
        analyze_with_missing_sources(spark, str(tmp_path))


def rows(spark, *values):
    return spark.createDataFrame(values, "city_id bigint, id int, text string")


def test_store_overwrites_table_and_partitions_by_city(spark, tmp_path):
    store(rows(spark, (1, 1, "old"), (3, 3, "old")), str(tmp_path))
    stored = store(rows(spark, (1, 1, "a"), (2, 2, "b")), str(tmp_path))
    assert_same_rows(stored, [(1, 1, "a"), (2, 2, "b")])
    city_partition = spark.read.parquet(
        f"{StoredTable(spark, str(tmp_path)).latest_folder()}/city_id=2"
    )
    assert_same_rows(city_partition, [(2, "b")])
    assert store(stored.limit(0), str(tmp_path)).dtypes == stored.dtypes


def test_merge_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["id"], max_merges=2)
    table.replace(rows(spark, (1, 1, "a"), (1, 2, "b"), (2, 3, "c")))
    initial_snapshot = table.read()
    table.merge(rows(spark, (1, 1, "a2"), (2, 4, "d")))
    table.merge(
        rows(spark, (1, 1, "a3"), (1, 2, None)).withColumn(
            "removed", col("text").isNull()
        )
    )
    assert_same_rows(table.read(), [(1, 1, "a3"), (2, 3, "c"), (2, 4, "d")])
    lookup_keys = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id int")
    assert_same_rows(table.read(matching=lookup_keys), [(1, 1, "a3"), (2, 3, "c")])
    table.merge(rows(spark, (1, 2, "back")))
    assert_same_rows(
        table.read(), [(1, 1, "a3"), (1, 2, "back"), (2, 3, "c"), (2, 4, "d")]
    )
    assert_same_rows(initial_snapshot, [(1, 1, "a"), (1, 2, "b"), (2, 3, "c")])


def test_key_lookup_prunes_city_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["city_id", "id"])
    table.replace(rows(spark, (1, 1, "a"), (1, 2, "b"), (2, 1, "c")))
    table.merge(rows(spark, (1, 1, "a2"), (2, 1, "c2")))
    # Deliberately corrupt the other city's files so the read fails unless that partition is pruned.
    for path in tmp_path.glob("*/city_id=2/*.parquet"):
        path.write_text("not Parquet")
    assert_same_rows(
        table.read(matching=rows(spark, (1, 1, "")).drop("text")), [(1, 1, "a2")]
    )


@pytest.mark.parametrize("write", [StoredTable.merge, StoredTable.append])
def test_small_commits_are_compacted_without_full_rewrite(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), key=["id"], max_merges=2)
    expected = [(1, row_id, "row") for row_id in range(9)]
    table.replace(rows(spark, *expected[:5]))
    for row in expected[5:]:
        write(table, rows(spark, row))
    assert_same_rows(table.read(), expected)
    assert len(list(tmp_path.glob("commit=*.whole.*"))) == 1
    assert len(table.read().inputFiles()) == 3


def test_write_fails_when_output_dir_is_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Target, "create", lambda target: None)
    with pytest.raises(PySparkException, match="not shared with the executors"):
        write_files(
            spark.sql("SELECT 'a' AS path, 'b' AS content"), f"{tmp_path}/elsewhere"
        )


def test_labelled_append_is_idempotent_and_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(rows(spark, (1, 1, "a")), "batch-0")
    table.append(rows(spark, (1, 1, "again")), "batch-0")
    failing_df = rows(spark, (1, 2, "b")).withColumn(
        "text", raise_error("disk lost").cast("string")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "batch-1")
    assert_same_rows(table.read(), [(1, 1, "a")])
    table.append(rows(spark, (1, 2, "b")), "batch-1")
    assert_same_rows(table.read(), [(1, 1, "a"), (1, 2, "b")])


def test_load_flat_tables_is_idempotent(spark, odd_dir, tmp_path):
    first_result = frame(load_flat_tables(spark, odd_dir, str(tmp_path)))
    assert_same_rows(load_flat_tables(spark, odd_dir, str(tmp_path)), first_result)
    assert ("year_built", "int") in StoredTable(
        spark, f"{tmp_path}/buildings"
    ).read().dtypes


def test_invalid_features_are_quarantined(spark, odd_dir, tmp_path):
    report = frame(validate_features(spark, odd_dir, str(tmp_path)))
    for table_name, is_usable in (
        ("usable_features", True),
        ("quarantined_features", False),
    ):
        stored = StoredTable(spark, f"{tmp_path}/{table_name}").read()
        assert {"tags", "tags_text", "geometry"} < set(stored.columns)
        assert_same_rows(
            stored.select(*report.columns),
            report[(report.status == "usable") == is_usable],
        )


def test_empty_layer_preserves_schema(spark, make_tables, tmp_path):
    data_dir = make_tables(
        map_features=[(1, 1, 1, {"building": "yes"}, None, *polygon(0, 0))]
    )
    extract_city_layers(spark, data_dir, str(tmp_path))
    buildings, stops = (
        StoredTable(spark, f"{tmp_path}/layers/{layer}").read()
        for layer in ("building", "stop")
    )
    assert buildings.first().tags == {"building": "yes"}
    assert stops.isEmpty() and stops.dtypes == buildings.dtypes


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
