"""Check that stored tables and streams reach the same state regardless of batching, reruns or failures."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cityreach.plans.edits.updates import merge_feature_edits, refresh_transport_access
from cityreach.sources.folders import Folder
from cityreach.sources.schemas import SCHEMAS
from cityreach.sources.tables import StoredTable
from cityreach.streaming.changes import stream_building_access, stream_stop_changes
from cityreach.streaming.counts import (
    stream_age_distribution,
    stream_edit_activity,
    stream_layer_counts,
)
from cityreach.streaming.feeds import process_available_batches, read_input_stream
from tests.odd_tables import day, edge_case_tables, point
from tests.support import assert_same_rows, frame, reference_sql_result, write_table

BUS = {"highway": "bus_stop"}
HOUSE = {"building": "yes"}


def fail_at_commit(patch: pytest.MonkeyPatch, commit_number: int) -> None:
    """Make the n-th commit from now fail after its rows are written and before it is marked complete."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder, name, text):
        if next(commit_counter) == commit_number:
            raise InterruptedError("stopped on purpose")
        original_create_text(folder, name, text)

    patch.setattr(Folder, "create_text", create_text_or_fail)


def test_interrupted_merge_completes_on_next_run(spark, odd_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit(patch, 2)
        merge_feature_edits(spark, odd_dir, str(tmp_path))
    committed_df = StoredTable(
        spark, f"{tmp_path}/current_features", ["city_id", "feature_id"]
    ).read()
    assert set(frame(committed_df).edit_kind) == {"snapshot"}

    expected = reference_sql_result(odd_dir, "merge_feature_edits")
    assert_same_rows(
        merge_feature_edits(spark, odd_dir, str(tmp_path), batches=2), expected
    )
    assert_same_rows(
        merge_feature_edits(spark, odd_dir, str(tmp_path), batches=1), expected
    )


def test_late_arriving_older_edit_does_not_restore_deleted_feature(spark, make_tables):
    edits = [
        (1, 7, 1, 3, "delete", day(2), day(2), None, None, None),
        (2, 7, 1, 2, "modify", day(1), day(90), HOUSE, *point(0, 0)),
    ]
    data_dir = make_tables(
        map_features=[(7, 1, 1, HOUSE, None, *point(0, 0))], feature_edits=edits
    )
    assert merge_feature_edits(spark, data_dir).isEmpty()


def test_incremental_refresh_matches_full_recompute_and_rewrites_only_edited_cities(
    spark, make_tables, tmp_path
):
    def make_feature(feature_id, city, tags, east):
        return feature_id, city, 1, tags, None, *point(east, 0)

    houses = [
        make_feature(1, 1, HOUSE, 0),
        make_feature(2, 1, HOUSE, 4000),
        make_feature(3, 1, HOUSE, 8000),
    ]
    other_city = [make_feature(4, 2, HOUSE, 0), make_feature(5, 2, BUS, 10)]
    stop_edits = [(1, 9, 1, 2, "modify", day(1), day(1), BUS, *point(7950, 0))]
    data_dir = make_tables(
        map_features=[*houses, *other_city, make_feature(9, 1, BUS, 20)],
        feature_edits=stop_edits,
    )
    edited_dir = make_tables(
        map_features=[*houses, *other_city, make_feature(9, 1, BUS, 7950)]
    )

    changes = refresh_transport_access(spark, data_dir, str(tmp_path))
    assert_same_rows(
        changes.select("feature_id", "change_kind"),
        [(1, "removed"), (2, "changed"), (3, "added")],
    )
    table = StoredTable(
        spark, f"{tmp_path}/transport_access", ["city_id", "feature_id"]
    )
    assert set(frame(spark.read.parquet(table.latest_folder())).city_id) == {1}

    assert refresh_transport_access(spark, data_dir, str(tmp_path)).isEmpty()
    recomputed = reference_sql_result(edited_dir, "mapped_transport_access").rename(
        columns={"building_id": "feature_id"}
    )
    assert_same_rows(table.read().select(*recomputed.columns), recomputed)


def test_adding_first_or_deleting_last_stop_in_city_affects_buildings_at_any_distance(
    spark, make_tables
):
    features = [(city, city, 1, HOUSE, None, *point(40_000, 0)) for city in (1, 2)]
    features.append((9, 1, 1, BUS, None, *point(0, 0)))
    edits = [
        (1, 9, 1, 2, "delete", day(1), day(1), None, None, None),
        (2, 9, 2, 1, "create", day(1), day(1), BUS, *point(0, 0)),
    ]
    changes = refresh_transport_access(
        spark, make_tables(map_features=features, feature_edits=edits)
    )
    assert_same_rows(
        changes.select("city_id", "change_kind"), [(1, "added"), (2, "removed")]
    )


@pytest.mark.parametrize(
    ("job", "feed", "failing_commit"),
    [
        (stream_age_distribution, "buildings", 1),
        (stream_edit_activity, "feature_edits", 1),
        # The first two commits store the stop and green space indexes; the third is the batch's output.
        (stream_building_access, "feature_edits", 3),
        (stream_layer_counts, "feature_edits", 2),
        (stream_stop_changes, "feature_edits", 2),
    ],
)
def test_stream_resumes_after_clean_shutdown_and_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, job, feed, failing_commit
):
    """Split alternating rows across two files, so duplicates arrive separately and older versions arrive late."""
    tables = edge_case_tables()
    data_dir = f"{tmp_path}/input"
    output_dir = f"{tmp_path}/output"
    for name in SCHEMAS.keys() - {feed}:
        write_table(Path(data_dir, f"{name}.parquet"), name, tables[name])
    write_table(
        Path(data_dir, f"{feed}.parquet", "first.parquet"), feed, tables[feed][::-2]
    )
    job(spark, data_dir, output_dir)

    write_table(
        Path(data_dir, f"{feed}.parquet", "second.parquet"), feed, tables[feed][-2::-2]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_at_commit(patch, failing_commit)
        job(spark, data_dir, output_dir)

    expected = reference_sql_result(odd_dir, job.__name__)
    assert_same_rows(job(spark, data_dir, output_dir), expected)
    assert_same_rows(job(spark, data_dir, output_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        stream_age_distribution,
        stream_edit_activity,
        stream_building_access,
        stream_layer_counts,
        stream_stop_changes,
    ],
)
def test_stream_ingests_new_rows_from_overwritten_single_file(
    spark, odd_dir, make_tables, tmp_path, job
):
    tables = edge_case_tables()
    feed = "buildings" if job is stream_age_distribution else "feature_edits"
    data_dir = make_tables(**tables | {feed: tables[feed][::2]})
    job(spark, data_dir, str(tmp_path), batches=1)
    write_table(Path(data_dir, f"{feed}.parquet"), feed, tables[feed])
    assert_same_rows(
        job(spark, data_dir, str(tmp_path), batches=1),
        reference_sql_result(odd_dir, job.__name__),
    )


def test_batches_follow_arrival_order_and_use_off_heap_state_in_any_session(
    spark, make_tables, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    on_heap_provider = "HDFSBackedStateStoreProvider"
    session = spark.newSession()
    session.conf.set(
        provider_key,
        f"org.apache.spark.sql.execution.streaming.state.{on_heap_provider}",
    )
    edits = [
        (i, 1, 1, i, "delete", day(0), day(6 - i), None, None, None) for i in range(6)
    ]
    stream_df = read_input_stream(
        session,
        "feature_edits",
        make_tables(feature_edits=edits),
        str(tmp_path),
        batches=3,
    )
    ids_per_batch = []
    process_available_batches(
        stream_df.dropDuplicates(["edit_id"]),
        str(tmp_path),
        lambda batch, _: ids_per_batch.append(set(frame(batch).edit_id)),
    )
    assert ids_per_batch == [{5, 4}, {3, 2}, {1, 0}]
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))
    assert session.conf.get(provider_key).endswith(on_heap_provider)


def test_static_sites_are_indexed_once_for_all_batches(spark, odd_dir, monkeypatch):
    written_id_columns = []
    original_replace = StoredTable.replace

    def spy_replace(table, df):
        written_id_columns.append(df.columns[0])
        original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    stream_building_access(spark, odd_dir, batches=2)
    assert sorted(written_id_columns) == ["green_id", "stop_id"]
