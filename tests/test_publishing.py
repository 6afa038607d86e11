"""Tests for published output: file naming, strict JSON, reruns and failure recovery."""

import json
import logging
import math
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from cityreach.cli import main
from cityreach.functions.names import escape_name, unescape_name
from cityreach.plans.publishing.archives import import_archive
from cityreach.plans.publishing.exports import (
    export_building_geojson,
    export_city_metrics_json,
    publish_city_index,
    publish_unfinished_cities,
    rank_cities,
)
from cityreach.plans.publishing.runs import (
    analyze_all_cities,
    analyze_one_city,
    update_published_cities,
)
from cityreach.sources.inputs import SourceError, read_input
from cityreach.sources.site import DOCUMENT_FIELDS, Site
from cityreach.sources.tables import StoredTable
from tests.odd_tables import day, edge_case_tables, polygon
from tests.support import assert_same_rows, frame, reference_sql_result

HOUSE = {"building": "yes"}
PROPERTIES = [
    "id",
    "building_area",
    "year_built",
    "transit_distance",
    "transit_modes",
    "green_distance",
    "nearby_green_area",
]


def read_strict_json(path: Path):
    return json.loads(path.read_text(encoding="utf-8"), parse_constant=pytest.fail)


def file_mtimes(site_dir: Path) -> dict[str, int]:
    """Return the modification time of each published city file, keyed by relative path."""
    return {
        str(path.relative_to(site_dir)): path.stat().st_mtime_ns
        for path in site_dir.glob("city_id=*/*")
    }


def test_single_city_run_after_full_run_rewrites_only_that_city(
    spark, odd_dir, make_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "cityreach")
    metrics = frame(analyze_all_cities(spark, odd_dir, str(tmp_path))).set_index(
        "city_id"
    )
    stems = {
        1: "city_id=1/varnhollow",
        2: "city_id=2/åby%2Föst",
        3: "city_id=3/varnhollow",
    }
    mtimes_before = file_mtimes(tmp_path)
    assert set(mtimes_before) == {
        stem + suffix
        for stem in stems.values()
        for suffix in (".geojson", "_city_metrics.json")
    }
    for city_id, stem in stems.items():
        document = read_strict_json(tmp_path / f"{stem}_city_metrics.json")
        collection = read_strict_json(tmp_path / f"{stem}.geojson")
        assert list(document) == list(DOCUMENT_FIELDS)
        assert (
            document["total_buildings"]
            == metrics.total_buildings[city_id]
            == len(collection["features"])
        )
        periods = [
            entry["age_period"] for entry in document["building_age_distribution"]
        ]
        assert periods == sorted(periods)
    assert (
        document["avg_transport_distance"],
        document["transport_mode_distribution"],
        periods,
    ) == (None, {}, [])

    summary = frame(StoredTable(spark, f"{tmp_path}/_run_summary").read())
    assert sorted(summary.city_id[summary.status == "no_buildings"]) == [4, 5, 6]
    assert (
        "Skipped Empty, Estrany (city 5)" in caplog.text
        and "Analysed city_id=1" in caplog.text
    )

    single_building = [(1, 1, 1, HOUSE, None, *polygon(0, 0))]
    analyze_one_city(
        spark,
        make_tables(cities=edge_case_tables()["cities"], map_features=single_building),
        str(tmp_path),
    )
    assert len(read_strict_json(tmp_path / f"{stems[1]}.geojson")["features"]) == 1
    assert {
        path.split("/")[0]
        for path, _ in file_mtimes(tmp_path).items() ^ mtimes_before.items()
    } == {"city_id=1"}
    updated_summary = frame(StoredTable(spark, f"{tmp_path}/_run_summary").read())
    assert_same_rows(updated_summary.query("city_id > 1"), summary.query("city_id > 1"))
    assert updated_summary.query("city_id == 1").analyzed_buildings.tolist() == [1]
    assert Site(spark, str(tmp_path)).entries().keys() == stems.keys()

    export_city_metrics_json(
        spark, make_tables(buildings=[("b", 2, 0.0, 0.0, 77.0, None)]), str(tmp_path)
    )
    assert all(
        list(read_strict_json(path)) == list(DOCUMENT_FIELDS)
        for path in tmp_path.glob("*/*_city_metrics.json")
    )
    assert set(file_mtimes(tmp_path)) == set(mtimes_before)
    assert_same_rows(
        Site(spark, str(tmp_path))
        .read_documents()
        .select("city_id", "avg_building_area"),
        [(2, 77.0)],
    )


def test_index_lists_all_files_for_each_city(spark, make_tables, tmp_path):
    cities = [
        (1, "Ås, North"),
        (2, "../Up*, North"),
        (3, "ÅS, South"),
        (5, ", Nameless"),
        (6, "No Houses"),
    ]
    buildings = [
        (f"b{city_id}", city_id, 5.0, -7.0, 1.0, None) for city_id in (2, 3, 4, 5)
    ]
    buildings += [(f"a{n}", 1, float(n), -2.0 * n, 1.0, None) for n in range(60)]
    data_dir = make_tables(
        cities=[(*city, None) for city in cities], buildings=buildings
    )
    actual = publish_city_index(spark, data_dir, str(tmp_path), features_per_file=20)
    single_building_stats = (1, 1, 1, 1, 5.0, 5.0, -7.0, -7.0)
    expected = [
        (5, ", Nameless", "", 1, "city_id=5", *single_building_stats),
        (2, "../Up*, North", "../up*", 2, "city_id=2", *single_building_stats),
        (4, None, "4", 3, "city_id=4", *single_building_stats),
        (1, "Ås, North", "ås", 4, "city_id=1", 3, 60, 60, 60, 0.0, 59.0, -118.0, 0.0),
        (3, "ÅS, South", "ås", 5, "city_id=3", *single_building_stats),
    ]
    assert_same_rows(actual, expected)
    index = read_strict_json(tmp_path / "index.json")["cities"]
    assert {
        path for entry in index for path in (entry["document"], *entry["geojson"])
    } == set(file_mtimes(tmp_path))

    # Deliberately reference a file that was never written.
    index[0]["geojson"].append("city_id=5/lost.geojson")
    (tmp_path / "index.json").write_text(json.dumps({"cities": index}))
    with pytest.raises(SourceError, match="missing.*lost.geojson"):
        Site(spark, str(tmp_path)).read_features()


def test_escaped_names_are_safe_path_segments_and_round_trip(spark):
    names = ["", "%", "..", "_a_b", "a/b\\c", "100% + more", "%2F", "x\n[1]", "Åby 😀"]
    escaped = escape_name(col("value"))
    actual = (
        spark.createDataFrame(names, "string")
        .select(escaped, unescape_name(escaped))
        .collect()
    )
    assert [name for _, name in actual] == names
    assert all(
        segment[0] not in "._" and not set(segment) & set("/\\[\n")
        for segment, _ in actual
    )


def test_update_atomically_republishes_only_edited_cities(
    spark, make_tables, tmp_path, monkeypatch
):
    edits = [
        (1, 11, 1, 1, "create", day(1), day(1), HOUSE, *polygon(50, 0)),
        (2, 2, 2, 2, "delete", day(1), day(1), None, None, None),
        (3, 3, 3, 1, "delete", day(1), day(1), None, None, None),
        (4, 4, 4, 1, "create", day(1), day(1), HOUSE, *polygon(0, 0)),
    ]
    data_dir = make_tables(
        cities=[(city_id, f"Town {city_id}", None) for city_id in (1, 2, 3, 4)],
        map_features=[
            (city_id, city_id, 1, HOUSE, None, *polygon(0, 0)) for city_id in (1, 2, 3)
        ],
        feature_edits=edits * 2,
    )
    site = Site(spark, str(tmp_path))
    analyze_all_cities(spark, data_dir, site.path)
    mtimes_before = file_mtimes(tmp_path)
    entries = site.entries()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Site, "_replace_index", raise_interrupted)
        update_published_cities(spark, data_dir, site.path)
    assert (
        site.entries() == entries
        and mtimes_before.items() < file_mtimes(tmp_path).items()
    )

    report = (
        update_published_cities(spark, data_dir, site.path)
        .filter("metric = 'total_buildings'")
        .drop("metric")
    )
    assert_same_rows(
        report,
        [
            (1, "rewritten", 1, 2),
            (2, "withdrawn", 1, None),
            (3, "untouched", 1, 1),
            (4, "added", None, 1),
        ],
    )
    assert_same_rows(
        site.read_features().select("city_id", "properties.id"),
        [(1, "1"), (1, "11"), (3, "3"), (4, "4")],
    )
    summary = (
        StoredTable(spark, f"{tmp_path}/_run_summary")
        .read()
        .select("city_id", "analyzed_buildings")
    )
    assert_same_rows(summary, [(1, 2), (2, 0), (3, 1), (4, 1)])
    assert site.entries()[3] == entries[3]
    assert all(
        file_mtimes(tmp_path)[path] == mtimes_before[path]
        for path in (entries[3].document, *entries[3].geojson)
    )

    all_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert set(frame(update_published_cities(spark, data_dir, site.path)).action) == {
        "untouched"
    }
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == all_mtimes


def test_legacy_archive_import_matches_cleans_and_ranks_cities(
    spark, odd_dir, tmp_path, caplog
):
    def make_geojson(*feature_properties):
        features = [
            {"geometry": {"coordinates": [1, 2]}, "properties": properties}
            for properties in feature_properties
        ]
        return json.dumps({"features": features})

    # These synthetic files reproduce defects from legacy writers; one is deliberately truncated.
    files = {
        "ÅBY%2FÖST/a.geojson": make_geojson(
            {"year_built": 1900.0, "green_distance": math.inf}, {"year_built": math.nan}
        ),
        "ÅBY%2FÖST/b.geojson": make_geojson(
            {"year_built": 1950, "green_distance": 3}, {"year_built": 0}
        ),
        "ÅBY%2FÖST/a_city_metrics.json": '{"avg_transport_distance": 90, "avg_building_year": NaN}',
        "Varnhollow/varnhollow_city_metrics.json": '{"avg_transport_distance": 40.5}',
        "New Town+/new town+.geojson": '{"features": [{"prop',
        "New Town+/new town+_city_metrics.json": '{"avg_transport_distance": Infinity}',
    }
    archive_dir = tmp_path / "archive"
    for name, text in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_text(text)
    expected = [
        ("ÅBY/ÖST", 1, 2, "Åby/Öst, North, Estrany", 4, 3, 1925.0, 1950.0, 90.0, 2),
        ("Varnhollow", 2, None, None, 0, 0, None, None, 40.5, 1),
        ("New Town+", 0, None, None, 0, 0, None, None, None, None),
    ]
    assert_same_rows(
        import_archive(spark, odd_dir, str(archive_dir), str(tmp_path)), expected
    )
    assert (
        "Varnhollow matches 2 cities" in caplog.text
        and "+.geojson: it cannot be read" in caplog.text
    )
    assert {
        str(path.relative_to(archive_dir)): path.read_text()
        for path in archive_dir.glob("*/*")
    } == files
    assert (
        StoredTable(spark, f"{tmp_path}/imported_buildings")
        .read()
        .filter("town = 'ÅBY/ÖST'")
        .count()
        == 4
    )
    assert (
        StoredTable(spark, f"{tmp_path}/imported_metrics")
        .read()
        .filter("avg_building_year = 1925")
        .count()
        == 1
    )


@pytest.mark.parametrize("place_name", ["varnhollow, estrany", "Empty, Estrany"])
def test_city_without_buildings_writes_no_output(
    spark, odd_dir, tmp_path, caplog, place_name
):
    assert analyze_one_city(spark, odd_dir, str(tmp_path), place_name).isEmpty()
    assert not list(tmp_path.iterdir())
    assert f"Nothing was written for {place_name}" in caplog.text


def test_geojson_export_splits_large_city_and_rerun_removes_stale_output(
    spark, odd_dir, make_tables, tmp_path
):
    actual = export_building_geojson(
        spark, odd_dir, str(tmp_path), features_per_file=50
    )
    assert_same_rows(actual, reference_sql_result(odd_dir, "export_building_geojson"))
    collections = [read_strict_json(path) for path in tmp_path.glob("city_id=1/*")]
    assert len(collections) == 6
    for collection in collections:
        assert (
            collection["type"] == "FeatureCollection"
            and len(collection["features"]) < 100
        )
        assert all(
            list(feature["properties"]) == PROPERTIES
            for feature in collection["features"]
        )

    subset_dir = make_tables(buildings=edge_case_tables()["buildings"][:3])
    actual = export_building_geojson(spark, subset_dir, str(tmp_path))
    assert_same_rows(
        actual, reference_sql_result(subset_dir, "export_building_geojson")
    )


def test_rank_cities_supports_legacy_documents(spark, odd_dir, tmp_path):
    # These synthetic documents reproduce defects from legacy writers.
    documents = {
        1: '{"avg_transport_distance": Infinity, "median_building_year": NaN, "green_space_ratio": 0}',
        2: '{"avg_transport_distance": 120, "green_space_ratio": 0.2500004}',
        77: '{\n "avg_transport_distance": 80.5,\n "green_space_ratio": 0.2499996\n}',
    }
    for city_id, text in documents.items():
        (tmp_path / f"city_id={city_id}").mkdir()
        (tmp_path / f"city_id={city_id}/old town_city_metrics.json").write_text(text)
    ranks = rank_cities(
        Site(spark, str(tmp_path)).read_documents(),
        read_input(spark, odd_dir, "cities"),
    )
    assert ranks.count() == 18
    expected = [
        (77, "avg_transport_distance", 1, 2),
        (2, "avg_transport_distance", 2, 2),
        (2, "green_space_ratio", 1, 3),
        (77, "green_space_ratio", 1, 3),
        (1, "green_space_ratio", 3, 3),
    ]
    assert_same_rows(
        ranks.dropna(subset="value").select(
            "city_id", "metric", "city_rank", "cities_ranked"
        ),
        expected,
    )


def test_failed_run_resumes_without_rewriting_finished_cities(spark, odd_dir, tmp_path):
    # Create a directory at one city's document path to force a write failure.
    blocking_dir = tmp_path / "city_id=3/3_city_metrics.json"
    blocking_dir.mkdir(parents=True)
    with pytest.raises(PythonException):
        publish_unfinished_cities(spark, odd_dir, str(tmp_path))
    blocking_dir.rmdir()
    finished_ids = set(frame(Site(spark, str(tmp_path)).finished_cities()).city_id)
    unfinished_ids = (
        set(reference_sql_result(odd_dir, "city_metrics").city_id) - finished_ids
    )
    assert finished_ids and 3 in unfinished_ids
    # Simulate a partial write with a deliberately truncated file.
    (tmp_path / "city_id=3/3.geojson").write_text('{"type":"FeatureCollection","fea')
    mtimes_after_failure = file_mtimes(tmp_path)

    report = frame(publish_unfinished_cities(spark, odd_dir, str(tmp_path)))
    expected = [
        (
            city.city_id,
            *[city.total_buildings] * 3,
            city.avg_transport_distance,
            city.green_accessibility_pct,
        )
        + (1 if city.city_id in finished_ids else 2,)
        for city in reference_sql_result(odd_dir, "city_metrics").itertuples()
    ]
    assert_same_rows(report, expected)
    mtimes_after_restart = file_mtimes(tmp_path)
    rewritten_partitions = {
        path.split("/")[0]
        for path, _ in mtimes_after_restart.items() - mtimes_after_failure.items()
    }
    assert rewritten_partitions == {f"city_id={city_id}" for city_id in unfinished_ids}

    assert_same_rows(publish_unfinished_cities(spark, odd_dir, str(tmp_path)), report)
    assert file_mtimes(tmp_path) == mtimes_after_restart


def test_cli_passes_options_and_writes_result(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "stops_within_radius",
                odd_dir,
                "--radius",
                "250",
                "--result-dir",
                f"{tmp_path}/pairs",
            ]
        )
        == 0
    )
    expected = (
        reference_sql_result(odd_dir, "stop_distances")
        .query("distance <= 250")
        .drop(columns="building_area")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/pairs"), expected)


def test_cli_reports_unreadable_input(spark, tmp_path, caplog):
    assert main(["city_metrics", str(tmp_path), "--allow-missing"]) == 1
    assert "buildings.parquet cannot be read" in caplog.text
