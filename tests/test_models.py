"""Tests that the models outperform their baselines on held-out labels without target leakage."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cityreach.plans.models import estimates
from cityreach.plans.models.estimates import (
    BUILDING_USES,
    classify_building_use,
    predict_building_year,
    predict_street_width,
)
from cityreach.plans.models.neighbourhoods import neighbourhood_types
from cityreach.sources.tables import StoredTable
from tests.odd_tables import edge_case_tables, polygon
from tests.support import assert_same_rows, frame, read_table, reference_sql_result


def test_year_model_outperforms_city_median_baseline(spark, large_dir, tmp_path):
    predictions = frame(predict_building_year(spark, large_dir, str(tmp_path)))
    model_mae = (predictions.predicted_year - predictions.known_year).abs().mean()
    baseline_mae = (
        (
            predictions.groupby("city_id").known_year.transform("median")
            - predictions.known_year
        )
        .abs()
        .mean()
    )
    assert model_mae <= 0.8 * baseline_mae
    report = StoredTable(spark, f"{tmp_path}/year_errors").read()
    assert_same_rows(
        report, [(predictions.known_year.count(), model_mae, baseline_mae)]
    )


def test_year_model_fits_historic_districts_and_is_robust_to_outlier(
    spark, make_tables
):
    buildings = [
        (f"b{n}", 1, n % 6 * 3000.0 + n % 97, n % 89.0, 80.0, 1500.0 + n % 6 * 50)
        for n in range(3000)
    ]
    predictions = frame(
        predict_building_year(
            spark,
            make_tables(buildings=[*buildings, ("relic", 1, 1.0, 1.0, 80.0, 1010.0)]),
        )
    )
    inliers = predictions[predictions.building_id != "relic"]
    assert (inliers.predicted_year - inliers.known_year).abs().max() < 0.01


def test_leave_one_out_median_is_exact(spark, make_tables):
    years = {
        1: [1900.0],
        2: [1900.0, 1960.0],
        3: [1700.0, 1900.0, 1900.0],
        4: [1000.0, 1800.0, 1830.0, 2000.0, None],
    }
    buildings = [
        (f"{city_id}-{n}", city_id, 0.0, 0.0, 1.0, year)
        for city_id in years
        for n, year in enumerate(years[city_id])
    ]
    expected = []
    for building_id, city_id, *_ in buildings:
        other_years = [
            row[5]
            for row in buildings
            if row[1] == city_id and row[0] != building_id and row[5]
        ]
        estimate = 1950
        for _ in range(6 if other_years else 0):
            estimate = (np.median(other_years) * len(other_years) + 2 * estimate) / (
                len(other_years) + 2
            )
        expected.append((building_id, estimate))
    predictions = predict_building_year(spark, make_tables(buildings=buildings))
    assert_same_rows(predictions.select("building_id", "predicted_year"), expected)


def test_year_model_has_no_target_leakage(spark, make_tables):
    other_buildings = edge_case_tables()["buildings"]
    predictions_by_run = []
    for year in (1850.0, None):
        data_dir = make_tables(
            buildings=[*other_buildings, ("probe", *other_buildings[0][1:5], year)]
        )
        predictions_by_run.append(
            frame(predict_building_year(spark, data_dir))
            .set_index("building_id")
            .predicted_year
        )
    assert predictions_by_run[0]["probe"] == predictions_by_run[1]["probe"]
    assert predictions_by_run[0]["building_0"] != predictions_by_run[1]["building_0"]
    assert (
        len(predictions_by_run[0]) == len(other_buildings) + 1
        and predictions_by_run[0].between(1000, 2025).all()
    )


def test_year_model_sorts_within_bounded_partitions(
    spark, make_tables, monkeypatch, capsys
):
    data_dir = make_tables(
        buildings=[
            (f"b{n}", 1, n * 1000.0, 0.0, 80.0, 1900.0 + n % 97) for n in range(2000)
        ]
    )
    expected = frame(predict_building_year(spark, data_dir))

    join_spy = Mock(wraps=estimates.join_figures)
    monkeypatch.setattr(estimates, "join_figures", join_spy)
    monkeypatch.setitem(vars(estimates), "_YEAR_ROWS_PER_TASK", 100)
    assert_same_rows(predict_building_year(spark, data_dir), expected)

    cells = join_spy.call_args.args[1]
    assert (
        frame(cells.withColumn("task", spark_partition_id())).task.value_counts().max()
        <= 200
    )
    cells.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count(" Sort [") == 5


def test_width_model_outperforms_default_width_baseline(spark, large_dir, tmp_path):
    predictions = frame(predict_street_width(spark, large_dir, str(tmp_path)))
    model_mae, baseline_mae = (
        (estimate - predictions.stated_width).abs().mean()
        for estimate in (predictions.predicted_width, 5)
    )
    assert model_mae <= 0.6 * baseline_mae
    report = StoredTable(spark, f"{tmp_path}/width_errors").read()
    assert_same_rows(
        report, [(predictions.stated_width.count(), model_mae, baseline_mae)]
    )


def test_width_model_has_no_target_leakage_from_same_way(spark, make_tables):
    def make_edge(edge_id, way_id, width):
        return edge_id, 1, 1, 2, way_id, "primary", None, False, None, width, None

    data_dir = make_tables(
        street_edges=[
            make_edge(1, 7, "20"),
            make_edge(2, 7, "20"),
            make_edge(3, 7, "0"),
            make_edge(4, 8, "7 m"),
        ]
    )
    predictions = frame(predict_street_width(spark, data_dir)).sort_values("edge_id")
    assert predictions.stated_width.fillna(-1).tolist() == [20, 20, -1, -1]
    assert predictions.predicted_width.tolist()[:3] == [5, 5, 5]
    assert predictions.predicted_width.iloc[3] > 10


def test_width_model_predicts_positive_width_for_all_edge_case_rows(spark, odd_dir):
    predictions = frame(predict_street_width(spark, odd_dir))
    assert sorted(predictions.edge_id) == sorted(
        read_table(odd_dir, "street_edges").edge_id
    )
    assert (predictions.predicted_width > 0).all()


def test_use_classifier_outperforms_majority_class_baseline(spark, large_dir, tmp_path):
    labelled = frame(classify_building_use(spark, large_dir, str(tmp_path))).dropna(
        subset="stated_use"
    )
    accuracy = (labelled.predicted_use == labelled.stated_use).mean()
    baseline_accuracy = labelled.stated_use.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.15
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/use_accuracy").read(),
        [(len(labelled), accuracy, baseline_accuracy)],
    )


def test_year_model_fits_historic_districts_and_is_robust_to_outlier(
    spark, make_tables
):
    buildings = [
        (f"b{n}", 1, n % 6 * 3000.0 + n % 97, n % 89.0, 80.0, 1500.0 + n % 6 * 50)
        for n in range(3000)
    ]
    predictions = frame(
        predict_building_year(
            spark,
            make_tables(buildings=[*buildings, ("relic", 1, 1.0, 1.0, 80.0, 1010.0)]),
        )
    )
    inliers = predictions[predictions.building_id != "relic"]
    assert (inliers.predicted_year - inliers.known_year).abs().max() < 0.01


def test_leave_one_out_median_is_exact(spark, make_tables):
    years = {
        1: [1900.0],
        2: [1900.0, 1960.0],
        3: [1700.0, 1900.0, 1900.0],
        4: [1000.0, 1800.0, 1830.0, 2000.0, None],
    }
    buildings = [
        (f"{city_id}-{n}", city_id, 0.0, 0.0, 1.0, year)
        for city_id in years
        for n, year in enumerate(years[city_id])
    ]
    expected = []
    for building_id, city_id, *_ in buildings:
        other_years = [
            row[5]
            for row in buildings
            if row[1] == city_id and row[0] != building_id and row[5]
        ]
        estimate = 1950
        for _ in range(6 if other_years else 0):
            estimate = (np.median(other_years) * len(other_years) + 2 * estimate) / (
                len(other_years) + 2
            )
        expected.append((building_id, estimate))
    predictions = predict_building_year(spark, make_tables(buildings=buildings))
    assert_same_rows(predictions.select("building_id", "predicted_year"), expected)


def test_use_classifier_has_no_target_leakage_with_duplicates(spark, make_tables):
    predictions_by_run = []
    for use in ("school", "garage"):
        duplicates = [
            (999, city_id, 1, {"building": use}, None, *polygon(0, 0, 300))
            for city_id in (1, 1, 2, 3, 4)
        ]
        data_dir = make_tables(
            map_features=edge_case_tables()["map_features"] + duplicates
        )
        predictions = frame(classify_building_use(spark, data_dir))
        predictions_by_run.append(
            set(predictions.predicted_use[predictions.feature_id == 999])
        )
    assert predictions_by_run[0] == predictions_by_run[1]
    assert predictions.predicted_use.isin(BUILDING_USES).all()
    key_columns = ["city_id", "feature_id"]
    assert_same_rows(
        predictions[key_columns],
        reference_sql_result(data_dir, "prepare_buildings")[key_columns],
    )


def test_neighbourhood_metrics_match_reference(spark, odd_dir):
    building_results = reference_sql_result(odd_dir, "building_results")
    expected = [
        (*cell_key, len(group), group.building_area.mean())
        + (
            100 * (group.nearby_modes > 0).mean(),
            100 * (group.nearby_green_area > 0).mean(),
        )
        for cell_key, group in building_results.groupby(
            ["city_id", building_results.bldg_x // 500, building_results.bldg_y // 500]
        )
    ]
    assert_same_rows(neighbourhood_types(spark, odd_dir).drop("type_id"), expected)


def test_neighbourhood_clusters_are_compact_and_deterministic(spark, sample_dir):
    cells = frame(neighbourhood_types(spark, sample_dir))
    features = np.c_[
        np.log1p(cells[["building_count", "avg_building_area"]]),
        cells[["transit_pct", "green_pct"]],
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cells.type_id) == set(range(5))
    centroids = np.array(
        [features[cells.type_id == type_id].mean(axis=0) for type_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cells.type_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cells)), cells.type_id].sum()
        <= 0.5 * (features**2).sum()
    )
    assert_same_rows(neighbourhood_types(spark, sample_dir), cells)


@pytest.mark.parametrize("cells", [1, 3])
def test_identical_neighbourhoods_are_assigned_to_same_cluster(
    spark, make_tables, cells
):
    data_dir = make_tables(
        buildings=[
            (f"building_{n}", 1, 500.0 * n, 0.0, 90.0, None) for n in range(cells)
        ]
    )
    assert [row.type_id for row in neighbourhood_types(spark, data_dir).collect()] == [
        0
    ] * cells
