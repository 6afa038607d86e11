"""Tests for the physical plan properties that the core jobs need in order to scale."""

import pytest

from cityreach.plans.green.access import green_within_radius
from cityreach.plans.reports.areas import district_metrics
from cityreach.plans.reports.cities import city_metrics
from cityreach.plans.streets.network import nearest_street
from cityreach.plans.transit.access import nearest_stops_ranked, transport_access


@pytest.mark.parametrize(
    "job",
    [
        city_metrics,
        green_within_radius,
        nearest_stops_ranked,
        nearest_street,
        district_metrics,
    ],
)
def test_spatial_jobs_use_only_equi_joins_and_jvm_operators(
    spark, sample_dir, capsys, job
):
    job(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    for operator in (
        "CartesianProduct",
        "NestedLoop",
        "Python",
        "InPandas",
        "InArrow",
        "SinglePartition",
    ):
        assert operator not in plan


def test_buildings_are_column_pruned_and_shuffled_once(spark, sample_dir, capsys):
    transport_access(spark, sample_dir).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert (
        sum(") Exchange" in node and "building_id" in node for node in plan_nodes) == 1
    )
    (scan,) = (node for node in plan_nodes if "buildings.parquet" in node)
    assert (
        "ReadSchema: struct<building_id:string,city_id:bigint,bldg_x:double,bldg_y:double>"
        in scan
    )
