"""Greedy maximum coverage: select a few new sites that cover the most points."""

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from cityreach.functions.geometry import cell_of, norm
from cityreach.operators.ranking import top_k_per_group
from cityreach.operators.skew import lookup_table
from cityreach.sources.scratch import materialize

_SITE_KEY = ["site_x", "site_y"]
_PICK_SCHEMA = (
    "city_id bigint, pick_no int, site_x double, site_y double, newly_covered bigint"
)
# Offsets from a point's own cell to each cell whose centre may cover it.
_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))
# Number of cell centres within two radii of a selected site, itself included. Selecting it affects only their gains.
_CANDIDATES_PER_POINT = 13


def select_sites_greedily(
    points: DataFrame, radius: float, max_sites: int
) -> DataFrame:
    """Select up to ``max_sites`` sites per city, each covering the most points (``x``, ``y``) not yet covered.

    Candidates are the centres of the non-empty cells, which are one ``radius`` wide. Ties are broken by the smaller
    x, then the smaller y. Each selected site has its ``newly_covered`` count and the city's ``still_uncovered`` count.

    Each selection lowers the marginal gain of only a few candidates, so the top candidates always include an
    unaffected one that outranks all those excluded. Selecting from the top candidates alone gives the same result.
    """
    coverage = _candidate_coverage(points, radius)
    gains = (
        coverage.groupBy("city_id", *_SITE_KEY)
        .agg(F.sum("points").alias("gain"), bool_or("is_home").alias("holds_point"))
        .where("holds_point")
    )
    top_candidates = top_k_per_group(
        gains,
        ["city_id"],
        [desc("gain"), *_SITE_KEY],
        (max_sites - 1) * _CANDIDATES_PER_POINT + 1,
    )

    def select_city_sites(uncovered: pd.DataFrame) -> pd.DataFrame:
        city_id = uncovered["city_id"].iloc[0]
        selections = []
        while len(uncovered) and len(selections) < max_sites:
            marginal_gains = uncovered.groupby(_SITE_KEY, sort=True)["points"].sum()
            x, y = marginal_gains.idxmax()
            selections.append(
                (city_id, len(selections) + 1, x, y, marginal_gains.max())
            )
            covered = uncovered.loc[
                (uncovered["site_x"] == x) & (uncovered["site_y"] == y), "bundle"
            ]
            uncovered = uncovered[~uncovered["bundle"].isin(covered)]
        return pd.DataFrame(
            selections, columns=["city_id", "pick_no", *_SITE_KEY, "newly_covered"]
        )

    selected_sites = (
        coverage.join(
            lookup_table(top_candidates), ["city_id", *_SITE_KEY], "left_semi"
        )
        .groupBy("city_id")
        .applyInPandas(select_city_sites, _PICK_SCHEMA)
    )
    city_totals = (
        coverage.where("is_home").groupBy("city_id").agg(F.sum("points").alias("total"))
    )
    cumulative_covered = F.sum("newly_covered").over(
        Window.partitionBy("city_id").orderBy("pick_no")
    )
    still_uncovered = (col("total") - cumulative_covered).alias("still_uncovered")
    return selected_sites.join(city_totals, "city_id").select(
        *selected_sites.columns, still_uncovered
    )


def _candidate_coverage(points: DataFrame, radius: float) -> DataFrame:
    """Return one row per cell centre and ``bundle`` that it covers.

    A bundle groups the points of a cell that are covered by the same centres, and ``points`` is their count.
    """
    x, y, centre_x, centre_y = map(col, ("x", "y", "home_x", "home_y"))
    coverage_mask = [
        norm(x - (centre_x + dx * radius), y - (centre_y + dy * radius)) <= radius
        for dx, dy in _NEIGHBOUR_OFFSETS
    ]
    centre_cols = {
        "home_x": (cell_of("x", radius) + 0.5) * radius,
        "home_y": (cell_of("y", radius) + 0.5) * radius,
    }
    point_groups = materialize(
        points.withColumns(centre_cols)
        .groupBy("city_id", *centre_cols, array(*coverage_mask).alias("covered_from"))
        .agg(count("*").alias("points"))
        .withColumn("bundle", monotonically_increasing_id())
    )
    offset = col("step")
    return (
        point_groups.select(
            "*",
            posexplode(lit([list(pair) for pair in _NEIGHBOUR_OFFSETS])).alias(
                "step_no", "step"
            ),
        )
        .where("covered_from[step_no]")
        .select(
            "city_id",
            "bundle",
            "points",
            (centre_x + offset[0] * radius).alias("site_x"),
            (centre_y + offset[1] * radius).alias("site_y"),
            (col("step_no") == _NEIGHBOUR_OFFSETS.index((0, 0))).alias("is_home"),
        )
    )
