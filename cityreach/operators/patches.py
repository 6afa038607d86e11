"""Cut a street network into compact patches of bounded size. All arcs that leave a node are in the same patch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    isnull,
    least,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from cityreach.operators.skew import broadcast_if_small
from cityreach.sources.scratch import materialize, materialize_with


def with_patches(arcs: DataFrame, max_arcs: int) -> DataFrame:
    """Add ``patch``. A city is one patch if it has at most ``max_arcs`` arcs, and is else cut until all pieces do."""
    arcs = arcs.withColumn("patch", xxhash64("city_id"))
    while (finer := split_oversized_patches(arcs, max_arcs)) is not None:
        arcs = finer
    return arcs


def split_oversized_patches(
    arcs: DataFrame, max_load: int, loads: DataFrame | None = None
) -> DataFrame | None:
    """Lay a grid over each patch whose ``load``, by default its number of arcs, is too large; None if there is none.

    Nodes on one spot are dealt out by their ids, and a patch of one node is left as it is.
    """
    bounds = (
        pick(name).alias(f"{pick.__name__}_{name}")
        for name in ("x", "y", "tail")
        for pick in (F.min, F.max)
    )
    patches = arcs.groupBy("patch").agg(count("*").alias("load"), *bounds)
    if loads is not None:
        patches = patches.drop("load").join(loads, "patch")
    overfull, totals = materialize_with(
        patches.filter(f"load > {max_load} AND min_tail < max_tail"), rows=count("*")
    )
    if not totals["rows"]:
        return None

    def step(name: str) -> Column:
        across = ceil(sqrt(col("load") / max_load))
        share = try_divide(
            col(name) - col(f"min_{name}"), col(f"max_{name}") - col(f"min_{name}")
        )
        return least(floor(share * across), across - 1)

    dealt = pmod(xxhash64("patch", "tail"), ceil(col("load") / max_load))
    piece = xxhash64(
        "patch",
        step("x"),
        step("y"),
        when(expr("min_x = max_x AND min_y = max_y"), dealt),
    )
    return materialize(
        arcs.join(broadcast_if_small(overfull, totals["rows"]), "patch", "left")
        .withColumn("patch", when(isnull("load"), col("patch")).otherwise(piece))
        .select(*arcs.columns)
    )
