"""Stratified sampling to target token shares across several dimensions, using iterative proportional fitting.

A stratum (``cell``) is one combination of dimension values, and its rate is the fraction of its tokens to sample.
Raking (Deming and Stephan, 1940) scales the rates to each dimension's targets in turn until they converge. Sampling
is without replacement, so effective rates are capped at 1 and the other strata make up the shortfall.
"""

import logging
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cityreach.llm.corpus import document_key, store_table
from cityreach.llm.topics import profile_text
from cityreach.operators.skew import broadcast_if_small, join_figures
from cityreach.sources.scratch import materialize, materialize_with

log = logging.getLogger(__name__)

# Either a weight per value, or an exponent applied to the observed shares: 1 preserves them, 0 makes them uniform.
MixTarget = Mapping[str, float] | float
# Downweight large sources most strongly, upweight low-resource languages, and leave topic shares nearly unchanged.
BALANCED_TARGETS: Mapping[str, MixTarget] = {"source": 0.5, "lang": 0.7, "topic": 0.9}

# Without a cap, rates would diverge for a value that has too few tokens to meet its target.
_MAX_RATE = 1e9


def sample_to_targets(
    rows: DataFrame,
    key_col: str,
    targets: Mapping[str, MixTarget] = BALANCED_TARGETS,
    token_fraction: float = 0.5,
    seed: int = 0,
    **raking_options: float,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to narrow rows with an ``n_tokens`` column.

    Probabilities come from ``calibrate_sampling_probabilities``. The random draw depends only on ``seed`` and
    ``key_col``, so duplicate rows get the same draw. Existing ``probability`` and ``selected`` columns are replaced.
    """
    row_struct = struct("*").dropFields("probability", "selected")
    keyed_rows = materialize(
        rows.select(row_struct.alias("row"), _stratum_key(rows, targets))
    )
    probabilities = calibrate_sampling_probabilities(
        keyed_rows.select("row.*"), targets, token_fraction, **raking_options
    )
    joined = join_figures(keyed_rows, probabilities, ["cell"], "members")
    return joined.select(
        "row.*", "probability", _is_sampled(col("row")[key_col], seed).alias("selected")
    )


def sample_documents(
    docs: DataFrame,
    targets: Mapping[str, MixTarget] = BALANCED_TARGETS,
    token_fraction: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the unmodified rows that ``sample_to_targets`` selects by ``source``, ``lang`` and ``topic``.

    The texts are scanned twice: once to count tokens per stratum and once to sample. Only per-stratum probabilities
    are joined back, so regardless of corpus size, no documents are shuffled as long as the strata can be broadcast.
    """
    profile = profile_text(docs["text"]).alias("found")
    rows = docs.select(
        struct("*").alias("row"), document_key(docs), "source", "lang", profile
    )
    rows = rows.select("row", "doc", "source", "lang", "found.*")
    probabilities = calibrate_sampling_probabilities(rows, targets, token_fraction)
    joined = join_figures(
        rows.select("row", "doc", _stratum_key(rows, targets)),
        probabilities,
        ["cell"],
        "members",
    )
    return joined.where(_is_sampled(col("doc"), seed)).select("row.*")


def calibrate_sampling_probabilities(
    rows: DataFrame,
    targets: Mapping[str, MixTarget] = BALANCED_TARGETS,
    token_fraction: float = 0.5,
    tolerance: float = 1e-6,
    max_sweeps: int = 200,
    cells_per_task: int = 500_000,
) -> DataFrame:
    """Return the row count (``members``) and sampling ``probability`` of each stratum (``cell``).

    In expectation, the sample holds ``token_fraction`` of the total ``n_tokens``, distributed according to each
    column's entry in ``targets``. Weights are normalised over the observed values, and values without a weight are
    excluded. Nulls only get a share under an exponent target. A value with too few tokens is sampled in full, and a
    missed target is logged. Rows without tokens have zero weight and use their stratum's probability.

    Up to ``cells_per_task`` strata are raked in a single task. Larger inputs use joins, with the same result.
    """
    if not targets or not 0 < token_fraction <= 1:
        raise ValueError(
            "name at least one target, and a token_fraction above 0 and at most 1"
        )
    token_sum = F.sum(greatest("n_tokens", lit(0))).cast("double")
    token_counts = rows.select(_stratum_key(rows, targets), "n_tokens")
    strata = token_counts.groupBy("cell").agg(
        count("*").alias("members"), token_sum.alias("tokens")
    )
    strata, totals = materialize_with(strata, cells=count("*"), tokens=F.sum("tokens"))
    token_budget = token_fraction * (totals["tokens"] or 0)
    table = strata.withColumn("rate", lit(float(token_fraction)))
    for dim_idx, (dimension, target) in enumerate(targets.items()):
        marginals = broadcast_if_small(
            _compute_target_marginals(strata, dimension, target, token_budget),
            totals["cells"],
        )
        table = table.join(
            marginals, col("cell")[dimension].eqNullSafe(col("value"))
        ).drop("value")
        table = table.withColumnsRenamed(
            {"margin": f"margin_{dim_idx}", "goal": f"goal_{dim_idx}"}
        )

    rake = _rake_in_task if totals["cells"] <= cells_per_task else _rake_by_joins
    raked, fit_metrics = materialize_with(
        rake(table, len(targets), tolerance, max_sweeps), miss=F.max("miss")
    )
    if (fit_metrics["miss"] or 0) > 0.01:
        log.warning(
            "The targets cannot all be met; one is missed by %.0f%%",
            100 * fit_metrics["miss"],
        )
    return raked.select("cell", "members", least("rate", lit(1.0)).alias("probability"))


def _stratum_key(rows: DataFrame, targets: Mapping[str, MixTarget]) -> Column:
    return struct(
        *(rows[dimension].cast("string").alias(dimension) for dimension in targets)
    ).alias("cell")


def _is_sampled(key: Column, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53 < col(
        "probability"
    )


def _compute_target_marginals(
    strata: DataFrame, dimension: str, target: MixTarget, token_budget: float
) -> DataFrame:
    """Return each ``value`` of a dimension with a unique ID (``margin``) and its target token count (``goal``)."""
    value_totals = strata.groupBy(col("cell")[dimension].alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    if isinstance(target, Mapping):
        if not target or min(target.values()) < 0:
            raise ValueError(
                f"the weights of {dimension} must not be empty or negative"
            )
        pairs = chain.from_iterable(
            (str(value), float(weight)) for value, weight in target.items()
        )
        weight = create_map(*map(lit, pairs))[col("value")]
    else:
        weight = F.pow("tokens", lit(target))
    weight = coalesce(when(col("tokens") > 0, weight), lit(0.0))
    weighted, totals = materialize_with(
        value_totals.select(
            "value",
            monotonically_increasing_id().alias("margin"),
            weight.alias("weight"),
        ),
        weight=F.sum("weight"),
    )
    return weighted.select(
        "value",
        "margin",
        (col("weight") * token_budget / (totals["weight"] or 1.0)).alias("goal"),
    )


def _rake_in_task(
    table: DataFrame, dimensions: int, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Fit each stratum's ``rate`` in one task. ``miss`` is its largest relative marginal error in the last sweep."""

    def rake(strata: pd.DataFrame) -> pd.DataFrame:
        tokens = strata["tokens"].to_numpy()
        rate = strata["rate"].to_numpy()
        marginals = [
            (pd.factorize(strata[f"margin_{i}"])[0], strata[f"goal_{i}"].to_numpy())
            for i in range(dimensions)
        ]
        for _ in range(max_sweeps):
            prev_probability = np.minimum(rate, 1)
            max_error = np.zeros(len(strata))
            for marginal_idx, target in marginals:
                expected = np.bincount(marginal_idx, tokens * np.minimum(rate, 1))[
                    marginal_idx
                ]
                rate = np.minimum(
                    rate
                    * np.divide(
                        target, expected, out=np.zeros(len(target)), where=expected > 0
                    ),
                    _MAX_RATE,
                )
                max_error = np.maximum(
                    max_error, np.abs(expected - target) / np.maximum(target, 1)
                )
            if np.abs(np.minimum(rate, 1) - prev_probability).max() <= tolerance:
                break
        return strata[["cell", "members"]].assign(rate=rate, miss=max_error)

    return table.groupBy().applyInPandas(
        rake, table.selectExpr("cell", "members", "rate", "rate AS miss").schema
    )


def _rake_by_joins(
    table: DataFrame, dimensions: int, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Run the distributed equivalent of ``_rake_in_task``, for when there are too many strata for one task."""

    def to_probability(rate_col: str) -> Column:
        return least(rate_col, lit(1.0))

    for _ in range(max_sweeps):
        table = table.withColumns({"before": col("rate"), "miss": lit(0.0)})
        for dim_idx in range(dimensions):
            marginal_col = f"margin_{dim_idx}"
            target = col(f"goal_{dim_idx}")
            expected = col("taken")
            marginals, totals = materialize_with(
                table.groupBy(marginal_col).agg(
                    F.sum(col("tokens") * to_probability("rate")).alias("taken")
                ),
                rows=count("*"),
            )
            updates = {
                "rate": least(
                    col("rate") * when(expected > 0, target / expected).otherwise(0.0),
                    lit(_MAX_RATE),
                ),
                "miss": greatest(
                    "miss", F.abs(expected - target) / greatest(target, lit(1.0))
                ),
            }
            table = (
                table.join(broadcast_if_small(marginals, totals["rows"]), marginal_col)
                .withColumns(updates)
                .drop("taken")
            )
        table = store_table(table)
        if table.where(
            F.abs(to_probability("rate") - to_probability("before")) > tolerance
        ).isEmpty():
            break
    return table.select("cell", "members", "rate", "miss")
