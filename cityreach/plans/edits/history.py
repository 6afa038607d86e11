"""Version history of map features (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cityreach.domain.features import FEATURE_KEY
from cityreach.domain.versions import (
    CONTENT_COLUMNS,
    edits_to_versions,
    build_version_history,
    is_live,
    snapshot_to_versions,
)
from cityreach.operators.ranking import with_lead_value
from cityreach.sources.inputs import read_inputs
from cityreach.sources.scratch import materialize, output_folder
from cityreach.sources.tables import store


def feature_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every feature, with its tags and geometry, to the ``feature_history`` table.

    A version is valid from its edit time until that of the next higher version. ``valid_from`` is null for the
    snapshot and ``valid_to`` is null for the latest version. ``is_live`` marks a latest version that is not a delete.
    """
    features, edits = read_inputs(spark, data_dir, "map_features", "feature_edits")
    versions = materialize(
        build_version_history(snapshot_to_versions(features), edits_to_versions(edits))
    )
    history = with_lead_value(
        versions, ["feature_id", "city_id"], "version", col("edited_at"), "valid_to"
    ).select(
        *FEATURE_KEY,
        "version",
        "edit_id",
        "edit_kind",
        col("edited_at").alias("valid_from"),
        "valid_to",
        (col("valid_to").isNull() & is_live()).alias("is_live"),
        *CONTENT_COLUMNS,
    )
    return store(history, f"{output_folder(spark, output_dir)}/feature_history").drop(
        *CONTENT_COLUMNS
    )
