"""Read the input tables, ``<data_dir>/<name>.parquet``, with their declared schemas."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cityreach.session import run_concurrently
from cityreach.sources.schemas import SCHEMAS
from cityreach.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spark error conditions for missing or corrupt files. Any other failure, such as a lost cluster, is re-raised.
_BAD_FILE_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
)


class SourceError(Exception):
    """An input table is missing, corrupt or does not match its declared schema."""


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, raising ``SourceError`` unless it has every declared column and type.

    Without schema validation, a missing column would be read as nulls and the job would publish incorrect results.
    """
    path = input_path(data_dir, name)
    with _translate_file_errors(path):
        actual_schema = spark.read.parquet(path).schema
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if problems := _schema_problems(df.schema, actual_schema):
        raise SourceError(f"{path} does not match its schema: {'; '.join(problems)}")
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently with ``read_input``."""
    return run_concurrently(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )


def read_optional_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read and ``prepare`` an optional input, falling back to an empty table if it is unreadable.

    The prepared rows are materialized here, so that a corrupt file is detected before any output is published.
    """
    try:
        with _translate_file_errors(input_path(data_dir, name)):
            return materialize(prepare(read_input(spark, data_dir, name)))
    except SourceError as error:
        warn_empty_fallback(name, str(error))
        return prepare(empty_table(spark, SCHEMAS[name]))


def warn_empty_fallback(name: str, reason: str) -> None:
    """Log a warning that an input is being treated as empty."""
    log.warning("Going on with an empty %s table: %s", name, reason)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _schema_problems(
    expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    problems = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            problems.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            problems.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return problems


@contextmanager
def _translate_file_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for condition in _BAD_FILE_CONDITIONS:
            if condition in str(error):
                raise SourceError(f"{path} cannot be read ({condition})") from error
        raise
