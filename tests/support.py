"""Writing, reading and comparing small tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityreach.definitions import load_sql_definition
from cityreach.sources.schemas import SCHEMAS


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write tuples as one Parquet file with the declared schema of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables; those that are not given have no rows."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def reference_sql_result(data_dir: str, name: str) -> pd.DataFrame:
    """What the SQL definition of this name gives on the tables."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            database.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return database.sql(load_sql_definition(name)).to_arrow_table().to_pandas()


def frame(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """All rows of a result. NaN and infinity are errors, so a NaN in the frame always stands for null."""
    if isinstance(df, pd.DataFrame):
        return df
    table = df.toArrow()
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            assert np.isfinite(
                column.drop_null().to_numpy()
            ).all(), f"{name} holds NaN or infinity"
    return table.to_pandas()


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame | list[tuple]
) -> None:
    """The same columns and rows, in any row order. Decimals may differ by rounding."""
    actual = frame(actual)
    expected = (
        pd.DataFrame(expected, columns=actual.columns)
        if isinstance(expected, list)
        else frame(expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    order = sorted(actual.columns, key=lambda name: actual[name].dtype.kind == "f")
    actual, expected = (
        rows.sort_values(order, ignore_index=True) for rows in (actual, expected)
    )
    for name in actual.columns:
        if actual[name].dtype.kind == "f":
            precision = (
                1e-6
                if actual[name].dtype == np.float32
                else 1e-11 if name.endswith("_id") else 1e-9
            )
            np.testing.assert_allclose(
                actual[name],
                expected[name].astype(float),
                precision,
                1e-5,
                err_msg=name,
            )
        else:
            assert _values(actual[name]) == _values(expected[name]), name


@contextmanager
def started_jobs(request, run):
    """Start the jobs of the selected tests that use a fixture. On small tables, one job leaves most cores idle."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix of distances between two lists of positions."""
    a = np.asarray(a, float).reshape(-1, 2)
    b = np.asarray(b, float).reshape(-1, 2)
    return np.sqrt((a[:, :1] - b[:, 0]) ** 2 + (a[:, 1:] - b[:, 1]) ** 2)


def positions(rows: pd.DataFrame, prefix: str) -> np.ndarray:
    return rows[[f"{prefix}_x", f"{prefix}_y"]].to_numpy()


def flood_fill(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric adjacency matrix, the first node that it is connected to."""
    label = np.full(len(linked), -1)
    for start in range(len(linked)):
        frontier = [start] if label[start] < 0 else []
        while len(frontier):
            label[frontier] = start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (label < 0))
    return label


def _values(column: pd.Series) -> list:
    return column.astype(object).where(column.notna(), None).tolist()
