"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi ra".split(),
    "bb": "sch ver ung ein ach lich heit ber zu ü".split(),
    "cc": "eau ou oi é è aux ment elle que ier".split(),
}
# Column names the operators use internally.
CLASHING_COLUMNS = (
    "doc row count weight place shard slot salt part parts block size digest group line site words term position first "
    "probability selected topic n_tokens cell found spans removed repeat content score rank load ids text_hash "
    "doc.doc_id"
).split()
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def lower_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing fields with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    return with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_row = (-5, random_text(rng, 70), "aa", "odd")
    return [
        (-1, None, "aa", "odd"),
        (-2, "", None, None),
        (-3, " \n\t\r\n", "bb", "odd"),
        (-4, "\n".join(random_text(rng, 100, "bb") for _ in range(400)), "bb", "odd"),
        duplicate_row,
        duplicate_row,
        (-6, random_text(rng, 60), "aa", None),
        (-6, random_text(rng, 60, "cc"), "cc", "odd"),
        (None, random_text(rng, 60), None, "odd"),
        (None, random_text(rng, 60, "cc"), "cc", ""),
        (None, None, None, None),
        (-7, "12 + 3 \x00 = 😀", "aa", "odd"),
    ]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by ``repr`` for a null-safe ordering."""
    return sorted(rows, key=repr)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the text tables in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return sort_rows(conn.sql(sql).fetchall())
