"""Output tables with atomic commits, so writes can safely be interrupted and retried.

Each write is a plain Parquet write to a new ``commit=`` directory, which becomes visible only once its marker file
exists. Files are never modified or deleted: readers see the last committed state, and cleanup of old directories is
left to the storage retention policy.
"""

import json
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, desc
from pyspark.sql.types import StructType

from cityreach.operators.ranking import first_row_per_group
from cityreach.operators.skew import broadcast_if_small
from cityreach.session import run_concurrently
from cityreach.sources.folders import Folder
from cityreach.sources.scratch import materialize_with

# The marker stores the schema, so an empty table still has one.
_COMMIT_MARKER = "_COMPLETE"
# Label of a compaction commit, which supersedes all earlier appends or merges.
_COMPACTED = "_folded"


class _Commit(NamedTuple):
    number: str
    kind: str
    label: str
    attempt: str

    @property
    def folder(self) -> str:
        return f"commit={'.'.join(self)}"


class StoredTable:
    """A merge-on-read table at ``path``. Merges require the primary ``key``, which is also the file sort order.

    A write may have a ``label`` of letters, digits and dashes, such as a micro-batch ID. The write is skipped if a
    commit with that label exists, which makes batch replays idempotent. Merges or appends are compacted into one
    commit once there are ``max_merges`` of them. The base data is rewritten only when they exceed its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = ("city_id",),
        max_merges: int = 32,
    ):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._max_merges = max_merges

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._commits())

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``. Large partitions are split across several tasks and files."""
        self._commit(rows, "whole", label)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows``. Do not mix appends and merges on the same table."""
        self._fold("append")
        self._commit(rows, "append", label)

    def merge(self, rows: DataFrame, label: str = "") -> None:
        """Upsert ``rows`` by key, deleting those whose optional ``removed`` column is true."""
        self._fold("merge")
        self._commit(rows, "merge", label)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        ``matching`` contains a subset of the key columns and filters the result to rows with those values. The scan
        is pruned to its partitions and to the range between its minimum and maximum keys.
        """
        scans = self._scans()
        if matching is not None:
            scans = dict(zip(scans, self._narrowed(list(scans.values()), matching)))
        changes = scans.pop("merge", None)
        dfs = list(scans.values())
        if changes is not None:
            unchanged = (
                df.join(changes, self._key, "left_anti").select(*df.columns)
                for df in dfs
            )
            dfs = [*unchanged, self._latest(changes).filter("removed IS NOT TRUE")]
        return reduce(DataFrame.union, dfs).drop("removed", "commit")

    def latest_folder(self) -> str:
        """Return the directory containing the latest commit's Parquet files."""
        return f"{self._path}/{self._commits()[-1].folder}"

    def _scans(self) -> dict[str, DataFrame]:
        """Read the active commits into one DataFrame per commit kind, with ``removed`` and ``commit`` columns."""
        commits = self._current_commits()
        if not commits:
            raise FileNotFoundError(f"no complete table at {self._path}")
        stored_schema = StructType.fromJson(
            json.loads(self._folder.read_text(f"{commits[0].folder}/{_COMMIT_MARKER}"))
        )
        schema = StructType(
            [field for field in stored_schema if field.name != "removed"]
        )
        schema = schema.add("removed", "boolean").add("commit", "string")
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        paths_by_kind: dict[str, list[str]] = {}
        for commit in commits:
            paths_by_kind.setdefault(commit.kind, []).append(
                f"{self._path}/{commit.folder}"
            )
        return {
            kind: reader.parquet(*paths).select(*schema.names)
            for kind, paths in paths_by_kind.items()
        }

    def _narrowed(self, scans: list[DataFrame], matching: DataFrame) -> list[DataFrame]:
        aggregates = {
            name: (
                collect_set(name)
                if name in self._partition_by
                else array(F.min(name), F.max(name))
            )
            for name in matching.columns
        }
        keys, key_stats = materialize_with(
            matching.distinct(), rows=count("*"), **aggregates
        )
        for name in matching.columns:
            predicate = (
                col(name).isin if name in self._partition_by else col(name).between
            )
            scans = [scan.filter(predicate(*key_stats[name])) for scan in scans]
        keys = broadcast_if_small(keys, key_stats["rows"])
        return [
            scan.join(keys, keys.columns, "left_semi").select(*scan.columns)
            for scan in scans
        ]

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_row_per_group(changes, self._key, [desc("commit")])

    def _fold(self, kind: str) -> None:
        if (
            sum(commit.kind == kind for commit in self._current_commits())
            < self._max_merges
        ):
            return
        scans = self._scans()
        if "whole" not in scans or scans[kind].count() > scans["whole"].count():
            self.replace(self.read())
        else:
            changes = self._latest(scans[kind]) if kind == "merge" else scans[kind]
            self._commit(changes.drop("commit"), kind, _COMPACTED)

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        commits = self._commits()
        if label not in ("", _COMPACTED) and any(
            commit.label == label for commit in commits
        ):
            return
        commit_number = int(commits[-1].number) + 1 if commits else 0
        commit = _Commit(f"{commit_number:010d}", kind, label, attempt=uuid4().hex[:12])
        path = f"{self._path}/{commit.folder}"
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        if self._key:
            rows = rows.sortWithinPartitions(
                *dict.fromkeys([*self._partition_by, *self._key])
            )
        rows.write.partitionBy(*self._partition_by).parquet(path)
        Folder(self._spark, path).create_text(
            _COMMIT_MARKER, rows.schema.toNullable().json()
        )

    def _commits(self) -> list[_Commit]:
        folders = (
            marker.split("/")[-2]
            for marker in self._folder.find(f"commit=*/{_COMMIT_MARKER}")
        )
        return [
            _Commit(*folder.removeprefix("commit=").split(".")) for folder in folders
        ]

    def _current_commits(self) -> list[_Commit]:
        active_commits = []
        for commit in self._commits():
            if commit.kind == "whole":
                active_commits = []
            elif commit.label == _COMPACTED:
                active_commits = [
                    previous
                    for previous in active_commits
                    if previous.kind != commit.kind
                ]
            active_commits.append(commit)
        return active_commits


def store(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ("city_id",)
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, partition_by=partition_by)
    table.replace(rows)
    return table.read()


def store_all(tables: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """``store`` each table under its name, writing concurrently so small tables do not leave the cluster idle."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(store, rows, f"{output_dir}/{name}") for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))
