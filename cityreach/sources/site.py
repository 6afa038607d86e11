"""Read and write the published site: each city's buildings as GeoJSON and its metrics as one JSON document.

    index.json                                  cities in menu order, with their names, bounding boxes and files
    city_id=<id>/<prefix>.geojson               buildings; large cities add <prefix>.part-<n>.geojson files
    city_id=<id>/<prefix>_city_metrics.json     metrics
    city_id=<id>/finished.json                  completion marker, written by a resumable run once both are complete

The index is replaced last, atomically, and only files it references are considered published. When a city's prefix
or edition changes, it is written to a new directory, ``city_id=<id>.<tag>``, so its old files stay intact until the
index is replaced.
"""

import json
import posixpath
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cityreach.functions.names import escape_name
from cityreach.functions.numbers import finite_or_null
from cityreach.operators.skew import broadcast_if_small, salt_groups
from cityreach.sources.files import Target, write_files
from cityreach.sources.folders import Folder
from cityreach.sources.inputs import SourceError, empty_table

GEOJSON_SUFFIX = ".geojson"
DOCUMENT_SUFFIX = "_city_metrics.json"
TILE_SUFFIX = ".mvt"
FEATURES_PER_FILE = 100_000

FEATURE_SCHEMA = """
    type string,
    geometry struct<type: string, coordinates: array<double>>,
    properties struct<id: string, building_area: double, year_built: int, transit_distance: double,
                      transit_modes: bigint, green_distance: double, nearby_green_area: double>"""

# Field names and types of a metrics document, in output order.
DOCUMENT_FIELDS = {
    "total_buildings": "bigint",
    "avg_building_area": "double",
    "avg_transport_distance": "double",
    "transport_mode_distribution": "map<string, bigint>",
    "transit_accessibility_pct": "double",
    "total_green_area": "double",
    "green_space_ratio": "double",
    "green_accessibility_pct": "double",
    "building_to_street_ratio": "double",
    "buildings_with_year_data_pct": "double",
    "avg_building_year": "double",
    "median_building_year": "double",
    "oldest_building_year": "double",
    "newest_building_year": "double",
    "building_age_distribution": "array<struct<age_period: string, count: bigint, percentage: double>>",
}

DOCUMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DOCUMENT_FIELDS.items()
)

_INDEX, _FINISHED = "index.json", "finished.json"
_ENTRY_SCHEMA = """
    city_id bigint, place_name string, output_prefix string, folder string, edition string,
    bbox array<double>, geojson array<string>, document string"""
_COLLECTION_START = '{"type":"FeatureCollection","features":['
_COLLECTION_END = "]}"
# Captures the site-relative path (group 1) and the city ID (group 2) from a full file path.
_PATH_IN_SITE = r".*/(city_id=(-?[0-9]+)[^/]*/.*)"


@dataclass
class IndexEntry:
    """A city's index entry. Paths are relative to the site root, and ``bbox`` is min x, min y, max x, max y."""

    city_id: int
    place_name: str | None
    output_prefix: str
    folder: str
    # Identifies the map version the files were built from; empty for the unedited map.
    edition: str
    bbox: list[float] | None = None
    geojson: list[str] = field(default_factory=list)
    document: str | None = None


# The index entry fields populated by each file type, with their values when there are no such files.
_EMPTY_FIELDS_BY_SUFFIX = {
    GEOJSON_SUFFIX: {"bbox": None, "geojson": []},
    DOCUMENT_SUFFIX: {"document": None},
}


def geojson_files(
    df: DataFrame, id_col: str, feature: Column, features_per_file: int
) -> DataFrame:
    """Group ``feature`` JSON strings into FeatureCollections of bounded size. Requires ``city_id``, ``x`` and ``y``.

    Rows are repartitioned by output file before serialization, because the JSON is several times larger.
    """
    features = array_join(sort_array(collect_list("feature")), ",")
    suffix = when(col("part") == 0, GEOJSON_SUFFIX).otherwise(
        format_string(f".part-%d{GEOJSON_SUFFIX}", "part")
    )
    return (
        salt_groups(df, ["city_id"], id_col, features_per_file)
        .repartition("city_id", "part")
        .withColumn("feature", feature)
        .groupBy("city_id", "part")
        .agg(
            concat(lit(_COLLECTION_START), features, lit(_COLLECTION_END)).alias(
                "content"
            ),
            array(F.min("x"), F.min("y"), F.max("x"), F.max("y")).alias("bbox"),
        )
        .select("city_id", suffix.alias("ending"), "content", "bbox")
    )


def document_files(cities: DataFrame, document: Column) -> DataFrame:
    """Build one metrics file per row, with ``document`` as its content. Requires a ``city_id`` column."""
    null_bbox = lit(None).cast("array<double>").alias("bbox")
    return cities.select(
        "city_id",
        lit(DOCUMENT_SUFFIX).alias("ending"),
        document.alias("content"),
        null_bbox,
    )


def with_finite_metrics(documents: DataFrame) -> DataFrame:
    """Replace the NaN and Infinity metrics produced by older writers with null."""
    double_cols = (
        name for name, data_type in DOCUMENT_FIELDS.items() if data_type == "double"
    )
    return documents.withColumns({name: finite_or_null(name) for name in double_cols})


class Site:
    """The published site at ``path``. Supports one writer at a time, using a ``sink`` such as ``write_files``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sink: Callable[..., DataFrame] = write_files,
    ):
        self.spark = spark
        self._sink = sink
        self._folder = Folder(spark, path)
        self.path = path

    def entries(self) -> dict[int, IndexEntry]:
        """Return the published index entries, keyed by city ID."""
        raw_entries = (
            json.loads(self._folder.read_text(_INDEX))["cities"]
            if self._folder.has(_INDEX)
            else []
        )
        return {entry["city_id"]: IndexEntry(**entry) for entry in raw_entries}

    def publish(self, files: DataFrame, *suffixes: str) -> None:
        """Write ``files`` and add them to the index, replacing all previous files with these suffixes."""
        self.enter(self.write(files), *suffixes)

    def write(self, files: DataFrame) -> list[IndexEntry]:
        """Write ``geojson_files`` or ``document_files`` output and return its entries without updating the index.

        Naming uses the ``place_name``, ``output_prefix`` and ``edition`` columns if present, falling back to the
        city's existing names and then to its ID.
        """
        return _build_index_entries(self._sink(self._with_paths(files), self.path))

    def enter(
        self,
        new_entries: list[IndexEntry],
        *suffixes: str,
        replacing: Collection[int] | None = None,
    ) -> None:
        """Upsert ``new_entries`` into the index, replacing those cities' previous files with these suffixes.

        Cities without a new entry also lose their files with these suffixes. Pass ``replacing`` to limit this
        to specific cities.
        """
        empty_fields = {
            name: value
            for suffix in suffixes
            for name, value in _EMPTY_FIELDS_BY_SUFFIX[suffix].items()
        }
        entries = {
            city_id: (
                replace(entry, **empty_fields)
                if replacing is None or city_id in replacing
                else entry
            )
            for city_id, entry in self.entries().items()
        }
        for entry in new_entries:
            if existing := entries.get(entry.city_id):
                preserved = (
                    name
                    for fields in _EMPTY_FIELDS_BY_SUFFIX.values()
                    for name in fields
                    if name not in empty_fields
                )
                entry = replace(
                    entry, **{name: getattr(existing, name) for name in preserved}
                )
            entries[entry.city_id] = entry
        self._replace_index(entries.values())

    def publish_and_mark(self, files: DataFrame, run_number: int) -> None:
        """Write GeoJSON and metrics files, marking each city finished in this run as soon as its files are complete."""
        files = self._with_paths(files)
        self._sink(
            files,
            self.path,
            self._mark_when_complete(_build_index_entries(files), run_number),
        )

    def finished_cities(self) -> DataFrame:
        """Return the cities that have a completion marker, with their ``finished_in_run`` and index ``entry``."""
        return self._read_all(
            f"finished_in_run int, entry struct<{_ENTRY_SCHEMA}>", _FINISHED
        )

    def list_finished_cities(self) -> None:
        """Add cities with a completion marker to the index, unless they have since moved to a new directory."""
        entries = self.entries()
        for row in self.finished_cities().collect():
            finished_entry = IndexEntry(**row.entry.asDict())
            if (
                entries.get(finished_entry.city_id, finished_entry).folder
                == finished_entry.folder
            ):
                entries[finished_entry.city_id] = finished_entry
        self._replace_index(entries.values())

    def publish_tiles(self, tiles: DataFrame) -> DataFrame:
        """Write tiles through the sink and truncate any existing tiles that were not rewritten."""
        site_existed = self._folder.exists()
        written = self._sink(tiles, self.path)
        if site_existed:
            listing = self.spark.read.format("binaryFile").load(
                self.path, recursiveFileLookup=True, pathGlobFilter=f"*{TILE_SUFFIX}"
            )
            existing = listing.select(
                regexp_extract("path", _PATH_IN_SITE, 1).alias("path")
            ).filter("path != ''")
            self._sink(
                existing.join(written, "path", "left_anti").withColumn(
                    "content", lit("")
                ),
                self.path,
            )
        return written

    def read_index(self) -> DataFrame:
        """Return one row per index entry, with a 1-based ``menu_order``."""
        index = self._read(
            f"cities array<struct<{_ENTRY_SCHEMA}>>",
            [_INDEX] if self._folder.has(_INDEX) else [],
        )
        return index.select(posexplode("cities")).selectExpr(
            "col.*", "pos + 1 AS menu_order"
        )

    def read_features(self) -> DataFrame:
        """Return one row per published Feature, with its ``city_id``. Fails on files that are not strict JSON."""
        paths = [path for entry in self.entries().values() for path in entry.geojson]
        collections = self._read(
            f"features array<struct<{FEATURE_SCHEMA}>>",
            paths,
            allowNonNumericNumbers=False,
        )
        return collections.select("city_id", inline("features"))

    def read_documents(self) -> DataFrame:
        """Return one row per published metrics document, with its ``city_id``. Without an index, read all documents.

        Older documents may have missing keys or unquoted NaN and Infinity values; all of these are read as null.
        """
        if not self._folder.has(_INDEX):
            return with_finite_metrics(self._read_all(DOCUMENT_SCHEMA, DOCUMENT_SUFFIX))
        paths = [entry.document for entry in self.entries().values() if entry.document]
        return with_finite_metrics(self._read(DOCUMENT_SCHEMA, paths))

    def _with_paths(self, files: DataFrame) -> DataFrame:
        naming_cols = ("place_name", "output_prefix", "edition")
        if entry_count := len(self.entries()):
            previous_entries = self.read_index().select(
                "city_id", struct("folder", *naming_cols).alias("earlier")
            )
            files = files.join(
                broadcast_if_small(previous_entries, entry_count), "city_id", "left"
            )
        else:
            null_fields = (
                lit(None).cast("string").alias(name)
                for name in ("folder", *naming_cols)
            )
            files = files.withColumn("earlier", struct(*null_fields))
        defaults = {
            "place_name": col("earlier.place_name"),
            "output_prefix": expr("coalesce(earlier.output_prefix, string(city_id))"),
            "edition": lit(""),
        }
        base_folder = concat(lit("city_id="), "city_id")
        can_reuse_folder = expr(
            "output_prefix = earlier.output_prefix AND edition IN ('', earlier.edition)"
        )
        folder = (
            when(isnull("earlier.folder"), base_folder)
            .when(can_reuse_folder, col("earlier.folder"))
            .otherwise(
                concat_ws(
                    ".",
                    base_folder,
                    F.hex(xxhash64("earlier.folder", "output_prefix", "edition")),
                )
            )
        )
        return (
            files.withColumns(
                {
                    name: value
                    for name, value in defaults.items()
                    if name not in files.columns
                }
            )
            .withColumn("folder", folder)
            .withColumn(
                "path",
                concat("folder", lit("/"), escape_name(col("output_prefix")), "ending"),
            )
            .drop("earlier")
        )

    def _mark_when_complete(
        self, entries: list[IndexEntry], run_number: int
    ) -> Callable[[Target, str], None]:
        """Return a per-file callback that writes a city's completion marker once all its files are written.

        A city's files span several tasks, so each file gets a ``.done`` marker. Any task that finds all of them
        marks the city finished.
        """
        marker_dir = f"_receipts/{uuid4().hex}"
        entries_by_folder = self.spark.sparkContext.broadcast(
            {entry.folder: asdict(entry) for entry in entries}
        )

        def on_file_written(site: Target, path: str) -> None:
            site.write(f"{marker_dir}/{path}.done", b"")
            entry = entries_by_folder.value[posixpath.dirname(path)]
            if all(
                site.has(f"{marker_dir}/{file_path}.done")
                for file_path in (entry["document"], *entry["geojson"])
            ):
                site.write(
                    f"{entry['folder']}/{_FINISHED}",
                    _strict_json({"finished_in_run": run_number, "entry": entry}),
                )

        return on_file_written

    def _replace_index(self, entries: Iterable[IndexEntry]) -> None:
        """Rewrite the index with the cities that have files.

        Superseded GeoJSON is then overwritten with empty FeatureCollections, because the library never deletes files.
        """
        old_entries = list(self.entries().values())
        new_entries = [entry for entry in entries if entry.geojson or entry.document]
        new_entries.sort(
            key=lambda entry: (entry.output_prefix.encode(), entry.city_id)
        )
        if new_entries == old_entries and self._folder.has(_INDEX):
            return
        Target(self._folder.uri).write(
            _INDEX, _strict_json({"cities": [asdict(entry) for entry in new_entries]})
        )
        before, after = (
            {path for entry in index for path in entry.geojson}
            for index in (old_entries, new_entries)
        )
        if stale := [
            (path, _COLLECTION_START + _COLLECTION_END) for path in before - after
        ]:
            self._sink(
                self.spark.createDataFrame(stale, "path string, content string"),
                self.path,
            )

    def _read_all(self, schema: str, suffix: str) -> DataFrame:
        paths = [""] if self._folder.exists() else []
        return self._read(
            schema, paths, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )

    def _read(self, schema: str, paths: list[str], **options: str | bool) -> DataFrame:
        if not paths:
            return empty_table(self.spark, f"city_id bigint, {schema}")
        try:
            paths = [f"{self.path}/{path}" for path in paths]
            df = self.spark.read.json(
                paths, schema, multiLine=True, mode="FAILFAST", **options
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SourceError(
                f"a published file is missing: {error.getMessageParameters()['path']}"
            ) from error
        city_id = regexp_extract("_metadata.file_path", _PATH_IN_SITE, 2).try_cast(
            "bigint"
        )
        return df.select(city_id.alias("city_id"), "*")


def _build_index_entries(files: DataFrame) -> list[IndexEntry]:
    is_document = col("ending") == DOCUMENT_SUFFIX
    bbox = col("bbox")
    cities = files.groupBy(
        "city_id", "place_name", "output_prefix", "folder", "edition"
    ).agg(
        when(
            count(bbox) > 0,
            array(F.min(bbox[0]), F.min(bbox[1]), F.max(bbox[2]), F.max(bbox[3])),
        ),
        sort_array(collect_list(when(~is_document, col("path")))),
        F.max(when(is_document, col("path"))),
    )
    return [IndexEntry(*row) for row in cities.collect()]


def _strict_json(value: dict) -> bytes:
    return json.dumps(value, ensure_ascii=False, allow_nan=False).encode()
