"""Spatial join of points to bounding boxes using equi-joins, shared by the nearest-neighbour and containment operators.

Points, usually the much larger side, are counted per grid cell. Each box is indexed under the few similarly sized
grid squares that it overlaps. Each cell looks up the boxes in nearby squares, and a caller-supplied filter prunes
those that cannot match any of its points. Only the remaining candidates are joined to the points, so the points are
shuffled once and never replicated.

Boxes are not replicated either when they outnumber the cells. Each is shuffled only to the square containing its
centre, and the cells also probe the neighbouring squares.

Skew is handled in three ways. A cell that would produce too many point-box pairs is split into subcells, which
inherit and further prune its candidates. A cell with too many points is salted. A square with too many boxes is also
salted, and points then join their candidates in a plain shuffle join, which adaptive execution can split on both sides.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    when,
)

from cityreach.operators.skew import (
    broadcast_if_small,
    can_broadcast,
    find_hot_keys,
    salt,
    task_count,
)
from cityreach.session import run_concurrently
from cityreach.sources.scratch import materialize_with

# Level 0 is the base grid. A cell at level n is 2^n times as wide, so subcells of split cells have negative levels.
CELL_KEY = ["cell_x", "cell_y", "level"]
BBOX_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]

_CELL_TO_SQUARE_COLUMNS = {
    "cell_x": "square_x",
    "cell_y": "square_y",
    "level": "square_level",
}
_FINEST_LEVEL, _COARSEST_LEVEL = -16, 62
# Approximate maximum number of subcells per axis produced by one split.
_SUBCELLS_PER_AXIS = 32
_ROWS_PER_TASK = 250_000
# A cell probes at most 4x4 squares per level.
_SQUARES_IN_SEARCH_RANGE = 16
# Scale the search range by this factor to allow for floating-point error.
_SEARCH_RANGE_MARGIN = 1.001


@dataclass(frozen=True)
class GridConfig:
    """Spatial partitioning settings. Except for ``keys``, they affect only join performance, never the result."""

    cell_size: float = 250.0
    # Additional join keys: points and boxes match only if these columns are equal.
    keys: Sequence[str] = ("city_id",)
    # Split cells exceeding max_cell_pairs, unless they have at most short_list candidates and would gain little.
    max_cell_pairs: int = 3_000_000
    short_list: int = 32
    # A cell with more points than this is salted.
    crowd: int = 8000
    # A square with more boxes than this is considered dense.
    dense_list: int = 20_000
    # Maximum number of boxes to broadcast. Each is indexed under at most 4x4 squares.
    broadcast_boxes: int = 30_000

    @property
    def cell_key(self) -> list[str]:
        """The columns that identify a cell."""
        return [*CELL_KEY, *self.keys]

    @property
    def width(self) -> Column:
        """The cell width at the row's ``level``."""
        return expr(f"{self.cell_size}D * pow(2, level)")

    def index(self, coordinate: str) -> Column:
        """Return the index of the cell containing a coordinate along one axis, at the row's ``level``."""
        return floor(col(coordinate) / self.width)

    def level_spanning(self, length: Column, at_least: int) -> Column:
        """Return the lowest level, no lower than ``at_least``, whose cells are at least ``length`` wide."""
        level = greatest(ceil(log2(length / self.cell_size)), lit(at_least))
        return least(level, lit(_COARSEST_LEVEL)).cast("int")

    def place(self, points: DataFrame, level: Column) -> DataFrame:
        """Assign points to cells at the given level by adding the ``CELL_KEY`` columns."""
        return points.withColumn("level", level).withColumns(
            {"cell_x": self.index("x"), "cell_y": self.index("y")}
        )

    def with_centres(self, cells: DataFrame) -> DataFrame:
        """Add ``cell_width``, ``centre_x`` and ``centre_y`` to rows that have the ``CELL_KEY`` columns."""
        return cells.withColumn("cell_width", self.width).withColumns(
            {
                "centre_x": expr("(cell_x + 0.5D) * cell_width"),
                "centre_y": expr("(cell_y + 0.5D) * cell_width"),
            }
        )


@dataclass(frozen=True)
class Listing:
    """Spatial index of boxes by grid square (``filed``), with the box count (``boxes``) and the ``levels`` in use."""

    grid: GridConfig
    filed: DataFrame
    boxes: int
    levels: list[int]
    # True if the index holds the candidates that subcells inherit from their parent cells.
    is_inherited: bool = False
    # Maps each level whose boxes are looked up by centre to the half-width of its widest box.
    centred: dict[int, float] = field(default_factory=dict)
    # True if the cells are broadcast to avoid shuffling the boxes.
    has_few_cells: bool = False

    def centred_where_many(self, num_cells: int) -> "Listing":
        """Enable lookup by box centre on levels where more than ``num_cells`` boxes would be shuffled."""
        if self.is_broadcast or self.boxes <= num_cells:
            return self
        max_half_width = F.max(least(_half_width(), self.grid.width))
        level_stats = (
            self.filed.filter(self._holds_centre())
            .groupBy("level")
            .agg(count("*"), max_half_width)
            .collect()
        )
        return replace(
            self,
            centred={
                level: half_width
                for level, num_boxes, half_width in level_stats
                if num_boxes > num_cells
            },
        )

    def in_place_if_few(self, cells: DataFrame) -> "Listing":
        """Avoid shuffling the boxes if ``cells`` is small enough to broadcast and no dense square needs salting."""
        if self.is_broadcast or self.is_dense:
            return self
        max_probe_rows = cells.count() * len(self.levels) * _SQUARES_IN_SEARCH_RANGE
        return (
            replace(self, has_few_cells=True)
            if can_broadcast(cells.sparkSession, max_probe_rows)
            else self
        )

    def around(
        self, cells: DataFrame, *extra_keys: str, sight: Column | None = None
    ) -> DataFrame:
        """Join each cell, with its centre and width, once to every overlapping box and to some other nearby boxes.

        Boxes whose centres are farther than ``sight`` from the cell's centre may be omitted.
        """
        probes = (
            self.grid.with_centres(cells)
            .withColumn("square_level", explode(lit(sorted(self.levels) or [0])))
            .filter("square_level >= level")
            .withColumns(
                {f"square_{axis}": self._squares_along(axis, sight) for axis in "xy"}
            )
        )
        entries = self.filed
        if self.centred:
            entries = entries.filter(
                ~col("level").isin(*self.centred) | self._holds_centre()
            )
        entries, join_keys = entries.withColumnsRenamed(_CELL_TO_SQUARE_COLUMNS), [
            *_CELL_TO_SQUARE_COLUMNS.values(),
            *self.grid.keys,
            *extra_keys,
        ]
        if self.has_few_cells:
            return broadcast(probes).join(entries, join_keys)
        if self.is_broadcast or not self.is_dense:
            return probes.join(
                broadcast_if_small(entries, self.boxes, self.grid.broadcast_boxes),
                join_keys,
            )
        num_partitions = task_count(cells.sparkSession, self.boxes, _ROWS_PER_TASK)
        entries, probes = (
            df.repartition(num_partitions, *join_keys, "part")
            for df in salt(entries, probes, self._dense_squares)
        )
        return probes.join(entries.hint("merge"), [*join_keys, "part"]).drop("part")

    @property
    def is_broadcast(self) -> bool:
        """Whether the box count is within the broadcast threshold."""
        return self.boxes <= self.grid.broadcast_boxes

    @cached_property
    def longest(self) -> int:
        """The maximum number of boxes in any one square."""
        return self._lengths().agg(F.max("count")).first()[0]

    def longer_than(self, limit: float) -> bool:
        """Check whether any square has more than ``limit`` boxes. Runs no Spark job if the total is within it."""
        return self.boxes > limit and self.longest > limit

    @property
    def is_dense(self) -> bool:
        """Whether any square may have too many boxes for a single task."""
        return self.longer_than(self.grid.dense_list)

    @cached_property
    def _dense_squares(self) -> DataFrame:
        hot_keys = find_hot_keys(
            self._lengths(), self.grid.cell_key, "count", self.grid.dense_list
        )
        return hot_keys.withColumnsRenamed(_CELL_TO_SQUARE_COLUMNS)

    def _lengths(self) -> DataFrame:
        return self.filed.groupBy(*self.grid.cell_key).count()

    def _holds_centre(self) -> Column:
        """Return a predicate that is true only for the square containing the box's centre."""
        x, y = (
            floor(expr(f"(min_{axis} + max_{axis}) / 2") / self.grid.width)
            for axis in "xy"
        )
        return (col("cell_x") == x) & (col("cell_y") == y)

    def _squares_along(self, axis: str, sight: Column | None) -> Column:
        """Return the index of a cell's square along ``axis``. On ``centred`` levels, explode to all indices to probe."""
        enclosing_square = expr(f"shiftright(cell_{axis}, square_level - level)")
        if not self.centred:
            return enclosing_square
        square_level = col("square_level")
        centre = col(f"centre_{axis}")
        half_width = coalesce(
            *(
                when(square_level == level, value)
                for level, value in self.centred.items()
            )
        )
        margin = _SEARCH_RANGE_MARGIN * least(
            half_width + col("cell_width") / 2, lit(sight)
        )
        width = self.grid.cell_size * F.pow(2, square_level)
        squares_in_range = sequence(
            floor((centre - margin) / width), floor((centre + margin) / width)
        )
        return explode(
            when(half_width.isNull(), array(enclosing_square)).otherwise(
                squares_in_range
            )
        )


# candidate_filter(cells, listing) returns the rows of listing.around(cells) whose box may match a point in the cell.
# It preserves CELL_KEY and all box columns, and may add its own columns.
CandidateFilter = Callable[[DataFrame, Listing], DataFrame]


@dataclass(frozen=True)
class GridJoinResult:
    """Points and the candidate boxes (``shortlist``) for their cells."""

    point_columns: list[str]
    points: DataFrame
    shortlist: DataFrame
    on: list[str]
    # Number of join partitions, or None if adaptive execution may need to split skewed partitions.
    tasks: int | None

    @property
    def point_key(self) -> list[str]:
        """Columns for grouping pairs by point. When they include the join keys, grouping needs no extra shuffle.

        ``x`` comes first because sorting is fastest when the leading column has high cardinality.
        """
        return list(
            dict.fromkeys(["x", *self.point_columns, *(self.on if self.tasks else [])])
        )

    def pairs(self, condition: Column, keep_points: bool = False) -> DataFrame:
        """Join each point to the candidate boxes of its cell that satisfy ``condition``.

        With ``keep_points``, every unmatched point gets a row with null box columns. Matched points may get one too.
        """
        if not self.tasks:
            pairs = self.points.join(self.shortlist.hint("merge"), self.on).filter(
                condition
            )
            return (
                pairs.unionByName(self.points, allowMissingColumns=True)
                if keep_points
                else pairs
            )

        points = self.points.repartition(self.tasks, *self.on)
        key_aliases = {name: f"listed_{name}" for name in self.on}
        candidates = (
            self.shortlist.repartition(self.tasks, *self.on)
            .withColumnsRenamed(key_aliases)
            .hint("merge")
        )
        key_conditions = [
            col(name) == col(alias) for name, alias in key_aliases.items()
        ]
        return points.join(
            candidates, [*key_conditions, condition], "left" if keep_points else "inner"
        )


@dataclass(frozen=True)
class _CellStats:
    """Point count (``points``) and spatial ``extent`` of each occupied cell, with summary statistics for all cells."""

    cells: DataFrame
    occupied: int
    points: int
    most_points: int


def grid_join(
    points: DataFrame,
    boxes: DataFrame,
    candidate_filter: CandidateFilter,
    grid: GridConfig,
) -> GridJoinResult:
    """Find candidate ``boxes`` (with ``BBOX_COLUMNS``) for distinct ``points`` (with ``x`` and ``y``).

    A box containing a point appears exactly once among its candidates, unless ``candidate_filter`` discards it. The
    points are read more than once, so materialize them if they are expensive to compute.
    """
    spark = points.sparkSession
    keyed_points = grid.place(points, lit(0))
    cell_stats, box_index = run_concurrently(
        spark,
        lambda: _compute_cell_stats(keyed_points, grid),
        lambda: _index_boxes(boxes, grid),
    )
    box_index = box_index.centred_where_many(cell_stats.occupied)
    num_partitions = (
        None
        if box_index.is_dense
        else task_count(spark, cell_stats.points + box_index.boxes, _ROWS_PER_TASK)
    )

    keyed_points, cell_groups = _split_skewed_cells(
        keyed_points, cell_stats, box_index, candidate_filter
    )
    # The optimizer would remove a constant level from the join keys, causing an extra shuffle.
    unused_keys = [] if len(cell_groups) > 1 else ["level"]
    join_keys = [name for name in grid.cell_key if name not in unused_keys]

    def find_candidates(cells: DataFrame, source_index: Listing) -> DataFrame:
        cells = cells.select(*grid.cell_key)
        if num_partitions and source_index.is_broadcast:
            # Co-partition the cells with the points so that the candidates need no separate shuffle.
            cells = cells.repartition(num_partitions, *join_keys)
        return candidate_filter(cells, source_index).drop(*unused_keys)

    candidates = reduce(
        DataFrame.unionByName,
        (find_candidates(*cell_group) for cell_group in cell_groups),
    )
    if cell_stats.most_points <= grid.crowd:
        return GridJoinResult(
            points.columns, keyed_points, candidates, join_keys, num_partitions
        )
    all_cells = reduce(DataFrame.unionByName, (cells for cells, _ in cell_groups))
    keyed_points, candidates = salt(
        keyed_points,
        candidates,
        find_hot_keys(all_cells, join_keys, "points", grid.crowd),
    )
    return GridJoinResult(
        points.columns, keyed_points, candidates, [*join_keys, "part"], num_partitions
    )


def _compute_cell_stats(points: DataFrame, grid: GridConfig) -> _CellStats:
    cells, metrics = materialize_with(
        points.groupBy(*grid.cell_key).agg(
            expr("count(*) AS points"),
            expr("greatest(max(x) - min(x), max(y) - min(y)) AS extent"),
        ),
        occupied=count("*"),
        points=expr("coalesce(sum(points), 0)"),
        most_points=expr("coalesce(max(points), 0)"),
    )
    return _CellStats(cells, **metrics)


def _index_boxes(boxes: DataFrame, grid: GridConfig) -> Listing:
    """Index each box under the squares it overlaps, at the level where squares are at least half its width."""
    level = grid.level_spanning(_half_width(), at_least=0)
    boxes, metrics = _count_boxes(boxes.withColumn("level", level))
    square_columns = {
        "cell_x": explode(sequence(grid.index("min_x"), grid.index("max_x"))),
        "cell_y": explode(sequence(grid.index("min_y"), grid.index("max_y"))),
    }
    return Listing(grid, boxes.withColumns(square_columns), **metrics)


def _half_width() -> Column:
    return expr("greatest(max_x - min_x, max_y - min_y) / 2")


def _count_boxes(boxes: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with(boxes, boxes=count("*"), levels=collect_set("level"))


def _split_skewed_cells(
    points: DataFrame,
    cell_stats: _CellStats,
    box_index: Listing,
    candidate_filter: CandidateFilter,
) -> tuple[DataFrame, list[tuple[DataFrame, Listing]]]:
    """Repeatedly split cells and subcells that would produce too many pairs.

    Returns the points assigned to their final cells, and one (cells, box index) pair per split depth.
    """
    grid = box_index.grid
    cell_key = box_index.grid.cell_key
    cell_groups = []
    while cell_stats.points and box_index.longer_than(
        grid.max_cell_pairs / cell_stats.most_points
    ):
        may_be_skewed = col("points") > grid.max_cell_pairs / box_index.longest
        cells_to_check = cell_stats.cells.filter(
            may_be_skewed & (col("level") > _FINEST_LEVEL)
        )
        candidates = candidate_filter(
            cells_to_check.select(*cell_key), box_index.in_place_if_few(cells_to_check)
        )
        candidates, candidate_metrics = _count_boxes(
            candidates.select(*box_index.filed.columns)
        )

        is_skewed = col("count") > greatest(
            grid.max_cell_pairs / col("points"), lit(grid.short_list)
        )
        subcell_level = grid.level_spanning(
            col("extent") / _SUBCELLS_PER_AXIS, at_least=_FINEST_LEVEL
        )
        skewed_cells = cells_to_check.join(
            candidates.groupBy(*cell_key).count(), cell_key
        ).filter(is_skewed)
        splits, metrics = materialize_with(
            skewed_cells.select(*cell_key, subcell_level.alias("piece_level")),
            cells=count("*"),
        )
        if not metrics["cells"]:
            break

        splits = broadcast_if_small(splits, metrics["cells"])
        cell_groups.append(
            (cell_stats.cells.join(splits, cell_key, "left_anti"), box_index)
        )
        reassigned = grid.place(
            points.join(splits, cell_key, "left"), coalesce("piece_level", "level")
        )
        cell_stats = _compute_cell_stats(
            reassigned.filter("piece_level IS NOT NULL"), grid
        )
        points = reassigned.drop("piece_level")
        box_index = Listing(grid, candidates, **candidate_metrics, is_inherited=True)
    return points, [*cell_groups, (cell_stats.cells, box_index)]
