"""Space-time hot-spot analysis with the Getis-Ord Gi* statistic.

Pickups are binned into cells of a bounded grid, so after the first partial
aggregation everything downstream holds at most one row per grid cell. The
neighbour sums use one shuffle: each occupied cell sends its count to the 27
cells of its block, and the sums are grouped at the receiving cell. No pair of
cells is ever formed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, Grid, cell_index
from tessera.session import new_work_dir

CELL_KEY = ("x", "y", "z")

# The 27 offsets of a 3x3x3 block, the centre included.
BLOCK_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def assign_cells(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add x, y (cell indices of lon, lat), z (day of month) and day_of_year."""
    return points.withColumns({
        "x": cell_index(F.col("lon"), grid.cell_size),
        "y": cell_index(F.col("lat"), grid.cell_size),
        "z": F.dayofmonth("pickup_ts").cast("int"),
        "day_of_year": F.dayofyear("pickup_ts").cast("int"),
    })


def pickup_calendar(points: DataFrame, ts_col: str = "pickup_ts") -> DataFrame:
    """Add the day of month and day of year of a timestamp column."""
    return points.withColumns({"day_of_month": F.dayofmonth(ts_col).cast("int"),
                               "day_of_year": F.dayofyear(ts_col).cast("int")})


def neighbour_counts(cells: DataFrame, grid: Grid = DEFAULT_GRID, count_self: bool = False) -> DataFrame:
    """Add ``neighbours``: grid cells in the 3x3x3 block of (x, y, z), the cell
    itself included only with ``count_self``."""
    return cells.withColumn("neighbours", grid.block_size(F.col("x"), F.col("y"), F.col("z"), count_self))


def clip_to_grid(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep rows whose cell lies inside the grid (tested on cell indices)."""
    return cells.where(grid.contains(F.col("x"), F.col("y"), F.col("z")))


def cell_counts(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pickups per occupied grid cell: x, y, z, point_count."""
    cells = clip_to_grid(assign_cells(points.select("pickup_ts", "lon", "lat"), grid), grid)
    return cells.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("point_count"))


def grid_moments(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row of grid-wide statistics, empty cells counted as zero.

    ``avg``/``stddev_pop`` over the occupied cells would ignore the empty ones,
    so the moments are formed from sums divided by the full cell total N.
    Squares are taken in double precision so large cells cannot overflow.
    """
    n = float(grid.cell_total)
    totals = counts.agg(
        F.count(F.lit(1)).alias("occupied_cells"),
        F.coalesce(F.sum("point_count"), F.lit(0)).cast("long").alias("point_total"),
        F.coalesce(F.sum(F.col("point_count").cast("double") ** 2), F.lit(0.0)).alias("square_total"))
    mean = F.col("point_total") / F.lit(n)
    variance = F.greatest(F.col("square_total") / F.lit(n) - mean * mean, F.lit(0.0))
    return totals.select(
        F.lit(grid.cell_total).cast("long").alias("cell_total"), "occupied_cells", "point_total",
        "square_total", mean.alias("mean"), F.sqrt(variance).alias("sd"))


def neighbour_sums(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """For each occupied cell: its block's pickups and occupied cells (itself
    included) and ``grid_neighbours``, the grid cells of its block excluding itself."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in BLOCK_OFFSETS])
    sent = (counts.select(*CELL_KEY, "point_count", F.explode(offsets).alias("o"))
            .select((F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"),
                    (F.col("z") + F.col("o.dz")).alias("z"), "point_count",
                    ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("own")))
    grouped = sent.groupBy(*CELL_KEY).agg(
        F.max(F.when(F.col("own"), F.col("point_count"))).alias("own_count"),
        F.sum("point_count").cast("long").alias("block_points"),
        F.count(F.lit(1)).alias("block_occupied"))
    return (grouped.where(F.col("own_count").isNotNull())
            .select(*CELL_KEY, F.col("own_count").cast("long").alias("point_count"),
                    "block_points", "block_occupied",
                    grid.block_size(F.col("x"), F.col("y"), F.col("z"), count_self=False)
                    .alias("grid_neighbours")))


def _gi_star(block_points: Column, z: Column, moments: Row, grid: Grid, count_self: bool = True) -> Column:
    """The Gi* score of a cell (x, y, z) from its block sum; NULL when the grid has no variance."""
    n = float(grid.cell_total)
    w = grid.block_size(F.col("x"), F.col("y"), z, count_self=count_self).cast("double")
    numerator = block_points - F.lit(float(moments["mean"])) * w
    denominator = F.lit(float(moments["sd"])) * F.sqrt((F.lit(n) * w - w * w) / F.lit(n - 1.0))
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def getis_ord_scores(counts: DataFrame, grid: Grid = DEFAULT_GRID, count_self: bool = True,
                     moments: DataFrame | None = None) -> DataFrame:
    """Gi* z-score of every occupied cell: x, y, z, point_count, score.

    S is the block sum including the cell. With ``count_self`` the weight W counts
    the cell too (27 inside the grid), the Gi* form; without it W excludes the
    cell (26 inside). The score is NULL when the grid has no variance.
    The moments are a single row, read once as six numbers.
    """
    m = (moments if moments is not None else grid_moments(counts, grid)).first()
    score = _gi_star(F.col("block_points"), F.col("z"), m, grid, count_self)
    return neighbour_sums(counts, grid).select(*CELL_KEY, "point_count", score.alias("score"))


def hot_spot_trends(counts: DataFrame, grid: Grid = DEFAULT_GRID, threshold: float = 3.0, same: float = 1e-9) -> DataFrame:
    """Per place (x, y) with pickups: ``pickups``, ``hot_days`` and ``trend`` over all days of the grid.

    Every day is scored, also one without pickups at the place. ``hot_days`` counts scores of at least
    ``threshold``; ``trend`` is Kendall's tau of score against day, where scores that differ by less than
    ``same`` are equal: 1 if each day is hotter than all before it, -1 if each is cooler. Without variance
    in the grid no day is hot and the trend is NULL.

    A cell sends its count to the places around it, where days are added up; a place has one value a day.
    """
    moments = grid_moments(counts, grid).first()
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in itertools.product((-1, 0, 1), repeat=2)])
    own = (F.col("o.dx") == 0) & (F.col("o.dy") == 0)
    daily = (counts.select(*CELL_KEY, "point_count", F.explode(steps).alias("o"))
             .select((F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"), "z", "point_count",
                     F.when(own, F.col("point_count")).alias("own"))
             .groupBy(*CELL_KEY).agg(F.sum("point_count").alias("around"), F.sum("own").alias("own")))
    days = F.map_from_entries(F.collect_list(F.struct("z", "around")))
    places = daily.groupBy("x", "y").agg(F.sum("own").cast("long").alias("pickups"), days.alias("days")).where("pickups IS NOT NULL")

    def on(z: Column) -> Column:
        return F.coalesce(F.try_element_at("days", z), F.lit(0))
    scores = F.transform(F.sequence(F.lit(grid.min_z), F.lit(grid.max_z)),
                         lambda z: _gi_star(on(z - 1) + on(z) + on(z + 1), z, moments, grid))
    n = grid.max_z - grid.min_z + 1
    rises = F.transform("scores", lambda score, day: F.aggregate(
        F.slice("scores", day + 2, n), F.lit(0), lambda total, later:
        total + F.when(later - score >= same, 1).when(score - later >= same, -1).otherwise(0)))
    trend = F.aggregate(rises, F.lit(0), lambda total, rise: total + rise) / F.lit(n * (n - 1) / 2)
    return places.withColumn("scores", scores).select(
        "x", "y", "pickups", F.size(F.filter("scores", lambda s: s >= threshold)).alias("hot_days"),
        F.when(F.get("scores", F.lit(0)).isNotNull(), trend).alias("trend"))


def top_cells(scores: DataFrame, k: int = 50) -> DataFrame:
    """The k best cells by score, NULL scores last, ties by x, y, z ascending."""
    return scores.orderBy(F.col("score").desc_nulls_last(), "x", "y", "z").limit(k)


# Cell ids for cluster labels: 21 bits per axis after an offset, so comparing ids
# compares (x, y, z) lexicographically. Grid cells lie far inside these bounds.
_ID_OFFSET = 1 << 20
_ID_BITS = 21


def _cell_id(x: Column, y: Column, z: Column) -> Column:
    def part(c: Column) -> Column:
        return (c.cast("long") + _ID_OFFSET)
    return F.shiftleft(part(x), 2 * _ID_BITS) + F.shiftleft(part(y), _ID_BITS) + part(z)


def _id_axis(cell_id: Column, shift: int) -> Column:
    mask = (1 << _ID_BITS) - 1
    return (F.shiftright(cell_id, shift).bitwiseAND(F.lit(mask)) - _ID_OFFSET).cast("int")


def _propagate(labels: DataFrame) -> DataFrame:
    """Each hot cell takes the smallest label among the hot cells of its 3x3x3 block.

    Every cell sends its label to the 27 positions of its block; a position is a
    hot cell exactly when its own (zero-offset) message arrives, which also
    carries the label the cell started the round with.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in BLOCK_OFFSETS])
    own = (F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)
    spread = (labels.select(*CELL_KEY, "label", "start", F.explode(offsets).alias("o"))
              .select((F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"),
                      (F.col("z") + F.col("o.dz")).alias("z"), "label", F.when(own, F.col("start")).alias("start")))
    return (spread.groupBy(*CELL_KEY).agg(F.min("label").alias("label"), F.max("start").alias("start"))
            .where(F.col("start").isNotNull()))


def _jump(labels: DataFrame) -> DataFrame:
    """Replace each label by the label of the cell it names, when smaller."""
    parent = labels.select(_cell_id(F.col("x"), F.col("y"), F.col("z")).alias("label"), F.col("label").alias("jump"))
    return (labels.join(parent, "label", "left")
            .select(*CELL_KEY, F.least("label", F.coalesce("jump", "label")).alias("label"), "start"))


def hot_cell_clusters(scores: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Connected groups of hot cells (score >= threshold) under 26-adjacency.

    Every hot cell starts labelled with its own id. A round lets each cell take
    the smallest label in its 3x3x3 block twice (one shuffle each, no join) and
    then jumps every label to the label of the cell it names, which shortens the
    distance labels still have to travel. Each round is written as a table in
    the shared work folder; rounds repeat until no label changed. The result
    labels each cell with the smallest member of its cluster. Hot cells are at
    most one row per grid cell.
    """
    spark = scores.sparkSession
    work = new_work_dir(spark, "hot-cell-clusters")
    hot_path = f"{work}/hot"
    (scores.where(F.col("score").isNotNull() & (F.col("score") >= threshold))
     .select(*CELL_KEY, "score").write.parquet(hot_path))
    hot = spark.read.parquet(hot_path)
    labels = hot.select(*CELL_KEY, _cell_id(F.col("x"), F.col("y"), F.col("z")).alias("label"))
    for round_no in itertools.count():
        started = labels.withColumn("start", F.col("label"))
        updated = _jump(_propagate(_propagate(started)))
        path = f"{work}/round-{round_no}"
        updated.select(*CELL_KEY, "label", (F.col("label") < F.col("start")).alias("changed")).write.parquet(path)
        written = spark.read.parquet(path)
        labels = written.select(*CELL_KEY, "label")
        if written.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (hot.join(labels, list(CELL_KEY)).join(sizes, "label")
            .select(*CELL_KEY, "score", _id_axis(F.col("label"), 2 * _ID_BITS).alias("cluster_x"),
                    _id_axis(F.col("label"), _ID_BITS).alias("cluster_y"),
                    _id_axis(F.col("label"), 0).alias("cluster_z"), "cluster_size"))
