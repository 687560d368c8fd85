"""Hot-zone and hot-cell jobs over raw trip and zone tables."""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, Grid
from tessera.functions.parsing import parse_number_list, strip_parentheses
from tessera.operators import hotspots, spatial
from tessera.operators.fleet import trips_under_way
from tessera.operators.flows import trip_flow_matrix as flow_matrix
from tessera.operators.numbering import number_rows
from tessera.plans.common import materialize, output_folder, rounded
from tessera.sources.loaded import Loaded
from tessera.sources.records import read_records
from tessera.sources.sinks import read_csv, write_csv
from tessera.sources.tables import read_table
from tessera.sources.trips import load_trips as parse_trips
from tessera.sources.trips import parse_pickups, stage_trips
from tessera.sources.zones import load_zones as parse_zones
from tessera.storage import list_children, path_exists, read_json_marker, write_json_marker


def _trips(spark: SparkSession, tables_dir: str) -> Loaded:
    return parse_trips(read_table(spark, tables_dir, "trips"))


def _pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips(spark, tables_dir).rows


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_zones(read_table(spark, tables_dir, "zones")).rows


def load_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
               strict: bool = False) -> DataFrame:
    """Typed pickups and the quarantine (trip_id, reason), written in one pass
    under ``output_dir`` partitioned by outcome. Strict mode fails on any bad row."""
    loaded = stage_trips(read_table(spark, tables_dir, "trips"), output_folder(spark, output_dir, "pickups"))
    if strict:
        loaded.require_clean()
    return loaded.rows


def load_zones(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
               strict: bool = False) -> DataFrame:
    """Zone bounds written to ``<out>/rows``; unparseable lines to ``<out>/quarantine``."""
    out = output_folder(spark, output_dir, "load-zones")
    loaded = parse_zones(read_table(spark, tables_dir, "zones"))
    if strict:
        loaded.require_clean()
    loaded.rows.write.mode("overwrite").parquet(f"{out}/rows")
    loaded.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def hot_zone_counts(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone string from typed pickups and raw zone lines, sorted by the string."""
    counts = spatial.zone_counts(pickups, parse_zones(zones).rows)
    return counts.select("rectangle", "num_points").orderBy("rectangle")


def _set_aside(loaded: Loaded, out: str, table: str) -> None:
    """Write the rows that did not parse beside the output folder ``out``, replacing those of an earlier run."""
    loaded.quarantine.write.mode("overwrite").parquet(f"{out.rstrip('/')}-quarantine/{table}")


def hot_zone_analysis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Zone counts written as headerless CSV (overwriting) and returned in order.

    Trips and zone lines that do not parse are written to ``<output>-quarantine``.
    """
    return store_zone_counts(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "zones"),
                             output_folder(spark, output_dir, "hot-zone"))


def store_zone_counts(trips: DataFrame, zones: DataFrame, out: str) -> DataFrame:
    """Count raw trips in raw zone lines; write the counts to ``out`` and return them in order."""
    parsed = parse_trips(trips)
    _set_aside(parsed, out, "trips")
    _set_aside(parse_zones(zones), out, "zones")
    write_csv(hot_zone_counts(parsed.rows, zones), out)
    return read_csv(trips.sparkSession, out, "rectangle STRING, num_points BIGINT").orderBy("rectangle")


def zone_point_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (zone row, pickup row) pair with the pickup inside or on the zone's edge."""
    pairs = spatial.points_in_zones(_pickups(spark, tables_dir).select("trip_id", "lon", "lat"),
                                    _zones(spark, tables_dir))
    return pairs.select("rectangle", "trip_id", "lon", "lat")


def zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone string and pickup date."""
    points = _pickups(spark, tables_dir).withColumn("pickup_date", F.to_date("pickup_ts"))
    counts = spatial.zone_counts(points, _zones(spark, tables_dir), extra_keys=("pickup_date",))
    return counts.select("rectangle", "pickup_date", "num_points")


def zone_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone string and hour of day (0-23), all dates together."""
    points = _pickups(spark, tables_dir).withColumn("hour", F.hour("pickup_ts").cast("int"))
    counts = spatial.zone_counts(points, _zones(spark, tables_dir), extra_keys=("hour",))
    return counts.select("rectangle", "hour", "num_points")


def zone_fare_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile of the pickups inside each zone.

    Over (zone row, valid pickup row) pairs with a positive fare and distance:
    trips is the number of pairs and fare_per_mile is total fare over total
    miles; resent records count again, as in the zone counts.
    """
    fares = parse_trips(read_table(spark, tables_dir, "trips"), extra=("fare_amount", "trip_distance")).rows
    paid = fares.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0))
    sums = spatial.zone_sums(paid.withColumn("trips", F.lit(1).cast("long")), _zones(spark, tables_dir),
                             ("trips", "fare_amount", "trip_distance"))
    return sums.select("rectangle", "trips", rounded(F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"))


def duplicate_zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lines listed more than once, compared exactly as written."""
    zones = read_table(spark, tables_dir, "zones")
    return (zones.where(F.col("rectangle").isNotNull()).groupBy("rectangle")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def sampled_zone_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                        seed: int = 17) -> DataFrame:
    """Quick-look zone counts from a Bernoulli sample of the trips.

    ``estimated_points`` scales the sampled pairs by 1 / fraction; the sample is
    drawn per row where the data is read, so the cost falls with the fraction.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    sample = read_table(spark, tables_dir, "trips").sample(fraction=fraction, seed=seed)
    counts = spatial.zone_counts(parse_trips(sample).rows, _zones(spark, tables_dir))
    return counts.select("rectangle", F.col("num_points").alias("sampled_points"),
                         F.round(F.col("num_points") / F.lit(fraction)).cast("long")
                         .alias("estimated_points"))


def trip_cells(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every valid pickup with its cell indices and calendar day fields, unclipped."""
    cells = hotspots.assign_cells(_pickups(spark, tables_dir), grid)
    return cells.select("trip_id", "pickup_ts", "x", "y", "z", "day_of_year")


def cell_counts_of(pickups: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per-cell pickup counts written once to the shared work folder (at most one row per grid cell)."""
    return materialize(hotspots.cell_counts(pickups, grid))


def cell_counts(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return hotspots.cell_counts(_pickups(spark, tables_dir), grid)


def grid_moments(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    moments = hotspots.grid_moments(hotspots.cell_counts(_pickups(spark, tables_dir), grid), grid)
    return moments.select("cell_total", "occupied_cells", "point_total", "square_total",
                          rounded("mean").alias("mean"), rounded("sd").alias("sd"))


def neighbour_sums(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return hotspots.neighbour_sums(hotspots.cell_counts(_pickups(spark, tables_dir), grid), grid)


def cell_scores(pickups: DataFrame, count_self: bool = True, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Gi* scores of every occupied cell from typed pickups (full precision)."""
    return hotspots.getis_ord_scores(cell_counts_of(pickups, grid), grid, count_self=count_self)


def hot_cell_scores(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Gi* score per occupied cell, the cell counted in its own neighbourhood."""
    scores = cell_scores(_pickups(spark, tables_dir), True, grid)
    return scores.select("x", "y", "z", "point_count", rounded("score").alias("score"))


def hot_cell_scores_w26(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Gi* scores with a weight that leaves the cell itself out (26 inside the grid)."""
    scores = cell_scores(_pickups(spark, tables_dir), False, grid)
    return scores.select("x", "y", "z", "point_count", rounded("score").alias("score"))


def dropoff_hot_cell_scores(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Gi* score per occupied cell of drop-offs (cell itself in its neighbourhood)."""
    dropoffs = parse_trips(read_table(spark, tables_dir, "trips"), "dropoff_time", "dropoff_point").rows
    scores = cell_scores(dropoffs, True, grid)
    return scores.select("x", "y", "z", "point_count", rounded("score").alias("score"))


def hot_cells(pickups: DataFrame, k: int = 50, count_self: bool = True,
              grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The k best cells (x, y, z) in rank order."""
    return hotspots.top_cells(cell_scores(pickups, count_self, grid), k).select("x", "y", "z")


def _hot_cell_job(spark: SparkSession, tables_dir: str, output_dir: str | None, k: int,
                  count_self: bool, label: str) -> DataFrame:
    return store_hot_cells(read_table(spark, tables_dir, "trips"), output_folder(spark, output_dir, label), k, count_self)


def store_hot_cells(trips: DataFrame, out: str, k: int = 50, count_self: bool = True) -> DataFrame:
    """Rank the cells of raw trips; write the k hottest to ``out`` and return them in order."""
    parsed = parse_trips(trips)
    _set_aside(parsed, out, "trips")
    ranked = hotspots.top_cells(hotspots.getis_ord_scores(cell_counts_of(parsed.rows), count_self=count_self), k)
    write_csv(ranked.select("x", "y", "z"), out)
    # The ranking is recomputed from the stored cell counts (at most one row per grid cell).
    return ranked.select("x", "y", "z")


def hot_cell_analysis(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      k: int = 50) -> DataFrame:
    """The k hottest cells, written as headerless CSV (overwriting) and returned in rank order.

    Trips that do not parse are written to ``<output>-quarantine``.
    """
    return _hot_cell_job(spark, tables_dir, output_dir, k, True, "hot-cell")


def hot_cell_analysis_w26(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          k: int = 50) -> DataFrame:
    """As :func:`hot_cell_analysis`, ranked by the scores that leave the cell out of W."""
    return _hot_cell_job(spark, tables_dir, output_dir, k, False, "hot-cell-w26")


def hot_cell_clusters(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Hot cells grouped into 26-connected space-time clusters."""
    scores = cell_scores(_pickups(spark, tables_dir), True)
    clusters = hotspots.hot_cell_clusters(scores, threshold)
    return clusters.select("x", "y", "z", rounded("score").alias("score"), "cluster_x", "cluster_y",
                           "cluster_z", "cluster_size")


def approx_heavy_pickup_cells(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                              eps: float = 0.0001, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cells holding at least ``phi`` of all in-grid pickups.

    The grid bounds the number of cells, so exact per-cell counts come from one
    partially aggregated shuffle; the reported estimate is the exact count,
    which is within any ``eps`` of the truth.
    """
    counts = cell_counts_of(_pickups(spark, tables_dir), grid)
    total = counts.agg(F.coalesce(F.sum("point_count"), F.lit(0))).first()[0]
    return (counts.where(F.col("point_count") >= F.lit(phi * float(total)))
            .select("x", "y", "z", F.col("point_count").alias("estimate")))


def trips_per_hour(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Valid pickups per clock hour, and how many of them fall in the study grid."""
    cells = hotspots.assign_cells(_pickups(spark, tables_dir), grid)
    return hourly_counts(cells, grid)


def hourly_counts(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    # Built from date and hour: date_trunc would pass through the session's time zone.
    pickup = F.col("pickup_ts")
    hour = pickup.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(pickup))
    return (cells.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("pickups"),
                 F.count_if(grid.contains(F.col("x"), F.col("y"), F.col("z"))).alias("in_grid")))


def trip_quality_report(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID,
                        year: int = 2021, month: int = 3) -> DataFrame:
    """Trip rows counted by the first reason they cannot feed the hot-spot jobs."""
    cells = hotspots.assign_cells(parse_pickups(read_table(spark, tables_dir, "trips")), grid)
    in_month = (F.year("pickup_ts") == year) & (F.month("pickup_ts") == month)
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(~grid.contains(F.col("x"), F.col("y"), F.col("z")), F.lit("outside_grid"))
              .when(~in_month, F.lit("other_month")).otherwise(F.lit("ok")))
    return cells.select(reason.alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


def dedupe_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per trip_id (resent copies are identical), written as parquet."""
    out = output_folder(spark, output_dir, "dedupe-trips")
    trips = read_table(spark, tables_dir, "trips")
    trips.dropDuplicates(["trip_id"]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def taxis_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest and average number of trips under way at once, per hour."""
    return trips_under_way(read_table(spark, tables_dir, "trips"))


def trip_zones(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The smallest zone at each end of every trip. The whole trips with both zones are written as Parquet."""
    out = output_folder(spark, output_dir, "trip-zones")
    trips = read_table(spark, tables_dir, "trips").dropDuplicates(["trip_id"])
    ends = trips
    for end in ("pickup", "dropoff"):
        lon, lat = parse_number_list(strip_parentheses(F.col(f"{end}_point")), 2)
        ends = ends.withColumns({f"{end}_lon": lon, f"{end}_lat": lat})
    ends = materialize(ends, "trip-ends")
    points = ends.select(F.inline(F.array(*[F.struct(F.col(f"{end}_lon").alias("lon"), F.col(f"{end}_lat").alias("lat"))
                                            for end in ("pickup", "dropoff")])))
    found = materialize(spatial.smallest_zones(points, _zones(spark, tables_dir)), "point-zones")
    for end in ("pickup", "dropoff"):
        ends = ends.join(found.toDF(f"{end}_lon", f"{end}_lat", f"{end}_zone"), [f"{end}_lon", f"{end}_lat"], "left")
    ends.select(*trips.columns, "pickup_zone", "dropoff_zone").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("trip_id", "pickup_zone", "dropoff_zone")


def service_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k zones in which a fleet should wait: each adds the most pickups to those of the zones before it."""
    chosen = spatial.best_zones(_pickups(spark, tables_dir).dropDuplicates(["trip_id"]), _zones(spark, tables_dir), k)
    covered = accumulate(gain for _, gain in chosen)
    return spark.createDataFrame([(step, zone, gain, total) for step, ((zone, gain), total) in enumerate(zip(chosen, covered), 1)],
                                 "step INT, rectangle STRING, new_pickups BIGINT, covered_pickups BIGINT")


def trip_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and median travel time in minutes from each grid square to each other."""
    flows = flow_matrix(read_table(spark, tables_dir, "trips"))
    return flows.withColumn("median_minutes", rounded("median_minutes"))


def hot_spot_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places by the number of days on which they are hot, and whether they grow hotter or cooler."""
    trends = hotspots.hot_spot_trends(cell_counts_of(_pickups(spark, tables_dir)))
    return trends.withColumn("trend", rounded("trend"))


def zone_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zones that share points, whose pickups count in both."""
    return spatial.overlapping_zones(_zones(spark, tables_dir))


def late_pickup_report(spark: SparkSession, tables_dir: str, month_start: str = "2021-03-01") -> DataFrame:
    """Pickups recorded before the study month, per zone and day."""
    return spatial.late_pickups(_pickups(spark, tables_dir), _zones(spark, tables_dir), month_start)


TASKS = {"hotzoneanalysis": ("trips", "zones"), "hotcellanalysis": ("trips",)}


def _input_digest(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> str:
    """Tells whether a task's input files are still the ones that an unfinished batch started with."""
    files = sorted(f for table in tables for f in read_table(spark, tables_dir, table).inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def spatial_task_batch(spark: SparkSession, tables_dir: str, output_prefix: str | None = None,
                       tasks: list[str | tuple[str, str]] | None = None) -> DataFrame:
    """Run hot-zone / hot-cell tasks in order, task i writing to ``prefix + i``.

    A task is a name, or a name and the data folder that it reads instead of ``tables_dir``.
    Every batch overwrites the outputs, but a batch that stopped halfway is taken up where it
    stopped if it is run again with the same tasks over the same files. Unknown task
    names fail the batch before anything is written.
    """
    tasks = list(tasks) if tasks is not None else ["hotzoneanalysis", "hotcellanalysis"]
    named = [(t, tables_dir) if isinstance(t, str) else tuple(t) for t in tasks]
    unknown = [t for t, _ in named if t not in TASKS]
    if unknown:
        raise ValueError(f"unknown task(s): {unknown}")
    prefix = output_prefix if output_prefix else output_folder(spark, None, "spatial-batch") + "/out"
    plan = [[task, folder, _input_digest(spark, folder, TASKS[task])] for task, folder in named]
    runs = list_children(spark, f"{prefix}_runs")
    run = f"{prefix}_runs/{max(runs)}" if runs else None
    if run is None or path_exists(spark, f"{run}/done.json") or read_json_marker(spark, f"{run}/plan.json") != {"tasks": plan}:
        run = f"{prefix}_runs/{len(runs):08d}"
        write_json_marker(spark, f"{run}/plan.json", {"tasks": plan})
    rows = []
    for i, (task, folder) in enumerate(named):
        marker = f"{run}/task-{i}.json"
        record = read_json_marker(spark, marker)
        if record is None:
            job = hot_zone_analysis if task == "hotzoneanalysis" else hot_cell_analysis
            record = {"row_count": job(spark, folder, output_dir=f"{prefix}{i}").count()}
            write_json_marker(spark, marker, record)
        rows.append((i, task, int(record["row_count"])))
    write_json_marker(spark, f"{run}/done.json", {"tasks": len(rows)})
    return spark.createDataFrame(rows, "task_index INT, task STRING, row_count BIGINT")


# Tasks over raw files: how many files each takes.
FILE_TASKS = {"hotzoneanalysis": 2, "hotcellanalysis": 1}
RESULT_SCHEMA = "task_index INT, position BIGINT, result STRING, num_points BIGINT"


def raw_file_task_batch(spark: SparkSession, tasks: list[tuple[str, ...]], output_prefix: str, sep: str = ";",
                        time_field: int = 1, point_field: int = 5) -> DataFrame:
    """Run tasks over the raw text files that each names, task i writing headerless CSV to ``prefix + i``.

    A task is ``("hotzoneanalysis", trips, zones)`` or ``("hotcellanalysis", trips)``. Trip files hold the pickup time and
    point in the given fields, counted from 0; zone files one rectangle per record. Each file is the whole
    input of its task. Outputs are overwritten, and records that do not parse are written to ``prefix + i + "-quarantine"``.
    An unknown task or a wrong number of files fails the batch before anything is written.

    Returns every result row in its task's order, from 1: the zone and its pickups, or a cell as ``x,y,z``.
    """
    for name, *files in tasks:
        if FILE_TASKS.get(name) != len(files):
            raise ValueError(f"unknown task or wrong number of files: {(name, *files)}")
    results = [spark.createDataFrame([], RESULT_SCHEMA)]
    for i, (name, trip_file, *zone_files) in enumerate(tasks):
        fields = read_records(spark, trip_file, sep)
        trips = fields.select(F.monotonically_increasing_id().alias("trip_id"), F.get("fields", F.lit(time_field)).alias("pickup_time"),
                              F.get("fields", F.lit(point_field)).alias("pickup_point"))
        if zone_files:
            zones = read_records(spark, zone_files[0], sep).select(F.get("fields", F.lit(0)).alias("rectangle"))
            counts = store_zone_counts(trips, zones, f"{output_prefix}{i}")
            rows = number_rows(counts, "rectangle", "position").select("position", F.col("rectangle").alias("result"), "num_points")
        else:
            store_hot_cells(trips, f"{output_prefix}{i}")
            # The stored file holds the ranking in order; it has at most k rows.
            ranked = [",".join(map(str, row)) for row in read_csv(spark, f"{output_prefix}{i}", "x INT, y INT, z INT").collect()]
            rows = spark.createDataFrame([(k + 1, cell, None) for k, cell in enumerate(ranked)], "position BIGINT, result STRING, num_points BIGINT")
        results.append(rows.select(F.lit(i).alias("task_index"), "position", "result", "num_points"))
    return reduce(DataFrame.union, results)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# The joins are written in their plain all-pairs form, so they check the tiled
# zone join and the 27-offset neighbour rewrite above.

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POINT_PATTERN = r"^\s*(" + _NUMBER + r")\s*,\s*(" + _NUMBER + r")\s*$"
_ZONE_PATTERN = r"^" + r",".join([r"\s*(" + _NUMBER + r")\s*"] * 4) + r"$"
_TIME_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\s*$"

def _parsed_trips_sql(time_col: str = "pickup_time", point_col: str = "pickup_point",
                      extra: tuple[str, ...] = ()) -> str:
    carried = "".join(f", {c}" for c in extra)
    return f"""
raw AS (
  SELECT trip_id, {time_col} AS pickup_time, {point_col} AS pickup_point{carried},
         try_strptime(NULLIF(regexp_extract({time_col}, '{_TIME_PATTERN}', 1), ''), '%Y-%m-%d %H:%M:%S') AS ts,
         replace(replace({point_col}, '(', ''), ')', '') AS p
  FROM trips),
parsed AS (
  SELECT trip_id, pickup_time, pickup_point{carried}, ts AS pickup_ts,
         CASE WHEN regexp_full_match(p, '{_POINT_PATTERN}') THEN CAST(regexp_extract(p, '{_POINT_PATTERN}', 1) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(p, '{_POINT_PATTERN}') THEN CAST(regexp_extract(p, '{_POINT_PATTERN}', 2) AS DOUBLE) END AS lat
  FROM raw),
pickups AS (SELECT trip_id, pickup_ts, lon, lat{carried} FROM parsed
            WHERE pickup_ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)"""


_PARSED_TRIPS = _parsed_trips_sql()

_ZONE_BOUNDS = f"""
zparsed AS (
  SELECT rectangle,
         CAST(regexp_extract(rectangle, '{_ZONE_PATTERN}', 1) AS DOUBLE) AS x1,
         CAST(regexp_extract(rectangle, '{_ZONE_PATTERN}', 2) AS DOUBLE) AS y1,
         CAST(regexp_extract(rectangle, '{_ZONE_PATTERN}', 3) AS DOUBLE) AS x2,
         CAST(regexp_extract(rectangle, '{_ZONE_PATTERN}', 4) AS DOUBLE) AS y2
  FROM zones WHERE regexp_full_match(rectangle, '{_ZONE_PATTERN}')),
zb AS (SELECT rectangle, least(x1, x2) AS min_lon, least(y1, y2) AS min_lat,
              greatest(x1, x2) AS max_lon, greatest(y1, y2) AS max_lat FROM zparsed)"""

_PAIRS = """
pairs AS (SELECT z.rectangle, p.trip_id, p.lon, p.lat, p.pickup_ts FROM zb z JOIN pickups p
          ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat)"""

_IN_GRID = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31"

_CELLS = f"""
cells AS (SELECT trip_id, pickup_ts, CAST(floor(lon / CAST(0.01 AS DOUBLE)) AS INTEGER) AS x,
                 CAST(floor(lat / CAST(0.01 AS DOUBLE)) AS INTEGER) AS y,
                 CAST(day(pickup_ts) AS INTEGER) AS z, CAST(dayofyear(pickup_ts) AS INTEGER) AS day_of_year
          FROM pickups),
cc AS (SELECT x, y, z, COUNT(*) AS point_count FROM cells WHERE {_IN_GRID} GROUP BY x, y, z),
ns AS (SELECT a.x, a.y, a.z, a.point_count, SUM(b.point_count) AS block_points, COUNT(*) AS block_occupied,
              CAST((least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1)
                 * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
                 * (least(a.z + 1, 31) - greatest(a.z - 1, 1) + 1) - 1 AS INTEGER) AS grid_neighbours
       FROM cc a JOIN cc b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
                          AND b.z BETWEEN a.z - 1 AND a.z + 1
       GROUP BY a.x, a.y, a.z, a.point_count),
mom AS (SELECT COUNT(*) AS occupied_cells, COALESCE(SUM(point_count), 0) AS point_total,
               COALESCE(SUM(CAST(point_count AS DOUBLE) * point_count), 0) AS square_total FROM cc),
stats AS (SELECT *, point_total / 102951.0 AS mean,
                 sqrt(greatest(0.0, square_total / 102951.0 - (point_total / 102951.0) ^ 2)) AS sd FROM mom)"""


def _scores_sql(self_weight: int) -> str:
    return f"""
scores AS (SELECT ns.x, ns.y, ns.z, ns.point_count,
                  CASE WHEN s.sd = 0 THEN NULL ELSE
                  (ns.block_points - s.mean * (ns.grid_neighbours + {self_weight}))
                  / (s.sd * sqrt((102951.0 * (ns.grid_neighbours + {self_weight})
                                  - (ns.grid_neighbours + {self_weight}) ^ 2) / 102950.0)) END AS score
           FROM ns, stats s)"""


LOAD_TRIPS_SQL = f"WITH {_PARSED_TRIPS}\nSELECT trip_id, pickup_ts, lon, lat FROM pickups"

LOAD_ZONES_SQL = f"WITH {_ZONE_BOUNDS}\nSELECT rectangle, min_lon, min_lat, max_lon, max_lat FROM zb"

HOT_ZONE_ANALYSIS_SQL = f"""WITH {_PARSED_TRIPS}, {_ZONE_BOUNDS}, {_PAIRS}
SELECT rectangle, COUNT(*) AS num_points FROM pairs GROUP BY rectangle ORDER BY rectangle"""

ZONE_POINT_PAIRS_SQL = f"""WITH {_PARSED_TRIPS}, {_ZONE_BOUNDS}, {_PAIRS}
SELECT rectangle, trip_id, lon, lat FROM pairs"""

ZONE_DAILY_COUNTS_SQL = f"""WITH {_PARSED_TRIPS}, {_ZONE_BOUNDS}, {_PAIRS}
SELECT rectangle, CAST(pickup_ts AS DATE) AS pickup_date, COUNT(*) AS num_points FROM pairs GROUP BY 1, 2"""

ZONE_HOURLY_PROFILE_SQL = f"""WITH {_PARSED_TRIPS}, {_ZONE_BOUNDS}, {_PAIRS}
SELECT rectangle, CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS num_points FROM pairs GROUP BY 1, 2"""

ZONE_FARE_PER_MILE_SQL = f"""WITH {_parsed_trips_sql(extra=("fare_amount", "trip_distance"))}, {_ZONE_BOUNDS}
SELECT z.rectangle, COUNT(*) AS trips, ROUND(SUM(p.fare_amount) / SUM(p.trip_distance), 6) AS fare_per_mile
FROM zb z JOIN pickups p ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
WHERE p.fare_amount > 0 AND p.trip_distance > 0
GROUP BY z.rectangle"""

DUPLICATE_ZONE_REPORT_SQL = """
SELECT rectangle, COUNT(*) AS copies FROM zones WHERE rectangle IS NOT NULL
GROUP BY rectangle HAVING COUNT(*) > 1"""

TRIP_CELLS_SQL = f"WITH {_PARSED_TRIPS}, {_CELLS}\nSELECT trip_id, pickup_ts, x, y, z, day_of_year FROM cells"

CELL_COUNTS_SQL = f"WITH {_PARSED_TRIPS}, {_CELLS}\nSELECT x, y, z, point_count FROM cc"

GRID_MOMENTS_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}
SELECT CAST(102951 AS BIGINT) AS cell_total, occupied_cells, CAST(point_total AS BIGINT) AS point_total,
       square_total, ROUND(mean, 6) AS mean, ROUND(sd, 6) AS sd FROM stats"""

NEIGHBOUR_SUMS_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}
SELECT x, y, z, point_count, CAST(block_points AS BIGINT) AS block_points, block_occupied, grid_neighbours
FROM ns"""

HOT_CELL_SCORES_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}, {_scores_sql(1)}
SELECT x, y, z, point_count, ROUND(score, 6) AS score FROM scores"""

HOT_CELL_SCORES_W26_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}, {_scores_sql(0)}
SELECT x, y, z, point_count, ROUND(score, 6) AS score FROM scores"""

DROPOFF_HOT_CELL_SCORES_SQL = f"""WITH {_parsed_trips_sql("dropoff_time", "dropoff_point")}, {_CELLS},
{_scores_sql(1)}
SELECT x, y, z, point_count, ROUND(score, 6) AS score FROM scores"""

HOT_CELL_ANALYSIS_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}, {_scores_sql(1)}
SELECT x, y, z FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""

HOT_CELL_ANALYSIS_W26_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}, {_scores_sql(0)}
SELECT x, y, z FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""

APPROX_HEAVY_PICKUP_CELLS_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}
SELECT x, y, z, point_count AS estimate FROM cc
WHERE point_count >= 0.001 * (SELECT SUM(point_count) FROM cc)"""

TRIPS_PER_HOUR_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS}
SELECT date_trunc('hour', pickup_ts) AS hour_start, COUNT(*) AS pickups,
       COUNT(*) FILTER (WHERE {_IN_GRID}) AS in_grid
FROM cells GROUP BY 1"""

TRIP_QUALITY_REPORT_SQL = f"""WITH {_PARSED_TRIPS}
SELECT reason, COUNT(*) AS row_count FROM (
  SELECT CASE WHEN pickup_time IS NULL THEN 'null_time'
              WHEN pickup_ts IS NULL THEN 'bad_time'
              WHEN pickup_point IS NULL THEN 'null_point'
              WHEN lon IS NULL OR lat IS NULL THEN 'bad_point'
              WHEN NOT (floor(lon / CAST(0.01 AS DOUBLE)) BETWEEN -7450 AND -7370
                        AND floor(lat / CAST(0.01 AS DOUBLE)) BETWEEN 4050 AND 4090) THEN 'outside_grid'
              WHEN year(pickup_ts) <> 2021 OR month(pickup_ts) <> 3 THEN 'other_month'
              ELSE 'ok' END AS reason
  FROM parsed) GROUP BY reason"""

DEDUPE_TRIPS_SQL = "SELECT DISTINCT ON (trip_id) * FROM trips"

SPATIAL_TASK_BATCH_SQL = f"""WITH {_PARSED_TRIPS}, {_ZONE_BOUNDS}, {_PAIRS}, {_CELLS}
SELECT 0 AS task_index, 'hotzoneanalysis' AS task, (SELECT COUNT(DISTINCT rectangle) FROM pairs) AS row_count
UNION ALL
SELECT 1, 'hotcellanalysis', least(50, (SELECT COUNT(*) FROM cc))"""

_BOTH_ENDS = _parsed_trips_sql(extra=("dropoff_time", "dropoff_point"))

TRIP_FLOW_MATRIX_SQL = f"""WITH {_BOTH_ENDS},
once AS (SELECT DISTINCT ON (trip_id) * FROM pickups),
ends AS (
  SELECT *, try_strptime(NULLIF(regexp_extract(dropoff_time, '{_TIME_PATTERN}', 1), ''), '%Y-%m-%d %H:%M:%S') AS dropoff_ts,
         replace(replace(dropoff_point, '(', ''), ')', '') AS p FROM once),
squares AS (
  SELECT CAST(floor(lon / CAST(0.01 AS DOUBLE)) AS INTEGER) AS from_x, CAST(floor(lat / CAST(0.01 AS DOUBLE)) AS INTEGER) AS from_y,
         CAST(floor(CAST(regexp_extract(p, '{_POINT_PATTERN}', 1) AS DOUBLE) / CAST(0.01 AS DOUBLE)) AS INTEGER) AS to_x,
         CAST(floor(CAST(regexp_extract(p, '{_POINT_PATTERN}', 2) AS DOUBLE) / CAST(0.01 AS DOUBLE)) AS INTEGER) AS to_y,
         date_diff('second', pickup_ts, dropoff_ts) / 60.0 AS minutes
  FROM ends WHERE dropoff_ts IS NOT NULL AND regexp_full_match(p, '{_POINT_PATTERN}'))
SELECT from_x, from_y, to_x, to_y, COUNT(*) AS trips, ROUND(CAST(median(minutes) AS DOUBLE), 6) AS median_minutes FROM squares
WHERE from_x BETWEEN -7450 AND -7370 AND from_y BETWEEN 4050 AND 4090
  AND to_x BETWEEN -7450 AND -7370 AND to_y BETWEEN 4050 AND 4090
GROUP BY from_x, from_y, to_x, to_y"""

HOT_SPOT_TRENDS_SQL = f"""WITH {_PARSED_TRIPS}, {_CELLS},
places AS (SELECT x, y, SUM(point_count) AS pickups FROM cc GROUP BY x, y),
days AS (SELECT x, y, pickups, CAST(range AS INTEGER) AS z FROM places, range(1, 32)),
near AS (SELECT d.x, d.y, d.z, d.pickups, COALESCE(SUM(c.point_count), 0) AS s,
                (least(d.x + 1, -7370) - greatest(d.x - 1, -7450) + 1) * (least(d.y + 1, 4090) - greatest(d.y - 1, 4050) + 1)
                * (least(d.z + 1, 31) - greatest(d.z - 1, 1) + 1) AS w
         FROM days d LEFT JOIN cc c ON c.x BETWEEN d.x - 1 AND d.x + 1 AND c.y BETWEEN d.y - 1 AND d.y + 1
                                   AND c.z BETWEEN d.z - 1 AND d.z + 1
         GROUP BY d.x, d.y, d.z, d.pickups),
scored AS (SELECT x, y, z, pickups, CASE WHEN sd > 0 THEN
                  (s - mean * w) / (sd * sqrt((102951.0 * w - w * w) / 102950.0)) END AS score FROM near, stats),
hot AS (SELECT x, y, pickups, COUNT(*) FILTER (WHERE score >= 3.0) AS hot_days FROM scored GROUP BY x, y, pickups),
tau AS (SELECT a.x, a.y, SUM(CASE WHEN b.score - a.score >= 1e-9 THEN 1 WHEN a.score - b.score >= 1e-9 THEN -1
                                  WHEN a.score IS NOT NULL THEN 0 END) / 465.0 AS trend
        FROM scored a JOIN scored b ON a.x = b.x AND a.y = b.y AND a.z < b.z GROUP BY a.x, a.y)
SELECT x, y, CAST(pickups AS BIGINT) AS pickups, CAST(hot_days AS INTEGER) AS hot_days, ROUND(CAST(trend AS DOUBLE), 6) AS trend
FROM hot JOIN tau USING (x, y)"""

ZONE_OVERLAP_REPORT_SQL = f"""WITH {_ZONE_BOUNDS},
z AS (SELECT DISTINCT * FROM zb)
SELECT a.rectangle AS rectangle_a, b.rectangle AS rectangle_b, greatest(a.min_lon, b.min_lon) AS min_lon,
       greatest(a.min_lat, b.min_lat) AS min_lat, least(a.max_lon, b.max_lon) AS max_lon, least(a.max_lat, b.max_lat) AS max_lat
FROM z a JOIN z b ON a.rectangle < b.rectangle AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
                 AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat"""

LATE_PICKUP_REPORT_SQL = f"""WITH {_PARSED_TRIPS}, {_ZONE_BOUNDS},
late AS (SELECT * FROM pickups WHERE pickup_ts < '2021-03-01')
SELECT z.rectangle, CAST(pickup_ts AS DATE) AS pickup_date, COUNT(*) AS num_points, COUNT(DISTINCT trip_id) AS late_trips
FROM late p LEFT JOIN zb z ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
GROUP BY 1, 2"""

TAXIS_IN_USE_SQL = f"""WITH times AS (
  SELECT DISTINCT ON (trip_id) trip_id,
         try_strptime(NULLIF(regexp_extract(pickup_time, '{_TIME_PATTERN}', 1), ''), '%Y-%m-%d %H:%M:%S') AS a,
         try_strptime(NULLIF(regexp_extract(dropoff_time, '{_TIME_PATTERN}', 1), ''), '%Y-%m-%d %H:%M:%S') AS b
  FROM trips),
hours AS (SELECT trip_id, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h
          FROM times WHERE b > a),
parts AS (SELECT h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b FROM hours),
changes AS (SELECT h, t, SUM(d) AS d FROM (SELECT h, a AS t, 1 AS d FROM parts UNION ALL SELECT h, b, -1 FROM parts) GROUP BY h, t),
levels AS (SELECT h, t, SUM(d) OVER (PARTITION BY h ORDER BY t) AS n FROM changes),
best AS (SELECT DISTINCT ON (h) h, n, t FROM levels ORDER BY h, n DESC, t),
used AS (SELECT h, SUM(date_diff('second', a, b)) / 3600.0 AS average FROM parts GROUP BY h)
SELECT h AS hour_start, CAST(n AS BIGINT) AS peak, t AS peak_at, CAST(average AS DOUBLE) AS average FROM best JOIN used USING (h)"""

TRIP_ZONES_SQL = f"""WITH {_ZONE_BOUNDS},
z AS (SELECT DISTINCT *, (max_lon - min_lon) * (max_lat - min_lat) AS zone_size FROM zb),
raw AS (SELECT DISTINCT ON (trip_id) trip_id, replace(replace(pickup_point, '(', ''), ')', '') AS p,
               replace(replace(dropoff_point, '(', ''), ')', '') AS d FROM trips),
ends AS (SELECT trip_id, unnest([1, 2]) AS side, unnest([p, d]) AS p FROM raw),
points AS (SELECT trip_id, side, CAST(regexp_extract(p, '{_POINT_PATTERN}', 1) AS DOUBLE) AS lon,
                  CAST(regexp_extract(p, '{_POINT_PATTERN}', 2) AS DOUBLE) AS lat FROM ends WHERE regexp_full_match(p, '{_POINT_PATTERN}')),
places AS (SELECT DISTINCT lon, lat FROM points),
held AS (SELECT lon, lat, rectangle, zone_size - MIN(zone_size) OVER (PARTITION BY lon, lat) AS above FROM places JOIN z
         ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat),
best AS (SELECT lon, lat, MIN(rectangle) AS zone FROM held WHERE above < 1e-13 GROUP BY lon, lat),
found AS (SELECT trip_id, side, zone FROM points JOIN best USING (lon, lat))
SELECT trip_id, a.zone AS pickup_zone, b.zone AS dropoff_zone FROM raw
LEFT JOIN (SELECT trip_id, zone FROM found WHERE side = 1) a USING (trip_id)
LEFT JOIN (SELECT trip_id, zone FROM found WHERE side = 2) b USING (trip_id)"""
