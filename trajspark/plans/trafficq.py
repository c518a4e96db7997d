"""Traffic jobs: where taxis stand and how they move between stops, and how busy and fast each cell is by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.operators.areas import dense_areas
from trajspark.operators.locate import locate_cells
from trajspark.operators.ordinal import add_ordinal
from trajspark.operators.segments import with_neighbour
from trajspark.plans import ingest
from trajspark.plans.blockq import block_store
from trajspark.plans.sql_common import GPS_CTES
from trajspark.sources.tables import read_table

STOP_SECONDS = 300


def taxi_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive samples of a taxi with speed 0 that last longer than STOP_SECONDS, with the position of
    the first.

    A standing sample's position among all samples of its taxi, less that among the standing ones, is the number of
    moving samples before it: the same throughout a run, and different between runs.
    """
    order = ["t", "line_id"]
    samples = ingest.clean(spark, base_dir).select("taxi_id", *order, "lon", "lat", "speed")
    standing = add_ordinal(samples, order, ["taxi_id"], name="at").where("speed = 0")
    runs = add_ordinal(standing, order, ["taxi_id"], name="nth").groupBy("taxi_id", F.col("at") - F.col("nth")).agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"),
        F.min_by("lon", "at").alias("lon"), F.min_by("lat", "at").alias("lat"))
    return runs.where(F.col("end_t") - F.col("start_t") > STOP_SECONDS).select(
        "taxi_id", "start_t", "end_t", "lon", "lat")


_STOP_CTES = GPS_CTES + f""",
runs AS (SELECT *, count(*) FILTER (WHERE speed <> 0) OVER (PARTITION BY taxi_id ORDER BY t, line_id) AS run FROM gl_clean),
stops AS (SELECT taxi_id, min(t) AS start_t, max(t) AS end_t, first(lon ORDER BY t, line_id) AS lon,
    first(lat ORDER BY t, line_id) AS lat
  FROM runs WHERE speed = 0 GROUP BY taxi_id, run HAVING max(t) - min(t) > {STOP_SECONDS}),
cell_stops AS (SELECT s.*, coalesce(c.cell_id, -1) AS cell_id FROM stops s LEFT JOIN space_cells c
  ON c.x1 <= s.lon AND s.lon < c.x2 AND c.y1 <= s.lat AND s.lat < c.y2)"""

TAXI_STOPS_SQL = f"WITH {_STOP_CTES} SELECT * FROM stops"

# Stops within 1000 millionths of a degree of each other are near; an area needs a stop with three near it.
AREA_RADIUS = 1_000
AREA_STOPS = 3


def micro(degrees: str) -> Column:
    """Degrees in whole millionths, the nearest."""
    return F.round(F.col(degrees) * 1_000_000).cast("bigint")


def stop_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi stands: areas of any shape where stops of taxis lie densely, with their stops, taxis, time and extent."""
    stops = locate_cells(taxi_stops(spark, base_dir), read_table(spark, base_dir, "space_cells")).where("cell_id <> -1")
    points = stops.select("*", F.struct("taxi_id", "start_t").alias("id"), micro("lon").alias("x"), micro("lat").alias("y"))
    return dense_areas(points, AREA_RADIUS, AREA_STOPS).groupBy("area").agg(
        F.count_if("core").alias("n_core"), F.count("*").alias("n_stops"), F.countDistinct("taxi_id").alias("n_taxis"),
        F.sum(F.col("end_t") - F.col("start_t")).alias("secs"), F.min("lon").alias("x1"), F.min("lat").alias("y1"),
        F.max("lon").alias("x2"), F.max("lat").alias("y2"),
    ).drop("area")


STOP_AREAS_SQL = f"""WITH RECURSIVE {_STOP_CTES},
p AS (SELECT *, row_number() OVER (ORDER BY taxi_id, start_t) AS id, CAST(round(lon * 1000000) AS BIGINT) AS x,
    CAST(round(lat * 1000000) AS BIGINT) AS y FROM cell_stops WHERE cell_id <> -1),
near AS (SELECT a.id AS a, b.id AS b FROM p a JOIN p b
  ON (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {AREA_RADIUS ** 2}),
core AS (SELECT a FROM near GROUP BY a HAVING count(*) >= {AREA_STOPS}),
chain(a, b) AS (SELECT a, a FROM core UNION
  SELECT c.a, n.b FROM chain c JOIN near n ON n.a = c.b WHERE n.b IN (FROM core)),
area AS (SELECT a, min(b) AS area FROM chain GROUP BY a),
member AS (SELECT DISTINCT area.area, near.b AS id FROM area JOIN near USING (a))
SELECT count(*) FILTER (WHERE id IN (FROM core)) AS n_core, count(*) AS n_stops, count(DISTINCT taxi_id) AS n_taxis,
  CAST(sum(end_t - start_t) AS BIGINT) AS secs, min(lon) AS x1, min(lat) AS y1, max(lon) AS x2, max(lat) AS y2
FROM member JOIN p USING (id) GROUP BY area"""


def trip_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips from cell to cell, a trip being the drive from one stop of a taxi to its next."""
    stops = locate_cells(taxi_stops(spark, base_dir), read_table(spark, base_dir, "space_cells"))
    linked = with_neighbour(stops, ["cell_id", "end_t"], "left", order=("start_t",)).where("left is not null")
    trips = linked.select("taxi_id", F.col("left.cell_id").alias("from_cell"), F.col("cell_id").alias("to_cell"), (F.col("start_t") - F.col("left.end_t")).alias("secs"))
    # one row per taxi first: a busy pair of cells then has at most one row for each taxi
    by_taxi = trips.groupBy("from_cell", "to_cell", "taxi_id").agg(F.count("*").alias("n"), F.sum("secs").alias("secs"))
    return by_taxi.groupBy("from_cell", "to_cell").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_taxis"), (F.sum("secs") / F.sum("n")).alias("mean_secs"))


TRIP_FLOWS_SQL = f"""WITH {_STOP_CTES},
trips AS (SELECT taxi_id, lag(cell_id) OVER w AS from_cell, cell_id AS to_cell, start_t - lag(end_t) OVER w AS secs
  FROM cell_stops WINDOW w AS (PARTITION BY taxi_id ORDER BY start_t))
SELECT from_cell, to_cell, count(*) AS n, count(DISTINCT taxi_id) AS n_taxis, avg(secs) AS mean_secs
FROM trips WHERE from_cell IS NOT NULL GROUP BY ALL"""


def cell_hour_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples and mean speed per cell and hour of the day, each cell's busiest hour first."""
    hour = F.floor(F.pmod("t", F.lit(86_400)) / 3600).cast("int")
    profile = block_store(spark, base_dir).samples(spark).groupBy("cell_id", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.avg("speed").alias("mean_speed"))
    ranked = add_ordinal(profile.withColumn("rest", -F.col("n")), ["cell_id", "rest", "hour"], name="pos")
    return ranked.select("cell_id", "hour", "n", "mean_speed", "pos")


CELL_HOUR_SPEEDS_SQL = f"""WITH {GPS_CTES},
profile AS (SELECT cell_id, CAST(((t % 86400) + 86400) % 86400 // 3600 AS INT) AS hour, count(*) AS n, avg(speed) AS mean_speed
            FROM gl_clean WHERE cell_id <> -1 GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY cell_id, n DESC, hour) - 1 AS pos FROM profile"""
