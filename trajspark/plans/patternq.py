"""Pattern jobs: where and when traffic is dense, tracks on one clock, driving times between cells, and expected traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.operators.chains import shortest_chains
from trajspark.operators.clock import on_clock
from trajspark.operators.forecast import forecast_hours
from trajspark.operators.hot_cubes import hot_cubes
from trajspark.operators.segments import DAY, consecutive_pairs
from trajspark.plans import ingest
from trajspark.plans.blockq import block_store
from trajspark.plans.sql_common import GPS_CTES
from trajspark.plans.trafficq import micro
from trajspark.sources.tables import read_table

# Cubes of a hundredth of a degree and a day over the root space and a month; z above this is significant at 1%.
CUBES = (145, 100, 30)
SIGNIFICANT = 2.576


def hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and days with significantly more samples in and around them than elsewhere."""
    place = lambda degrees, low: F.floor((micro(degrees) - low) / 10_000).cast("int")
    points = block_store(spark, base_dir).samples(spark).select(
        place("lon", 115_750_000).alias("i"), place("lat", 39_500_000).alias("j"), F.floor(F.col("t") / DAY).cast("int").alias("day"))
    return hot_cubes(points, ["i", "j", "day"], CUBES, SIGNIFICANT)


HOT_SPOTS_SQL = f"""WITH {GPS_CTES},
p AS (SELECT CAST(floor((round(lon * 1000000) - 115750000) / 10000) AS INT) AS i,
    CAST(floor((round(lat * 1000000) - 39500000) / 10000) AS INT) AS j, CAST(floor(t / 86400) AS INT) AS day
  FROM gl_clean WHERE cell_id <> -1),
c AS (SELECT i, j, day, count(*) AS n FROM p WHERE i BETWEEN 0 AND 144 AND j BETWEEN 0 AND 99 AND day BETWEEN 0 AND 29 GROUP BY ALL),
m AS (SELECT sum(n) / 435000 AS mean, sqrt(sum(n * n) / 435000 - (sum(n) / 435000) ** 2) AS s FROM c),
sums AS (SELECT c.i + a.d AS i, c.j + b.d AS j, c.day + e.d AS day,
    CAST(sum(n) FILTER (WHERE a.d = 0 AND b.d = 0 AND e.d = 0) AS BIGINT) AS n, CAST(sum(n) AS BIGINT) AS near
  FROM c, (VALUES (-1), (0), (1)) a(d), (VALUES (-1), (0), (1)) b(d), (VALUES (-1), (0), (1)) e(d) GROUP BY ALL)
SELECT CAST(i AS INT) AS i, CAST(j AS INT) AS j, CAST(day AS INT) AS day, coalesce(n, 0) AS n, near,
  (near - 27 * mean) / (s * sqrt((27 * 435000 - 729) / 434999)) AS z
FROM sums, m WHERE i BETWEEN 0 AND 144 AND j BETWEEN 0 AND 99 AND day BETWEEN 0 AND 29 AND s > 0
  AND (near - 27 * mean) / (s * sqrt((27 * 435000 - 729) / 434999)) > {SIGNIFICANT}"""

CLOCK_SECONDS = 300
# Two samples of a taxi further apart in time than this say nothing about what lies between them.
LONGEST_GAP = 1_800


def regular_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each taxi's position at every full five minutes."""
    return on_clock(block_store(spark, base_dir).samples(spark), CLOCK_SECONDS, LONGEST_GAP)


REGULAR_TRACKS_SQL = f"""WITH {GPS_CTES},
moments AS (SELECT taxi_id, unnest(range(CAST(ceil(min(t) / {CLOCK_SECONDS}) AS BIGINT), CAST(floor(max(t) / {CLOCK_SECONDS}) AS BIGINT) + 1)) * {CLOCK_SECONDS} AS m
  FROM gl_clean WHERE cell_id <> -1 GROUP BY taxi_id),
s AS (SELECT taxi_id, t, lon, lat, lead(t) OVER w AS t2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2
  FROM gl_clean WHERE cell_id <> -1 WINDOW w AS (PARTITION BY taxi_id ORDER BY t, line_id))
SELECT taxi_id, m AS t, CASE WHEN m = t THEN lon ELSE lon + (lon2 - lon) * ((m - t) / (t2 - t)) END AS lon,
  CASE WHEN m = t THEN lat ELSE lat + (lat2 - lat) * ((m - t) / (t2 - t)) END AS lat
FROM moments JOIN s USING (taxi_id) WHERE t <= m AND (t2 IS NULL OR m < t2) AND (m = t OR t2 - t <= {LONGEST_GAP})"""


def travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shortest known driving time between each two cells, over chains of observed moves from cell to cell."""
    samples = ingest.clean(spark, base_dir).select("taxi_id", "t", "line_id", "cell_id")
    moves = consecutive_pairs(samples, ["t", "cell_id"]).withColumn("dt", F.col("t") - F.col("prev_t")).where(
        f"dt <= {LONGEST_GAP} and cell_id <> prev_cell_id and cell_id <> -1 and prev_cell_id <> -1")
    links = moves.groupBy(F.col("prev_cell_id").alias("from_cell"), F.col("cell_id").alias("to_cell")).agg(F.avg("dt").alias("secs"))
    return shortest_chains(links, "from_cell", "to_cell", "secs")


TRAVEL_TIMES_SQL = f"""WITH RECURSIVE {GPS_CTES},
moves AS (SELECT lag(cell_id) OVER w AS from_cell, cell_id AS to_cell, t - lag(t) OVER w AS dt
  FROM gl_clean WINDOW w AS (PARTITION BY taxi_id ORDER BY t, line_id)),
links AS MATERIALIZED (SELECT from_cell, to_cell, avg(dt) AS secs FROM moves
  WHERE dt <= {LONGEST_GAP} AND from_cell <> to_cell AND from_cell <> -1 AND to_cell <> -1 GROUP BY ALL),
best(from_cell, to_cell, secs) USING KEY (from_cell, to_cell) AS (
  FROM links
  UNION
  SELECT b.from_cell, l.to_cell, min(b.secs + l.secs) FROM best b JOIN links l ON l.from_cell = b.to_cell
    LEFT JOIN recurring.best r ON r.from_cell = b.from_cell AND r.to_cell = l.to_cell
  WHERE b.from_cell <> l.to_cell AND (r.secs IS NULL OR b.secs + l.secs < r.secs) GROUP BY ALL)
SELECT from_cell, to_cell, secs FROM best"""

LEARN_DAYS, FORECAST_DAYS = 23, 7
# Weight, in days, of the rhythm of all cells in the forecast of one.
PRIOR_DAYS = 23


def traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples expected in each cell in each hour of the month's last week, next to those that came."""
    hour = F.floor(F.col("t") / 3600).cast("int")
    counts = block_store(spark, base_dir).samples(spark).groupBy("cell_id", hour.alias("hour")).agg(F.count("*").alias("n"))
    return forecast_hours(counts, read_table(spark, base_dir, "space_cells"), "cell_id", LEARN_DAYS, FORECAST_DAYS, PRIOR_DAYS)
