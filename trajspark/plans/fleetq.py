"""Fleet jobs: which taxis are near a place, near each other or inside a window, the shape of their tracks, and cells and
coverage drawn from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.operators.blocks import valid_windows
from trajspark.operators.density_cells import density_cells
from trajspark.operators.encounters import meetings
from trajspark.operators.inside import boxes_inside
from trajspark.operators.nearest_moving import nearest_moving
from trajspark.operators.raster import cover_counts, pixel
from trajspark.operators.samples import dedupe_samples
from trajspark.operators.segments import DAY
from trajspark.operators.simplify import simplify_tracks as simplify
from trajspark.plans import ingest
from trajspark.plans.blockq import block_store
from trajspark.plans.sql_common import GPS_CTES
from trajspark.plans.trafficq import micro
from trajspark.sources.gps_lines import parse_unlocated
from trajspark.sources.tables import read_table

NEAREST = 5
# A taxi's last known position counts for this many seconds.
MAX_AGE = 600


def nearest_taxis(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each probe's point and time, the NEAREST taxis by their last known position."""
    samples = block_store(spark, base_dir).samples(spark)
    return nearest_moving(read_table(spark, base_dir, "point_probes"), samples, NEAREST, MAX_AGE)


NEAREST_TAXIS_SQL = f"""WITH {GPS_CTES},
last AS (SELECT p.probe_id, s.taxi_id, s.t, s.lon, s.lat, p.lon AS x, p.lat AS y,
    row_number() OVER (PARTITION BY p.probe_id, s.taxi_id ORDER BY s.t DESC, s.line_id DESC) AS back
  FROM point_probes p JOIN gl_clean s ON s.t BETWEEN p.t - {MAX_AGE} AND p.t AND s.cell_id <> -1
  WHERE isfinite(p.lon) AND isfinite(p.lat)),
ranked AS (SELECT *, sqrt((x - lon) * (x - lon) + (y - lat) * (y - lat)) AS dist,
    CAST(row_number() OVER (PARTITION BY probe_id ORDER BY sqrt((x - lon) * (x - lon) + (y - lat) * (y - lat)), taxi_id) AS INT) AS rank
  FROM last WHERE back = 1)
SELECT probe_id, rank, taxi_id, t, lon, lat, dist FROM ranked WHERE rank <= {NEAREST}"""

# Taxis meet within 2000 millionths of a degree and two minutes.
MEET_RADIUS = 2_000
MEET_SECONDS = 120


def taxi_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of taxis that came close to each other, with how many of their samples met and when."""
    samples = block_store(spark, base_dir).samples(spark).select("taxi_id", "t", micro("lon").alias("x"), micro("lat").alias("y"))
    return meetings(samples, MEET_RADIUS, MEET_SECONDS).groupBy("taxi_a", "taxi_b").agg(
        F.count("*").alias("n"), F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))


TAXI_ENCOUNTERS_SQL = f"""WITH {GPS_CTES},
p AS (SELECT taxi_id, t, CAST(round(lon * 1000000) AS BIGINT) AS x, CAST(round(lat * 1000000) AS BIGINT) AS y
  FROM gl_clean WHERE cell_id <> -1)
SELECT a.taxi_id AS taxi_a, b.taxi_id AS taxi_b, count(*) AS n, min(least(a.t, b.t)) AS first_t, max(greatest(a.t, b.t)) AS last_t
FROM p a JOIN p b ON a.taxi_id < b.taxi_id AND b.t BETWEEN a.t - {MEET_SECONDS} AND a.t + {MEET_SECONDS}
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {MEET_RADIUS ** 2} GROUP BY ALL"""


def taxi_days_inside(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per space-time window, the taxis whose whole day of driving lies inside it."""
    return boxes_inside(valid_windows(read_table(spark, base_dir, "query_windows")), ingest.daily_taxi_extent(spark, base_dir))


TAXI_DAYS_INSIDE_SQL = f"""WITH {GPS_CTES},
days AS (SELECT taxi_id, CAST(floor(t / 86400) AS BIGINT) AS day, min(lon) AS x1, min(lat) AS y1, min(t) AS t1,
    max(lon) AS x2, max(lat) AS y2, max(t) AS t2, count(*) AS n FROM gl_clean WHERE cell_id <> -1 GROUP BY ALL)
SELECT w.window_id, d.taxi_id, d.day, d.n FROM query_windows w JOIN days d
  ON d.x1 >= w.x1 AND d.x2 <= w.x2 AND d.y1 >= w.y1 AND d.y2 <= w.y2 AND d.t1 >= w.t1 AND d.t2 <= w.t2
WHERE NOT (isnan(w.x1) OR isnan(w.y1) OR isnan(w.x2) OR isnan(w.y2)) AND w.x1 < w.x2 AND w.y1 < w.y2 AND w.t1 <= w.t2"""

# How far, in degrees, a dropped sample may lie from the line that replaces it.
TOLERANCE = 0.001


def simplify_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each taxi's daily track, thinned to the samples that keep its shape."""
    samples = block_store(spark, base_dir).samples(spark)
    tracks = samples.select("line_id", "taxi_id", F.floor(F.col("t") / DAY).alias("day"), "t", "lon", "lat")
    return simplify(tracks, ["taxi_id", "day"], TOLERANCE)


def partition_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quadtree cell set with small cells where samples are dense."""
    lines = parse_unlocated(read_table(spark, base_dir, "gps_lines"), read_table(spark, base_dir, "taxi_map"))
    return density_cells(dedupe_samples(lines.select("line_id", "taxi_id", "t", "lon", "lat")), ingest.ROOT)


_BOUNDS = "(SELECT x1, y1, x2, y2, (x1 + x2) / 2 AS mx, (y1 + y2) / 2 AS my, n, total, path, level FROM tree WHERE n * 100 > total AND level < 16)"
PARTITION_SPACE_SQL = f"""WITH RECURSIVE {GPS_CTES},
p AS MATERIALIZED (SELECT lon, lat FROM gl_clean WHERE lon >= 115.75e0 AND lon < 117.2e0 AND lat >= 39.5e0 AND lat < 40.5e0),
tree(path, level, x1, y1, x2, y2, n, total) AS (
  SELECT 'q', 0, 115.75e0, 39.5e0, 117.2e0, 40.5e0, (SELECT count(*) FROM p), (SELECT count(*) FROM p)
  UNION ALL
  SELECT c.path || q.d, c.level + 1, CASE WHEN q.east THEN mx ELSE x1 END, CASE WHEN q.north THEN my ELSE y1 END,
    CASE WHEN q.east THEN x2 ELSE mx END, CASE WHEN q.north THEN y2 ELSE my END,
    (SELECT count(*) FROM p WHERE lon >= CASE WHEN q.east THEN mx ELSE x1 END AND lon < CASE WHEN q.east THEN x2 ELSE mx END
      AND lat >= CASE WHEN q.north THEN my ELSE y1 END AND lat < CASE WHEN q.north THEN y2 ELSE my END), total
  FROM {_BOUNDS} c, (VALUES ('0', false, true), ('1', true, true), ('2', false, false), ('3', true, false)) q(d, east, north))
SELECT path, level, x1, y1, x2, y2, n FROM tree WHERE n * 100 <= total OR level = 16"""


def window_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many query windows cover each pixel of the raster over the root space."""
    x0, y0, width, height = ingest.ROOT[0], ingest.ROOT[1], 1.45, 1.0
    columns, rows = ingest.RASTER["w"], ingest.RASTER["h"]
    windows = valid_windows(read_table(spark, base_dir, "query_windows"), need_time=False)
    corners = windows.select(
        *(pixel(c, x0, width, columns).alias(f"p{c}") for c in ("x1", "x2")), *(pixel(c, y0, height, rows).alias(f"p{c}") for c in ("y1", "y2")))
    return cover_counts(corners, columns, rows)


WINDOW_COVERAGE_SQL = """WITH w AS (SELECT floor((x1 - 115.75e0) * 512 / 1.45e0 + 0.5e0) AS a, floor((x2 - 115.75e0) * 512 / 1.45e0 + 0.5e0) AS b,
    floor((y1 - 39.5e0) * 352 + 0.5e0) AS c, floor((y2 - 39.5e0) * 352 + 0.5e0) AS d FROM query_windows
  WHERE NOT (isnan(x1) OR isnan(y1) OR isnan(x2) OR isnan(y2)) AND x1 < x2 AND y1 < y2)
SELECT CAST(px.i AS INT) AS px, CAST(py.i AS INT) AS py, count(*) AS n
FROM w JOIN range(512) px(i) ON px.i BETWEEN a AND b JOIN range(352) py(i) ON py.i BETWEEN c AND d GROUP BY ALL"""
