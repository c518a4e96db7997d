"""Block store jobs: build, index lookups, space-time queries and packed trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.functions import geometry as G
from trajspark.functions.keys import bucket
from trajspark.operators import blocks as B
from trajspark.operators.locate import locate_cells
from trajspark.operators.ordinal import add_ordinal
from trajspark.operators.trajectories import (
    collect_ordered, delta_encode, first_samples, pack_flags,
)
from trajspark.plans import ingest
from trajspark.plans.sql_common import BLOCK_CTES
from trajspark.session import broadcast_if_small, partitions_for, run_dir, shared_root
from trajspark.sources.tables import read_table

# Raw id of the taxi followed by the track report (the busiest taxi of the data).
TRACK_RAW_ID = "004417"

SOURCE_TABLES = ("gps_lines", "taxi_map", "space_cells")


def store_of(spark: SparkSession, base_dir: str, tag: str = "all") -> B.BlockStore:
    """The place of the block store of ``base_dir``.  It depends on the paths, sizes and times of the source files,
    so later sessions find a store again and changed data gets a new one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{base_dir}/{name}.parquet" for name in SOURCE_TABLES])
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))).first()[0]
    return B.BlockStore(f"{shared_root(spark)}/block-stores/{tag}{state}")


def build_store(spark: SparkSession, base_dir: str, file_filter=None, tag: str = "all") -> B.BlockStore:
    """Build a block store from the lines of ``base_dir``: rejects go to a
    quarantine table, clean located samples to blocks, plus the manifest.
    What the store held before is replaced once the new blocks are complete."""
    root = store_of(spark, base_dir, tag).root
    parsed = ingest.parse_to_tables(spark, base_dir, run_dir(spark, "block_lines"), file_filter)
    return B.write_block_store(parsed, read_table(spark, base_dir, "space_cells"), root)


def block_store(spark: SparkSession, base_dir: str, file_filter=None, tag: str = "all") -> B.BlockStore:
    """The block store of ``base_dir``, built on first use."""
    store = store_of(spark, base_dir, tag)
    return store if store.is_built(spark) else build_store(spark, base_dir, file_filter, tag)


def _windows_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    windows = B.valid_windows(read_table(spark, base_dir, "query_windows"))
    return B.window_cells(windows, read_table(spark, base_dir, "space_cells"))


# ------------------------------------------------------------------ jobs


def build_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the block store and return its manifest."""
    store = build_store(spark, base_dir)
    return store.manifest(spark).select(*B.MANIFEST_COLUMNS)


BUILD_BLOCKS_SQL = f"WITH {BLOCK_CTES} SELECT * FROM bl_manifest"


def sort_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    m = block_store(spark, base_dir).manifest(spark).select("cell_id", "car_hash", "chunk", "begin_t")
    return add_ordinal(m, ["cell_id", "begin_t", "car_hash", "chunk"], name="pos")


SORT_BLOCKS_SQL = f"""WITH {BLOCK_CTES}
SELECT cell_id, car_hash, chunk, begin_t,
  row_number() OVER (ORDER BY cell_id, begin_t, car_hash, chunk) - 1 AS pos FROM bl_manifest"""


def blocks_at_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per probe and car hash of its cell: the latest block starting at or before t."""
    probes = locate_cells(read_table(spark, base_dir, "point_probes"),
                          read_table(spark, base_dir, "space_cells"))
    probes = probes.where(F.col("cell_id") != -1).select("probe_id", "cell_id", "t")
    hits = B.latest_block_at(probes, block_store(spark, base_dir).manifest(spark))
    return hits.select("probe_id", "cell_id", "car_hash", "chunk", "begin_t")


BLOCKS_AT_POINT_SQL = f"""WITH {BLOCK_CTES},
pr AS (SELECT p.probe_id, p.t, c.cell_id FROM point_probes p JOIN space_cells c
       ON c.x1 <= p.lon AND p.lon < c.x2 AND c.y1 <= p.lat AND p.lat < c.y2)
SELECT probe_id, cell_id, car_hash, chunk, begin_t FROM (
  SELECT pr.probe_id, m.cell_id, m.car_hash, m.chunk, m.begin_t,
    row_number() OVER (PARTITION BY pr.probe_id, m.car_hash ORDER BY m.begin_t DESC, m.chunk) AS rn
  FROM pr JOIN bl_manifest m ON m.cell_id = pr.cell_id AND m.begin_t <= pr.t) WHERE rn = 1"""


def blocks_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks an index range scan selects per window, intersecting cell and car hash."""
    sel = B.blocks_selected_by_scan(_windows_cells(spark, base_dir),
                                    block_store(spark, base_dir).manifest(spark))
    return sel.select("window_id", "cell_id", "car_hash", "chunk", "begin_t")


BLOCKS_IN_WINDOW_SQL = f"""WITH {BLOCK_CTES},
fl AS (
  SELECT wc.window_id, wc.cell_id, m.car_hash, wc.t2,
    coalesce(max(m.begin_t) FILTER (WHERE m.begin_t <= wc.t1), min(m.begin_t)) AS f
  FROM win_cells wc JOIN bl_manifest m ON m.cell_id = wc.cell_id
  GROUP BY wc.window_id, wc.cell_id, m.car_hash, wc.t2)
SELECT fl.window_id, m.cell_id, m.car_hash, m.chunk, m.begin_t
FROM fl JOIN bl_manifest m ON m.cell_id = fl.cell_id AND m.car_hash = fl.car_hash
  AND m.begin_t BETWEEN fl.f AND fl.t2"""


def blocks_begin_between(spark: SparkSession, base_dir: str) -> DataFrame:
    sel = B.blocks_beginning_between(_windows_cells(spark, base_dir),
                                     block_store(spark, base_dir).manifest(spark))
    return sel.select("window_id", "cell_id", "car_hash", "chunk", "begin_t")


BLOCKS_BEGIN_BETWEEN_SQL = f"""WITH {BLOCK_CTES}
SELECT wc.window_id, m.cell_id, m.car_hash, m.chunk, m.begin_t
FROM win_cells wc JOIN bl_manifest m ON m.cell_id = wc.cell_id AND m.begin_t BETWEEN wc.t1 AND wc.t2"""


def window_samples(spark: SparkSession, store: B.BlockStore, wc: DataFrame, by_taxi: bool = False) -> DataFrame:
    """Prune then refine: candidate blocks from the manifest, then only their
    samples that lie in the window's rectangle (half-open) and time range.

    The candidates prune the store's folders, which hold one cell, car hash and
    stretch of time each; the span of all windows is pushed into the scan.
    With ``by_taxi`` the samples of a taxi in a block come to one task, over more
    tasks the more samples the windows hold, so they can be grouped there.
    """
    keys = [*B.PARTITIONS, "chunk"]
    pairs = B.blocks_overlapping(wc, store.manifest(spark)).withColumn("block_group", B.block_group("chunk"))
    cand = pairs.select("window_id", "x1", "y1", "x2", "y2", "t1", "t2", *keys)
    span = wc.agg(F.min("t1"), F.max("t2")).first()
    samples = store.stored(spark).where(F.col("t").between(*map(F.lit, span)))
    if by_taxi:
        needed = broadcast_if_small(cand.select(*B.PARTITIONS).distinct())
        samples = samples.select(*keys, "taxi_id", "t", "lon", "lat").join(needed, list(B.PARTITIONS), "left_semi").repartition(
            partitions_for(spark, B.window_load(pairs) / 4), "cell_id", "car_hash", "chunk", "taxi_id")
    return samples.join(broadcast_if_small(cand), keys).where(
        G.contains_point(G.Rect.of(), "lon", "lat") & F.col("t").between(F.col("t1"), F.col("t2")))


def st_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All located samples inside each valid window's rectangle and time range."""
    hits = window_samples(spark, block_store(spark, base_dir), _windows_cells(spark, base_dir))
    return hits.select("window_id", "line_id", "taxi_id", "t", "lon", "lat")


ST_QUERY_SQL = f"""WITH {BLOCK_CTES}
SELECT w.window_id, s.line_id, s.taxi_id, s.t, s.lon, s.lat FROM win_valid w JOIN gl_clean s
  ON s.cell_id <> -1 AND w.x1 <= s.lon AND s.lon < w.x2 AND w.y1 <= s.lat AND s.lat < w.y2
  AND s.t BETWEEN w.t1 AND w.t2"""


def taxis_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    hits = window_samples(spark, block_store(spark, base_dir), _windows_cells(spark, base_dir), by_taxi=True)
    return hits.groupBy("window_id", "cell_id", "car_hash", "chunk", "taxi_id").agg(
        F.count(F.lit(1)).alias("n"))


TAXIS_IN_WINDOW_SQL = f"""WITH {BLOCK_CTES}
SELECT w.window_id, s.cell_id, s.car_hash, s.chunk, s.taxi_id, count(*) AS n
FROM win_valid w JOIN bl_chunked s
  ON w.x1 <= s.lon AND s.lon < w.x2 AND w.y1 <= s.lat AND s.lat < w.y2 AND s.t BETWEEN w.t1 AND w.t2
GROUP BY ALL"""


def taxi_track(spark: SparkSession, base_dir: str, raw_id: str = TRACK_RAW_ID) -> DataFrame:
    """Located samples of one taxi with block and position in its block trajectory."""
    ids = read_table(spark, base_dir, "taxi_map").where(F.col("raw_id") == raw_id).select(
        F.col("dense_id").alias("taxi_id"), bucket("dense_id", B.CAR_HASHES).cast("int").alias("car_hash"))
    s = block_store(spark, base_dir).samples(spark).join(broadcast_if_small(ids), ["taxi_id", "car_hash"])
    ranked = add_ordinal(s, ["t", "line_id"], ["cell_id", "car_hash", "chunk"], name="idx")
    return ranked.select("line_id", "t", "lon", "lat", "cell_id", "car_hash", "chunk",
                         F.col("idx").cast("int").alias("idx"))


TAXI_TRACK_SQL = f"""WITH {BLOCK_CTES}
SELECT line_id, t, lon, lat, cell_id, car_hash, chunk,
  CAST(row_number() OVER (PARTITION BY cell_id, car_hash, chunk ORDER BY t, line_id) - 1 AS INT) AS idx
FROM bl_chunked WHERE taxi_id = (SELECT dense_id FROM taxi_map WHERE raw_id = '004417')"""


def block_window_clip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-time box where each block's cell and time span meet each window."""
    pairs = B.blocks_overlapping(_windows_cells(spark, base_dir),
                                 block_store(spark, base_dir).manifest(spark))
    ct1 = F.greatest("t1", "begin_t")
    ct2 = F.least("t2", "end_t")
    return pairs.select(
        "window_id", "cell_id", "car_hash", "chunk",
        F.greatest("x1", "cx1").alias("cx1"), F.greatest("y1", "cy1").alias("cy1"), ct1.alias("ct1"),
        F.least("x2", "cx2").alias("cx2"), F.least("y2", "cy2").alias("cy2"), ct2.alias("ct2"),
        ((ct1 + ct2) / 2.0).alias("ct"),
    )


BLOCK_WINDOW_CLIP_SQL = f"""WITH {BLOCK_CTES}
SELECT wc.window_id, m.cell_id, m.car_hash, m.chunk,
  greatest(wc.x1, c.x1) AS cx1, greatest(wc.y1, c.y1) AS cy1, greatest(wc.t1, m.begin_t) AS ct1,
  least(wc.x2, c.x2) AS cx2, least(wc.y2, c.y2) AS cy2, least(wc.t2, m.end_t) AS ct2,
  (greatest(wc.t1, m.begin_t) + least(wc.t2, m.end_t)) / 2 AS ct
FROM win_cells wc JOIN space_cells c ON c.cell_id = wc.cell_id
JOIN bl_manifest m ON m.cell_id = wc.cell_id AND m.begin_t <= wc.t2 AND wc.t1 <= m.end_t"""


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid window: samples, taxis, cells and scanned blocks of the range query."""
    store = block_store(spark, base_dir)
    windows = B.valid_windows(read_table(spark, base_dir, "query_windows")).select("window_id")
    wc = _windows_cells(spark, base_dir)
    hits = window_samples(spark, store, wc).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_distinct("taxi_id").alias("n_taxis"))
    cells = wc.groupBy("window_id").agg(F.count(F.lit(1)).alias("n_cells"))
    blocks = B.blocks_selected_by_scan(wc, store.manifest(spark)).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("n_blocks"))
    out = windows.join(hits, "window_id", "left").join(cells, "window_id", "left").join(
        blocks, "window_id", "left")
    return out.select("window_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_samples", "n_taxis", "n_cells", "n_blocks")])


WINDOW_SUMMARY_SQL = f"""WITH {BLOCK_CTES},
st AS (SELECT w.window_id, count(*) AS n_samples, count(DISTINCT s.taxi_id) AS n_taxis
       FROM win_valid w JOIN gl_clean s ON s.cell_id <> -1 AND w.x1 <= s.lon AND s.lon < w.x2
       AND w.y1 <= s.lat AND s.lat < w.y2 AND s.t BETWEEN w.t1 AND w.t2 GROUP BY w.window_id),
nc AS (SELECT window_id, count(*) AS n_cells FROM win_cells GROUP BY window_id),
fl AS (SELECT wc.window_id, wc.cell_id, m.car_hash, wc.t2,
         coalesce(max(m.begin_t) FILTER (WHERE m.begin_t <= wc.t1), min(m.begin_t)) AS f
       FROM win_cells wc JOIN bl_manifest m ON m.cell_id = wc.cell_id GROUP BY ALL),
nb AS (SELECT fl.window_id, count(*) AS n_blocks FROM fl JOIN bl_manifest m ON m.cell_id = fl.cell_id
       AND m.car_hash = fl.car_hash AND m.begin_t BETWEEN fl.f AND fl.t2 GROUP BY fl.window_id)
SELECT w.window_id, coalesce(n_samples, 0) AS n_samples, coalesce(n_taxis, 0) AS n_taxis,
  coalesce(n_cells, 0) AS n_cells, coalesce(n_blocks, 0) AS n_blocks
FROM win_valid w LEFT JOIN st USING (window_id) LEFT JOIN nc USING (window_id) LEFT JOIN nb USING (window_id)"""


BLOCK_TRAJ_KEY = ("cell_id", "car_hash", "chunk", "taxi_id")


def block_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed form of every (block, taxi) trajectory, written partitioned by cell."""
    key = list(BLOCK_TRAJ_KEY)
    s = block_store(spark, base_dir).samples(spark)
    indexed = add_ordinal(s, ["t", "line_id"], key, name="idx").withColumn("idx", F.col("idx").cast("int"))
    enc = delta_encode(indexed, key)
    arrays = collect_ordered(enc, key, ["dx", "dy", "dt", "dspeed", "dangle"])
    tail = {f: F.slice(F.col(f), 2, F.greatest(F.col("n") - 1, F.lit(0))) for f in
            ("dx", "dy", "dt", "dspeed", "dangle")}
    arrays = arrays.select(*key, "n", *[tail[f].alias(f + "s") for f in tail])
    base = first_samples(indexed, key)
    flags = pack_flags(indexed, key).drop("n")
    box = indexed.groupBy(*key).agg(
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"))
    out = arrays.join(base, key).join(flags, key).join(box, key).select(
        *key, "n", "t0", "lon0", "lat0", "speed0", "angle0",
        "dxs", "dys", "dts", "dspeeds", "dangles", "p1", "p2", "p3",
        "min_lon", "max_lon", "min_lat", "max_lat", B.trajectory_bytes("n").alias("bytes"),
    )
    root = run_dir(spark, "block_trajectories")
    out.write.partitionBy("cell_id").parquet(f"{root}/trajectories")
    back = spark.read.parquet(f"{root}/trajectories")
    return back.select(*key[:0], F.col("cell_id").cast("bigint").alias("cell_id"),
                       *[c for c in out.columns if c != "cell_id"])


BLOCK_TRAJECTORIES_SQL = f"""WITH {BLOCK_CTES},
ix AS (SELECT *, CAST(row_number() OVER (PARTITION BY cell_id, car_hash, chunk, taxi_id ORDER BY t, line_id) - 1 AS INT) AS idx
       FROM bl_chunked),
b0 AS (SELECT cell_id, car_hash, chunk, taxi_id, t AS t0, lon AS lon0, lat AS lat0, speed AS speed0, angle AS angle0
       FROM ix WHERE idx = 0),
d AS (SELECT ix.*, CAST(round((lon - lon0) * 1000000) AS BIGINT) AS dx, CAST(round((lat - lat0) * 1000000) AS BIGINT) AS dy,
        t - t0 AS dt, speed - speed0 AS dspeed, angle - angle0 AS dangle
      FROM ix JOIN b0 USING (cell_id, car_hash, chunk, taxi_id)),
arr AS (SELECT cell_id, car_hash, chunk, taxi_id, count(*) AS n,
          coalesce(list(dx ORDER BY idx) FILTER (WHERE idx > 0), []) AS dxs,
          coalesce(list(dy ORDER BY idx) FILTER (WHERE idx > 0), []) AS dys,
          coalesce(list(dt ORDER BY idx) FILTER (WHERE idx > 0), []) AS dts,
          coalesce(list(dspeed ORDER BY idx) FILTER (WHERE idx > 0), []) AS dspeeds,
          coalesce(list(dangle ORDER BY idx) FILTER (WHERE idx > 0), []) AS dangles,
          min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
        FROM d GROUP BY ALL),
f1 AS (SELECT cell_id, car_hash, chunk, taxi_id, idx // 4 AS j, CAST(sum(a1 << (2 * (idx % 4))) AS INT) AS b
       FROM ix GROUP BY ALL),
f2 AS (SELECT cell_id, car_hash, chunk, taxi_id, idx // 8 AS j, CAST(sum(a2 << (idx % 8)) AS INT) AS b2,
         CAST(sum(a3 << (idx % 8)) AS INT) AS b3 FROM ix GROUP BY ALL),
p1 AS (SELECT cell_id, car_hash, chunk, taxi_id, list(b ORDER BY j) AS p1 FROM f1 GROUP BY ALL),
p23 AS (SELECT cell_id, car_hash, chunk, taxi_id, list(b2 ORDER BY j) AS p2, list(b3 ORDER BY j) AS p3
        FROM f2 GROUP BY ALL)
SELECT cell_id, car_hash, chunk, taxi_id, n, t0, lon0, lat0, speed0, angle0, dxs, dys, dts, dspeeds, dangles,
  p1, p2, p3, min_lon, max_lon, min_lat, max_lat,
  CAST(102 + 16 * (n - 1) + (n - 1) // 4 + 2 * ((n - 1) // 8) AS BIGINT) AS bytes
FROM arr JOIN b0 USING (cell_id, car_hash, chunk, taxi_id) JOIN p1 USING (cell_id, car_hash, chunk, taxi_id)
JOIN p23 USING (cell_id, car_hash, chunk, taxi_id)"""


def register_blocks(spark: SparkSession, base_dir: str, first_last_day: str = "2025-03-15") -> DataFrame:
    """Register the manifest of days up to a day, then the full manifest, into
    an index keyed by (cell_id, car_hash, begin_t); later runs replace entries."""
    import datetime as dt

    end = (dt.date.fromisoformat(first_last_day) + dt.timedelta(days=1)).isoformat()
    cells = read_table(spark, base_dir, "space_cells")
    early = block_store(spark, base_dir, F.col("file") < F.lit(end), tag=f"upto-{first_last_day}")
    full = block_store(spark, base_dir)
    index = None
    for run, store in ((1, early), (2, full)):
        entries = store.manifest(spark).withColumn("run", F.lit(run))
        B.require_known_cells(entries, cells)
        index = entries if index is None else index.unionByName(entries)
    latest = index.groupBy("cell_id", "car_hash", "begin_t").agg(
        F.max(F.struct("run", "end_t", "n_samples")).alias("_e"))
    return latest.select("cell_id", "car_hash", "begin_t", F.col("_e.end_t").alias("end_t"),
                         F.col("_e.n_samples").alias("n_samples"), F.col("_e.run").cast("int").alias("run"))


_EARLY = (BLOCK_CTES.replace("gl_", "e_gl_").replace("bl_", "e_bl_").replace("win_", "e_win_")
          .replace("FROM gps_lines", "FROM (SELECT * FROM gps_lines WHERE file < '2025-03-16')"))
REGISTER_BLOCKS_SQL = f"""WITH {BLOCK_CTES}, {_EARLY},
u AS (SELECT cell_id, car_hash, begin_t, end_t, n_samples, 1 AS run FROM e_bl_manifest
      UNION ALL SELECT cell_id, car_hash, begin_t, end_t, n_samples, 2 AS run FROM bl_manifest)
SELECT cell_id, car_hash, begin_t, end_t, n_samples, run FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id, car_hash, begin_t ORDER BY run DESC, end_t DESC, n_samples DESC) AS rn
  FROM u) WHERE rn = 1"""


def incremental_block_update(spark: SparkSession, base_dir: str, through: str | None = None,
                             new_day: str | None = None) -> DataFrame:
    """Build a store from the files of days up to ``through``, then merge the
    later files up to ``new_day`` (which also carry late lines of earlier days).

    Without dates, ``new_day`` is the last delivery day of the data and
    ``through`` the day before it.  Returns the updated manifest; ``updated``
    marks the rebuilt (cell, car hash) groups.  The result equals a full build
    over all files up to the new day.
    """
    import datetime as dt

    if new_day is None:
        last = read_table(spark, base_dir, "gps_lines").agg(F.max(F.substring("file", 1, 10))).first()[0]
        new_day = last or dt.date.min.isoformat()
    after = (dt.date.fromisoformat(through) + dt.timedelta(days=1)).isoformat() if through else new_day
    end = (dt.date.fromisoformat(new_day) + dt.timedelta(days=1)).isoformat()
    store = build_store(spark, base_dir, F.col("file") < F.lit(after), tag=f"incremental-{through or 'before-' + new_day}")
    later = (F.col("file") >= F.lit(after)) & (F.col("file") < F.lit(end))
    new = ingest.parse_to_tables(spark, base_dir, run_dir(spark, "incremental_block_update"), later)
    cells = read_table(spark, base_dir, "space_cells")
    return B.merge_into_store(store, new, cells)
