"""Block store: time-ordered blocks per (cell, car hash), a manifest and lookups.

Layout: block samples are Parquet partitioned by ``generation`` (one per build
or merge), ``cell_id``, ``car_hash`` and ``block_group`` (a run of blocks, so a
stretch of time) and sorted by time inside each file.  The manifest has one row
per block and names the generation that holds it.  Every build or merge writes
a new generation and then a new manifest; readers follow the newest manifest
that was committed, so a run that fails leaves the store as it was.
Queries prune on the manifest first (small) and read only the partitions of
the blocks that can match; Spark's dynamic partition pruning applies when the
candidate list is broadcast.

Time lookups (latest block starting at or before t, blocks starting in a
range) are equi-joins on a coarse time bucket instead of range joins, so no
probe is compared with every block of its cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajspark.functions import geometry as G
from trajspark.functions.keys import bucket
from trajspark.operators.locate import overlapping_cells
from trajspark.operators.ordinal import add_ordinal
from trajspark.operators.samples import dedupe_samples
from trajspark.session import broadcast_if_small, latest_version, new_version, partitions_for, run_dir, saved

BLOCK_SAMPLES = 20_000
CAR_HASHES = 3
# Blocks that share a folder: five million samples, about 100 MB of Parquet.
GROUP_BLOCKS = 256
HEADER_BYTES = 52
# Width of the time buckets used to turn time-range lookups into equi-joins.
TIME_BUCKET = 86_400

MANIFEST_COLUMNS = ("cell_id", "car_hash", "chunk", "begin_t", "end_t",
                    "n_samples", "n_taxis", "bytes")


def trajectory_bytes(n) -> "F.Column":
    """Encoded size of a trajectory of n samples (header, deltas, packed flags)."""
    m = (F.col(n) if isinstance(n, str) else n) - 1
    return (F.lit(102) + 16 * m + F.floor(m / 4) + 2 * F.floor(m / 8)).cast("bigint")


def assign_blocks(samples: DataFrame, block_samples: int = BLOCK_SAMPLES,
                  car_hashes: int = CAR_HASHES) -> DataFrame:
    """Located samples, repeats removed, with ``car_hash`` and ``chunk``.

    Within each (cell_id, car_hash) samples are ordered by (t, line_id) and cut
    into runs of ``block_samples``.  The samples move once, in ranges of cell,
    car hash and time: repeats share all three, so they meet in one task, and a
    hot cell is still spread over many tasks.
    """
    located = samples.where(F.col("cell_id") != -1).withColumn(
        "car_hash", bucket("taxi_id", car_hashes).cast("int")
    )
    place = ["cell_id", "car_hash", "t"]
    ranges = located.repartitionByRange(partitions_for(samples.sparkSession, located.count()), *place)
    once = dedupe_samples(ranges, [*place, "taxi_id", "lon", "lat"])
    ranked = add_ordinal(once, ["t", "line_id"], ["cell_id", "car_hash"], name="_seq", in_ranges=True)
    return ranked.withColumn(
        "chunk", F.floor(F.col("_seq") / block_samples).cast("int")
    ).drop("_seq")


def manifest_of(block_samples: DataFrame) -> DataFrame:
    """One row per block; sizes from per-trajectory sample counts."""
    per_traj = block_samples.groupBy("cell_id", "car_hash", "chunk", "taxi_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("t_min"), F.max("t").alias("t_max")
    )
    return per_traj.groupBy("cell_id", "car_hash", "chunk").agg(
        F.min("t_min").alias("begin_t"),
        F.max("t_max").alias("end_t"),
        F.sum("n").cast("bigint").alias("n_samples"),
        F.count(F.lit(1)).alias("n_taxis"),
        (F.sum(trajectory_bytes("n")) + HEADER_BYTES).cast("bigint").alias("bytes"),
    )


def unknown_cells(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Manifest rows whose cell is not in the cell table (should be empty)."""
    return manifest.join(cells.select("cell_id"), "cell_id", "left_anti")


def require_known_cells(manifest: DataFrame, cells: DataFrame) -> None:
    bad = unknown_cells(manifest, cells).limit(5).collect()
    if bad:
        ids = sorted({r["cell_id"] for r in bad})
        raise ValueError(f"block entries refer to unknown cells: {ids}")


STORE_SCHEMA = (
    "line_id bigint, taxi_id bigint, t bigint, end_t bigint, lon double, lat double, "
    "speed int, angle int, a1 int, a2 int, a3 int, chunk int, "
    "generation string, cell_id bigint, car_hash int, block_group int"
)
PARTITIONS = ("generation", "cell_id", "car_hash", "block_group")


def block_group(chunk) -> "F.Column":
    return F.floor(F.col(chunk) / GROUP_BLOCKS).cast("int")


@dataclass(frozen=True)
class BlockStore:
    """A block store below ``root``: partitioned samples and versions of the manifest."""

    root: str

    @property
    def samples_path(self) -> str:
        return f"{self.root}/samples"

    @property
    def manifests_path(self) -> str:
        return f"{self.root}/manifests"

    def is_built(self, spark: SparkSession) -> bool:
        return latest_version(spark, self.manifests_path) is not None

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row per block: MANIFEST_COLUMNS and ``generation``."""
        return spark.read.parquet(f"{self.manifests_path}/{latest_version(spark, self.manifests_path)}")

    def stored(self, spark: SparkSession) -> DataFrame:
        """Samples of all generations, replaced ones too; for joins with manifest rows on PARTITIONS."""
        return spark.read.schema(STORE_SCHEMA).parquet(self.samples_path)

    def samples(self, spark: SparkSession) -> DataFrame:
        """All current block samples."""
        groups = self.manifest(spark).select("generation", "cell_id", "car_hash").distinct()
        generations = [r[0] for r in groups.select("generation").distinct().collect()]
        rows = self.stored(spark).where(F.col("generation").isin(generations))
        if len(generations) > 1:
            rows = rows.join(broadcast_if_small(groups), groups.columns, "left_semi")
        return rows.drop("generation", "block_group")


def _write_generation(store: BlockStore, blocks: DataFrame, cells: DataFrame) -> DataFrame:
    """Write blocks as a new generation and return its manifest rows.  Readers don't see it yet.  Fails when a
    block's cell is missing from ``cells``."""
    spark = blocks.sparkSession
    generation = new_version(spark, store.manifests_path)
    (
        blocks.withColumn("generation", F.lit(generation)).withColumn("block_group", block_group("chunk"))
        .sortWithinPartitions(*PARTITIONS, "t", "line_id")
        .write.mode("append").partitionBy(*PARTITIONS).parquet(store.samples_path)
    )
    written = store.stored(spark).where(F.col("generation") == generation)
    manifest = saved(manifest_of(written).select(*MANIFEST_COLUMNS, F.lit(generation).alias("generation")), "manifest")
    require_known_cells(manifest, cells)
    return manifest


def _publish(store: BlockStore, manifest: DataFrame) -> None:
    spark = manifest.sparkSession
    manifest.write.parquet(f"{store.manifests_path}/{new_version(spark, store.manifests_path)}")


def write_block_store(samples: DataFrame, cells: DataFrame, root: str,
                      block_samples: int = BLOCK_SAMPLES) -> BlockStore:
    """Cut located samples, each taken once, into blocks and make them the whole content of the store at ``root``."""
    store = BlockStore(root)
    _publish(store, _write_generation(store, assign_blocks(samples, block_samples), cells))
    return store


# ---------------------------------------------------------------- windows


def valid_windows(windows: DataFrame, need_time: bool = True) -> DataFrame:
    """Windows with a proper rectangle (and, if asked, a proper time range)."""
    ok = G.is_valid(G.Rect.of())
    if need_time:
        ok = ok & F.col("t1").isNotNull() & F.col("t2").isNotNull() & (F.col("t1") <= F.col("t2"))
    return windows.where(F.coalesce(ok, F.lit(False)))


def window_cells(windows: DataFrame, cells: DataFrame) -> DataFrame:
    """(window, cell) pairs whose rectangles overlap in the open sense, with
    the cell corners as ``cx1 .. cy2``.

    A grid-key equi-join (``locate.overlapping_cells``): windows stream past
    the broadcast cell index and each window meets only the cells of the few
    keys it touches, never every cell.
    """
    return overlapping_cells(windows, cells)


def _time_range(manifest: DataFrame):
    row = manifest.agg(F.min("begin_t").alias("lo"), F.max("end_t").alias("hi")).first()
    return (row["lo"], row["hi"]) if row and row["lo"] is not None else (0, 0)


def _bucket_of(c, width: int = TIME_BUCKET):
    return F.floor(F.col(c) / width).cast("bigint") if isinstance(c, str) else F.floor(c / width).cast("bigint")


def _explode_buckets(df: DataFrame, lo_col, hi_col, lo_clamp: int, hi_clamp: int,
                     width: int = TIME_BUCKET) -> DataFrame:
    """One row per time bucket that [lo_col, hi_col] overlaps, clamped to the data range."""
    lo = F.greatest(F.col(lo_col), F.lit(lo_clamp))
    hi = F.least(F.col(hi_col), F.lit(hi_clamp))
    return df.where(lo <= hi).withColumn(
        "_tb", F.explode(F.sequence(_bucket_of(lo, width), _bucket_of(hi, width)))
    )


def latest_block_at(points: DataFrame, manifest: DataFrame, t_col: str = "t",
                    width: int = TIME_BUCKET) -> DataFrame:
    """As-of lookup: for each point (with ``cell_id``) and each car hash of its
    cell, the block with the greatest begin_t <= t (ties: smaller chunk).

    Each distinct begin time owns the interval up to the next distinct begin
    time of its (cell, car_hash); open intervals are joined on the cell only,
    closed ones on (cell, time bucket).  Adds car_hash, chunk, begin_t.
    """
    firsts = manifest.groupBy("cell_id", "car_hash", "begin_t").agg(F.min("chunk").alias("chunk"))
    w = Window.partitionBy("cell_id", "car_hash").orderBy("begin_t")
    iv = firsts.withColumn("_until", F.lead("begin_t").over(w))
    lo, hi = _time_range(manifest)
    closed = _explode_buckets(
        iv.where(F.col("_until").isNotNull()).withColumn("_last_t", F.col("_until") - 1),
        "begin_t", "_last_t", lo, hi, width,
    ).select(F.col("cell_id").alias("_cid"), "_tb", "car_hash", "chunk", "begin_t", "_until")
    open_ = iv.where(F.col("_until").isNull()).select(
        F.col("cell_id").alias("_cid"), "car_hash", "chunk", "begin_t"
    )
    pts = points.withColumn("_ptb", _bucket_of(t_col, width))
    a = pts.join(
        broadcast_if_small(closed),
        on=(F.col("cell_id") == F.col("_cid")) & (F.col("_ptb") == F.col("_tb"))
        & (F.col("begin_t") <= F.col(t_col)) & (F.col(t_col) < F.col("_until")),
    ).drop("_tb", "_until")
    b = pts.join(
        broadcast_if_small(open_),
        on=(F.col("cell_id") == F.col("_cid")) & (F.col("begin_t") <= F.col(t_col)),
    )
    return a.unionByName(b).drop("_cid", "_ptb")


def blocks_beginning_between(wc: DataFrame, manifest: DataFrame,
                             width: int = TIME_BUCKET) -> DataFrame:
    """For (window, cell) rows with t1, t2: blocks of the cell with t1 <= begin_t <= t2."""
    lo, hi = _time_range(manifest)
    wb = _explode_buckets(wc, "t1", "t2", lo, hi, width)
    m = manifest.select(
        F.col("cell_id").alias("_mcid"), "car_hash", "chunk", "begin_t", "end_t",
        _bucket_of("begin_t", width).alias("_mtb"),
    )
    return wb.join(
        m,
        on=(F.col("cell_id") == F.col("_mcid")) & (F.col("_tb") == F.col("_mtb"))
        & F.col("begin_t").between(F.col("t1"), F.col("t2")),
    ).drop("_mcid", "_mtb", "_tb")


def blocks_overlapping(wc: DataFrame, manifest: DataFrame, width: int = TIME_BUCKET) -> DataFrame:
    """For (window, cell) rows: blocks of the cell whose [begin_t, end_t] meets [t1, t2].

    Both sides are spread over time buckets; each pair is kept only in the
    first bucket both cover, so no pair is emitted twice.
    """
    lo, hi = _time_range(manifest)
    wb = _explode_buckets(wc, "t1", "t2", lo, hi, width)
    mb = _explode_buckets(manifest, "begin_t", "end_t", lo, hi, width).withColumnsRenamed(
        {"cell_id": "_mcid", "_tb": "_mtb"})
    first_common = F.greatest(_bucket_of(F.greatest(F.col("t1"), F.lit(lo)), width),
                              _bucket_of(F.col("begin_t"), width))
    return wb.join(
        mb,
        on=(F.col("cell_id") == F.col("_mcid")) & (F.col("_tb") == F.col("_mtb"))
        & G.time_overlaps("begin_t", "end_t", "t1", "t2"),
    ).where(F.col("_tb") == first_common).drop("_mcid", "_mtb", "_tb")


def window_load(pairs: DataFrame) -> float:
    """About how many samples the time ranges of (window, block) pairs of ``blocks_overlapping`` hold, each counted once
    for every window."""
    common = F.least("t2", "end_t") - F.greatest("t1", "begin_t") + 1
    return float(pairs.agg(F.sum(F.col("n_samples") * common / (F.col("end_t") - F.col("begin_t") + 1))).first()[0] or 0)


def blocks_selected_by_scan(wc: DataFrame, manifest: DataFrame) -> DataFrame:
    """Index range scan per (window, cell, car_hash): blocks with f <= begin_t <= t2,
    f the greatest begin_t <= t1 (or the smallest begin_t when none)."""
    between = blocks_beginning_between(wc, manifest)
    floor = latest_block_at(wc, manifest, t_col="t1").where(F.col("begin_t") < F.col("t1"))
    floor_all = floor.drop("chunk").join(
        manifest.select(
            F.col("cell_id").alias("_fc"), F.col("car_hash").alias("_fh"),
            F.col("begin_t").alias("_fb"), "chunk", "end_t",
        ),
        on=(F.col("cell_id") == F.col("_fc")) & (F.col("car_hash") == F.col("_fh"))
        & (F.col("begin_t") == F.col("_fb")),
    ).drop("_fc", "_fh", "_fb")
    return between.unionByName(floor_all)


def merge_into_store(store: BlockStore, new_samples: DataFrame, cells: DataFrame,
                     block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """Merge new clean samples (possibly late) into a block store.

    Only (cell, car_hash) groups that receive samples are rebuilt: their old
    samples (read by partition pruning) and the new ones are deduplicated by
    (taxi, t, lon, lat) keeping the smallest line_id, cut into blocks again and
    written as a new generation.  The new manifest takes their place at once.
    Returns it with ``updated`` marking rebuilt groups.
    """
    spark = new_samples.sparkSession
    located = new_samples.where(F.col("cell_id") != -1).withColumn(
        "car_hash", bucket("taxi_id", CAR_HASHES).cast("int"))
    touched_path = run_dir(spark, "touched-blocks")
    located.select("cell_id", "car_hash").distinct().write.parquet(touched_path)
    touched = broadcast_if_small(spark.read.parquet(touched_path))
    old = store.samples(spark).join(touched, ["cell_id", "car_hash"], "left_semi")
    cols = [c for c in old.columns if c not in ("chunk", "car_hash")]
    merged = old.select(*cols).unionByName(located.select(*cols))
    fresh = _write_generation(store, assign_blocks(merged, block_samples), cells)
    kept = store.manifest(spark).join(touched, ["cell_id", "car_hash"], "left_anti")
    _publish(store, kept.unionByName(fresh))
    return store.manifest(spark).join(
        touched.withColumn("updated", F.lit(True)), ["cell_id", "car_hash"], "left"
    ).select(*MANIFEST_COLUMNS, F.coalesce("updated", F.lit(False)).alias("updated"))
