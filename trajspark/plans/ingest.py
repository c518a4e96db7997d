"""Ingest jobs: raw GPS lines to clean samples, rejects, id maps and sample reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trajspark.functions import geometry as G
from trajspark.functions.keys import bucket, pack_split_key, unpack_bucket, unpack_cell
from trajspark.operators.ordinal import add_ordinal
from trajspark.operators.samples import dedupe_samples, record_text, unpivot_flags
from trajspark.plans.sql_common import GPS_CTES, REC_SQL, SAMPLE_COLS
from trajspark.session import run_dir
from trajspark.sources.gps_lines import (
    SAMPLE_COLUMNS, classify_lines, parse_valid, read_gps_files, rejected_lines, valid_samples,
)
from trajspark.sources.tables import read_table

# Root space of the data: lon 115.75..117.2, lat 39.5..40.5.
ROOT = (115.75, 39.5, 117.2, 40.5)


def classified(spark: SparkSession, base_dir: str, file_filter=None) -> DataFrame:
    lines = read_table(spark, base_dir, "gps_lines")
    if file_filter is not None:
        lines = lines.where(file_filter)
    return classify_lines(
        lines, read_table(spark, base_dir, "taxi_map"), read_table(spark, base_dir, "space_cells")
    )


def samples(spark: SparkSession, base_dir: str, file_filter=None) -> DataFrame:
    """Valid samples of all lines (repeats kept)."""
    lines = read_table(spark, base_dir, "gps_lines")
    if file_filter is not None:
        lines = lines.where(file_filter)
    return parse_valid(
        lines, read_table(spark, base_dir, "taxi_map"), read_table(spark, base_dir, "space_cells")
    )


def _write_parsed(classified_lines: DataFrame, out: str) -> DataFrame:
    """Write lines with their reasons and values to ``out/parsed``; ``kind`` tells
    the valid ones (``sample``) from the quarantine (``reject``).  One pass writes
    both as they come: a folder for each kind would make every task sort its lines.
    Returns the valid ones read back."""
    kind = F.when(F.col("reason").isNull(), F.lit("sample")).otherwise(F.lit("reject"))
    classified_lines = classified_lines.drop("f_id", "rest_ok").withColumn("kind", kind)
    classified_lines.write.parquet(f"{out}/parsed")
    read = classified_lines.sparkSession.read.schema(_ddl(classified_lines))
    return read.parquet(f"{out}/parsed").where(F.col("kind") == "sample")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def parse_to_tables(spark: SparkSession, base_dir: str, out: str, file_filter=None) -> DataFrame:
    """Parse every line once, samples and quarantine apart; returns the valid samples."""
    return valid_samples(_write_parsed(classified(spark, base_dir, file_filter), out))


def load_gps_files(files: str, taxi_map: DataFrame, cells: DataFrame, out: str) -> DataFrame:
    """Samples of the text files that match the path pattern ``files``, with the
    folder and name of their file.  Samples and rejected lines are kept under
    ``out``; ``quarantine`` reads the latter."""
    parsed = _write_parsed(classify_lines(read_gps_files(taxi_map.sparkSession, files), taxi_map, cells), out)
    return parsed.select("file", *(c for c in SAMPLE_COLUMNS if c != "line_id"))


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines of a ``parse_to_tables`` run."""
    return rejected_lines(spark.read.parquet(f"{out}/parsed").where(F.col("kind") == "reject"))


def clean(spark: SparkSession, base_dir: str, file_filter=None) -> DataFrame:
    """Valid samples with repeats removed (smallest line_id per taxi, t, lon, lat)."""
    return dedupe_samples(samples(spark, base_dir, file_filter))


# ------------------------------------------------------------------ jobs


def parse_gps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse lines once into a table holding the samples and, apart from
    them, the rejected lines; return the samples read back."""
    out = run_dir(spark, "parse_gps")
    return parse_to_tables(spark, base_dir, out).select(*SAMPLE_COLUMNS)


PARSE_GPS_SQL = f"WITH {GPS_CTES} SELECT {SAMPLE_COLS} FROM gl_samples"


def clean_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(spark, base_dir).select(*SAMPLE_COLUMNS)


CLEAN_SAMPLES_SQL = f"WITH {GPS_CTES} SELECT {SAMPLE_COLS} FROM gl_clean"


def unknown_taxi_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ids of otherwise valid lines that the id map does not know."""
    c = classified(spark, base_dir)
    # one condition that needs the joined id: apart, ``rest_ok`` would move below the join and parse each field anew for every rule
    return (
        c.where(F.when(F.col("taxi_id").isNull(), F.col("rest_ok")).otherwise(False))
        .groupBy(F.col("f_id").alias("raw_id"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


UNKNOWN_TAXI_IDS_SQL = f"""WITH {GPS_CTES}
SELECT f_id AS raw_id, count(*) AS n_lines FROM gl_classified
WHERE rest_ok AND taxi_id IS NULL GROUP BY f_id"""


def line_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        classified(spark, base_dir).where(F.col("reason").isNotNull())
        .groupBy("file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
    )


LINE_ERROR_COUNTS_SQL = f"""WITH {GPS_CTES}
SELECT file, reason, count(*) AS n_lines FROM gl_classified WHERE reason IS NOT NULL GROUP BY ALL"""


def file_days_filter(first_day: str, last_day: str, number_prefixes: str = "12"):
    """Files ``YYYY-MM-DD/Info-NN`` of days first..last whose number starts with one of the prefixes.

    The day range is a plain string range on ``file`` so Parquet can skip row
    groups; the number pattern is checked after the scan.
    """
    import datetime as dt

    end = (dt.date.fromisoformat(last_day) + dt.timedelta(days=1)).isoformat()
    f = F.col("file")
    return (f >= F.lit(first_day)) & (f < F.lit(end)) & (
        F.substring(f, 1, 10).between(first_day, last_day)
    ) & f.rlike(f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/Info-[{number_prefixes}]")


def ingest_file_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples of files of 2025-03-10..2025-03-19 named Info-1* or Info-2*."""
    s = samples(spark, base_dir, file_days_filter("2025-03-10", "2025-03-19"))
    return s.select("line_id", "taxi_id", "t", "lon", "lat", "cell_id")


INGEST_FILE_DAYS_SQL = f"""WITH {GPS_CTES}
SELECT line_id, taxi_id, t, lon, lat, cell_id FROM gl_samples
WHERE substr(file, 1, 10) BETWEEN '2025-03-10' AND '2025-03-19'
  AND regexp_matches(file, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/Info-[12]')"""


def renumber_taxis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ids 0..n-1 in byte order of the raw id text; written as TSV."""
    m = read_table(spark, base_dir, "taxi_map").select("raw_id")
    ranked = add_ordinal(m, ["raw_id"], name="new_id")
    out = run_dir(spark, "renumber_taxis")
    ranked.select("raw_id", "new_id").write.option("sep", "\t").csv(f"{out}/taxi_ids")
    return spark.read.schema("raw_id string, new_id bigint").option("sep", "\t").csv(f"{out}/taxi_ids")


RENUMBER_TAXIS_SQL = """SELECT raw_id, row_number() OVER (ORDER BY CAST(raw_id AS BLOB)) - 1 AS new_id
FROM taxi_map"""


def taxi_sample_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(spark, base_dir).groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )


TAXI_SAMPLE_COUNTS_SQL = f"""WITH {GPS_CTES}
SELECT taxi_id, count(*) AS n_samples, min(t) AS first_t, max(t) AS last_t FROM gl_clean GROUP BY taxi_id"""


def distinct_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpivot_flags(clean(spark, base_dir)).groupBy("flag", "value").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("flag").cast("int"), F.col("value").cast("int"), "n")


DISTINCT_FLAGS_SQL = f"""WITH {GPS_CTES}
SELECT flag, value, count(*) AS n FROM (
  SELECT 1 AS flag, a1 AS value FROM gl_clean UNION ALL
  SELECT 2, a2 FROM gl_clean UNION ALL SELECT 3, a3 FROM gl_clean) GROUP BY ALL"""


def sort_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write time-keyed records range-ordered by t, read them back, check the count."""
    recs = clean(spark, base_dir).select("t", record_text().alias("rec"), "line_id")
    out = run_dir(spark, "sort_by_time")
    written = Observation("time-keyed records")
    recs = recs.repartitionByRange("t").sortWithinPartitions("t").observe(written, F.count(F.lit(1)).alias("n"))
    recs.write.parquet(f"{out}/records")
    back = spark.read.parquet(f"{out}/records")
    expected = written.get["n"]
    got = back.count()
    if got != expected:
        raise RuntimeError(f"time-keyed records: wrote {expected} rows, read {got}")
    return back


SORT_BY_TIME_SQL = f"WITH {GPS_CTES} SELECT t, {REC_SQL} AS rec, line_id FROM gl_clean"


def records_by_second(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = clean(spark, base_dir).select("t", record_text().alias("rec"))
    return recs.groupBy("t").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("rec")).alias("recs")
    ).orderBy("t")


RECORDS_BY_SECOND_SQL = f"""WITH {GPS_CTES}
SELECT t, count(*) AS n, list_sort(list({REC_SQL})) AS recs FROM gl_clean GROUP BY t"""


def samples_before_time(spark: SparkSession, base_dir: str, before: int = 100) -> DataFrame:
    """Write all samples as a record table, read it back, keep t < before (pushed to the scan)."""
    out = run_dir(spark, "samples_before_time")
    clean(spark, base_dir).select("line_id", "taxi_id", "t", "lon", "lat").write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").where(F.col("t") < before)


SAMPLES_BEFORE_TIME_SQL = f"WITH {GPS_CTES} SELECT line_id, taxi_id, t, lon, lat FROM gl_clean WHERE t < 100"


def with_split_key(s: DataFrame, n: int = 7) -> DataFrame:
    return s.withColumn("bucket", bucket("taxi_id", n).cast("int")).withColumn(
        "split_key", pack_split_key("cell_id", "bucket")
    )


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = with_split_key(clean(spark, base_dir)).groupBy("split_key").agg(F.count(F.lit(1)).alias("n"))
    return c.select("split_key", unpack_cell("split_key").alias("cell_id"),
                    unpack_bucket("split_key").alias("bucket"), "n")


SPLIT_COUNTS_SQL = f"""WITH {GPS_CTES}
SELECT split_key, split_key >> 32 AS cell_id, split_key & 4294967295 AS bucket, count(*) AS n
FROM (SELECT cell_id * 4294967296 + ((taxi_id % 7) + 7) % 7 AS split_key FROM gl_clean) GROUP BY split_key"""

# Uniform grid of the streaming design: 50 x 50 over lon 115.25..117.30, lat 39.26..41.03.
GRID = dict(left=115.25, down=39.26, right=117.30, top=41.03, n=50)


def grid_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    gx, gy = G.grid_cell("lon", "lat", GRID["left"], GRID["down"], GRID["right"], GRID["top"], GRID["n"])
    return clean(spark, base_dir).groupBy(gx.alias("gx"), gy.alias("gy")).agg(F.count(F.lit(1)).alias("n"))


GRID_COUNTS_SQL = f"""WITH {GPS_CTES}
SELECT gx, gy, count(*) AS n FROM (
  SELECT CASE WHEN ins THEN CAST(floor((lon - 115.25e0) / ((117.30e0 - 115.25e0) / 50)) AS INT) ELSE -1 END AS gx,
         CASE WHEN ins THEN CAST(floor((lat - 39.26e0) / ((41.03e0 - 39.26e0) / 50)) AS INT) ELSE -1 END AS gy
  FROM (SELECT *, lon >= 115.25e0 AND lon < 117.30e0 AND lat >= 39.26e0 AND lat < 41.03e0 AS ins FROM gl_clean))
GROUP BY ALL"""

RASTER = dict(w=512, h=352)


def raster_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per pixel of a w x h raster over the root space (round half up)."""
    x0, y0, x1, y1 = ROOT
    w, h = RASTER["w"], RASTER["h"]
    px = F.floor((F.col("lon") - F.lit(x0)) * F.lit(w) / F.lit(x1 - x0) + F.lit(0.5))
    py = F.floor((F.col("lat") - F.lit(y0)) * F.lit(h) / F.lit(y1 - y0) + F.lit(0.5))
    s = clean(spark, base_dir).select(px.alias("px"), py.alias("py"))
    counts = s.where(F.col("px").between(0, w - 1) & F.col("py").between(0, h - 1)).groupBy(
        "px", "py").agg(F.count(F.lit(1)).alias("n"))
    # positions far off the raster don't fit an int, so the type changes only after they are gone
    return counts.select(F.col("px").cast("int").alias("px"), F.col("py").cast("int").alias("py"), "n")


RASTER_DENSITY_SQL = f"""WITH {GPS_CTES}
SELECT CAST(px AS INT) AS px, CAST(py AS INT) AS py, count(*) AS n FROM (
  SELECT floor((lon - 115.75e0) * 512 / (117.2e0 - 115.75e0) + 0.5e0) AS px,
         floor((lat - 39.5e0) * 352 / (40.5e0 - 39.5e0) + 0.5e0) AS py FROM gl_clean)
WHERE px BETWEEN 0 AND 511 AND py BETWEEN 0 AND 351 GROUP BY ALL"""


def daily_taxi_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    s = clean(spark, base_dir).where(F.col("cell_id") != -1)
    return s.groupBy("taxi_id", F.floor(F.col("t") / 86400).cast("bigint").alias("day")).agg(
        F.min("lon").alias("x1"), F.min("lat").alias("y1"), F.min("t").alias("t1"),
        F.max("lon").alias("x2"), F.max("lat").alias("y2"), F.max("t").alias("t2"),
        F.count(F.lit(1)).alias("n"),
    )


DAILY_TAXI_EXTENT_SQL = f"""WITH {GPS_CTES}
SELECT taxi_id, CAST(floor(t / 86400) AS BIGINT) AS day, min(lon) AS x1, min(lat) AS y1, min(t) AS t1,
  max(lon) AS x2, max(lat) AS y2, max(t) AS t2, count(*) AS n
FROM gl_clean WHERE cell_id <> -1 GROUP BY ALL"""


def sample_order_by_taxi(spark: SparkSession, base_dir: str) -> DataFrame:
    s = clean(spark, base_dir).select("line_id", "taxi_id", "t", "lon", "lat")
    return add_ordinal(s, ["taxi_id", "t", "lon", "lat"], name="pos")


SAMPLE_ORDER_BY_TAXI_SQL = f"""WITH {GPS_CTES}
SELECT line_id, taxi_id, t, lon, lat, row_number() OVER (ORDER BY taxi_id, t, lon, lat) - 1 AS pos FROM gl_clean"""
