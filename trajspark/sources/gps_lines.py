"""Raw GPS lines -> typed samples, with a reason for every rejected line.

A line is ``time,raw id,lon,lat,speed,angle,a1,a2,a3,end time`` (no header).
Cleaning: drop one trailing carriage return, split on commas, trim spaces of
each field.  The first failing rule names the rejection reason:

``null``   the line is null
``arity``  not exactly 10 fields (empty text has one field)
``time``   field 1 or 10 is not a real ``yyyyMMddHHmmss`` time
``id``     the raw id is not in the id map (exact text)
``number`` lon, lat, speed or angle is not a decimal
``flag``   a1 outside 0..3, a2 or a3 outside 0/1

Valid lines get the dense taxi id, relative seconds for both times, doubles
for the position, speed and angle truncated toward zero and the containing
cell (``-1`` when none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.functions.timefmt import DEFAULT_BASE, compact_time, seconds_since
from trajspark.operators.locate import locate_cells
from trajspark.session import broadcast_if_small, spread_narrow

REASONS = ("null", "arity", "time", "id", "number", "flag")

SAMPLE_COLUMNS = (
    "line_id", "taxi_id", "t", "end_t", "lon", "lat",
    "speed", "angle", "a1", "a2", "a3", "cell_id",
)

# \z is the end of the text; $ would also match before a final line end.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_FIELD_NAMES = ("f_time", "f_id", "f_lon", "f_lat", "f_speed", "f_angle",
                "f_a1", "f_a2", "f_a3", "f_end")


def read_gps_files(spark: SparkSession, files: str) -> DataFrame:
    """Lines of the text files that match the path pattern ``files``, which only a
    newline ends.  ``file`` is the last folder and the name; lines have no ``line_id``."""
    text = spark.read.schema("line string").option("lineSep", "\n").text(files)
    name = F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0)
    return text.select(F.lit(None).cast("long").alias("line_id"), name.alias("file"), "line")


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the cleaned field count ``n_fields`` and the ten trimmed fields."""
    cleaned = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parts = F.split(cleaned, ",", -1)
    return lines.withColumn("_parts", parts).select(
        "*",
        F.size("_parts").alias("n_fields"),
        *[F.trim(F.get(F.col("_parts"), i)).alias(n) for i, n in enumerate(_FIELD_NAMES)],
    ).drop("_parts")


def _decimal(field: str) -> Column:
    return F.when(F.col(field).rlike(_DECIMAL), F.col(field).try_cast("double"))


def _digits(field: str) -> Column:
    return F.when(F.col(field).rlike(r"^[0-9]+\z"), F.col(field).try_cast("int"))


def parse_fields(fields: DataFrame) -> DataFrame:
    """Each field read once into its value, null where its text does not
    have the field's form: ``_time`` and ``_end`` (real 14-digit times),
    ``_lon``, ``_lat``, ``_speed``, ``_angle`` (decimals), ``_a1``.. ``_a3``
    (digit strings)."""
    return fields.select(
        "line_id", "file", "line", "n_fields", "f_id",
        compact_time(F.col("f_time")).alias("_time"), compact_time(F.col("f_end")).alias("_end"),
        _decimal("f_lon").alias("_lon"), _decimal("f_lat").alias("_lat"),
        _decimal("f_speed").alias("_speed"), _decimal("f_angle").alias("_angle"),
        _digits("f_a1").alias("_a1"), _digits("f_a2").alias("_a2"), _digits("f_a3").alias("_a3"),
    )


def with_ids(lines: DataFrame, taxi_map: DataFrame) -> DataFrame:
    """Parsed fields of each line joined with the dense taxi id (null when unknown).

    A scan narrower than the cluster (a few large row groups) is spread round
    robin first, since the field parsing is the costly part of ingest.  The
    fields are parsed below the join, so every rule and every typed value
    afterwards reads a finished column: each text is parsed once per line and
    the generated code stays small enough for the JIT compiler.
    """
    lines = spread_narrow(lines.select("line_id", "file", "line"))
    ids = broadcast_if_small(
        taxi_map.select(F.col("raw_id").alias("f_id"), F.col("dense_id").alias("taxi_id"))
    )
    return parse_fields(split_fields(lines)).join(ids, on="f_id", how="left")


def _checks() -> dict[str, Column]:
    number_ok = F.lit(True)
    for n in ("_lon", "_lat", "_speed", "_angle"):
        number_ok = number_ok & F.col(n).isNotNull()
    flag_ok = (F.col("_a1").between(0, 3) & F.col("_a2").between(0, 1) & F.col("_a3").between(0, 1))
    return {
        "null": F.col("line").isNotNull(),
        "arity": F.coalesce(F.col("n_fields") == 10, F.lit(False)),
        "time": F.col("_time").isNotNull() & F.col("_end").isNotNull(),
        "id": F.col("taxi_id").isNotNull(),
        "number": number_ok,
        "flag": F.coalesce(flag_ok, F.lit(False)),
    }


def _all(checks: dict[str, Column], skip: tuple = ()) -> Column:
    out = F.lit(True)
    for name in REASONS:
        if name not in skip:
            out = out & checks[name]
    return out


def _reason(checks: dict[str, Column]) -> Column:
    expr = None
    for name in REASONS:
        expr = (F.when(~checks[name], name) if expr is None else expr.when(~checks[name], name))
    return expr


def _typed(base: str) -> list[Column]:
    return [
        seconds_since("_time", base).alias("t"),
        seconds_since("_end", base).alias("end_t"),
        F.col("_lon").alias("lon"),
        F.col("_lat").alias("lat"),
        F.col("_speed").try_cast("int").alias("speed"),
        F.col("_angle").try_cast("int").alias("angle"),
        F.col("_a1").alias("a1"),
        F.col("_a2").alias("a2"),
        F.col("_a3").alias("a3"),
    ]


def parse_unlocated(lines: DataFrame, taxi_map: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Samples, without cells, of the lines that pass every rule (the fast path:
    checks run once, typed values are computed only for passing lines).

    The filter is one CASE over the parsed fields and the joined id, so the
    optimizer keeps it above the join.
    """
    ok = with_ids(lines, taxi_map).where(_reason(_checks()).isNull())
    return ok.select("line_id", "taxi_id", *_typed(base))


def parse_valid(lines: DataFrame, taxi_map: DataFrame, cells: DataFrame,
                base: str = DEFAULT_BASE) -> DataFrame:
    """Samples of the lines that pass every rule, each with its cell."""
    return locate_cells(parse_unlocated(lines, taxi_map, base), cells).select(*SAMPLE_COLUMNS)


def classify_lines(
    lines: DataFrame,
    taxi_map: DataFrame,
    cells: DataFrame,
    base: str = DEFAULT_BASE,
) -> DataFrame:
    """All lines with ``reason`` (null when valid), the ``line`` itself where there
    is a reason, ``rest_ok`` (every rule but the id lookup holds) and the typed
    sample columns (null where a field is malformed)."""
    checks = _checks()
    judged = with_ids(lines, taxi_map).withColumn("reason", _reason(checks))
    typed = judged.select(
        "line_id", "file", "f_id",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        _all(checks, skip=("id",)).alias("rest_ok"),
        "taxi_id",
        *_typed(base),
    )
    valid = F.col("reason").isNull()
    return locate_cells(
        typed, cells,
        x=F.when(valid, F.col("lon")), y=F.when(valid, F.col("lat")),
    )


def valid_samples(classified: DataFrame) -> DataFrame:
    """Samples of the lines that passed every rule."""
    return classified.where(F.col("reason").isNull()).select(*SAMPLE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: line id, delivery file, the line and the first failing rule."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")
