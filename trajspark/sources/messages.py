"""Legacy stream messages: ``t TAB taxi_id,lon,lat,speed``.

Valid messages have exactly one tab, an integer time left of it and exactly
four comma fields right of it (integer id, decimal lon and lat, integer
speed), with no spaces or letters.  Positions are narrowed to 32-bit floats
as the message format stores them; the cell is located on those values.
The region key is the packed split key (cell << 32 | taxi mod 7), or the
unlocated key when no cell holds the point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.functions.keys import region_key
from trajspark.operators.locate import locate_cells
from trajspark.session import spread_narrow

_INT = r"-?[0-9]+"
_DEC = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
MESSAGE_PATTERN = f"^({_INT})\t({_INT}),({_DEC}),({_DEC}),({_INT})\\z"

MESSAGE_COLUMNS = ("msg_id", "received_at", "t", "taxi_id", "lo", "la", "s", "cell_id", "region")


def classify_messages(msgs: DataFrame, cells: DataFrame) -> DataFrame:
    """All messages with ``valid`` and, for valid ones, the typed, located fields."""
    line = F.coalesce(F.col("line"), F.lit(""))
    halves = F.split(line, "\t", 2)
    fields = F.split(F.get(halves, 1), ",", -1)

    # Fields are cut without the pattern guard; rows failing the pattern are
    # marked invalid below and their typed values are never used.
    def part(i: int):
        return F.get(halves, 0) if i == 0 else F.get(fields, i - 1)

    typed = spread_narrow(msgs).select(
        "msg_id", "received_at", "line",
        part(0).try_cast("bigint").alias("t"),
        part(1).try_cast("bigint").alias("taxi_id"),
        part(2).try_cast("double").cast("float").alias("lo"),
        part(3).try_cast("double").cast("float").alias("la"),
        part(4).try_cast("int").alias("s"),
    )
    typed_ok = F.lit(True)
    for c in ("t", "taxi_id", "lo", "la", "s"):
        typed_ok = typed_ok & F.col(c).isNotNull()
    typed = typed.withColumn("valid", F.coalesce(line.rlike(MESSAGE_PATTERN) & typed_ok, F.lit(False)))
    located = locate_cells(typed, cells, x=F.col("lo").cast("double"), y=F.col("la").cast("double"))
    return located.withColumn("region", region_key("cell_id", "taxi_id", 7))


def valid_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("valid")).select(*MESSAGE_COLUMNS)


def malformed_messages(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("valid")).select("msg_id", "received_at", "line")
