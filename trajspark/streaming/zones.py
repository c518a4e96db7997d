"""Events of taxis that enter or leave watched windows of space and time, found in a stream of positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trajspark.operators.inside import boxes_inside
from trajspark.streaming.files import run

EVENTS = "window_id bigint, taxi_id bigint, msg_id bigint, t bigint, kind string"
STEPS = "taxi_id bigint, msg_id bigint, t bigint, lo double, la double, last_t bigint, last_lo double, last_la double"
LAST = ["t", "lo", "la"]


def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of one taxi that are newer than all before them, each next to the last such message.

    ``state`` keeps that last one between micro-batches. Within a batch messages are taken by id.
    """
    rows = pd.concat(list(parts)).sort_values(["msg_id", "t"])
    last = state.get if state.exists else (None, None, None)
    newest = np.maximum.accumulate(rows["t"].to_numpy())
    newer = np.append(True, newest[1:] > newest[:-1])
    if last[0] is not None:
        newer &= newest > last[0]
    rows = rows[newer]
    if len(rows):
        for name, before in zip(LAST, last, strict=True):
            shifted = [before, *rows[name].iloc[:-1].tolist()]
            rows[f"last_{name}"] = pd.array(shifted, "Int64" if name == "t" else "Float64")
        state.update(tuple(rows[name].iloc[-1].item() for name in LAST))
        yield rows


def crossings(steps: DataFrame, windows: DataFrame) -> DataFrame:
    """An event for each window that holds just one of a message and the one before it.

    Windows are half-open in space and closed in time.
    """
    place = lambda prefix, kind, other: steps.where(f"{prefix}t is not null").select(
        "taxi_id", "msg_id", F.col("t").alias("at"), F.lit(kind).alias("kind"), *(F.col(f"{prefix}lo").alias(c) for c in ("x1", "x2")),
        *(F.col(f"{prefix}la").alias(c) for c in ("y1", "y2")), *(F.col(f"{prefix}t").alias(c) for c in ("t1", "t2")),
        F.col(f"{prefix}lo").alias("lo"), F.col(f"{prefix}la").alias("la"), *(F.col(f"{other}{c}").alias(f"other_{c}") for c in LAST))
    names = {"x1": "west", "y1": "south", "x2": "east", "y2": "north", "t1": "since", "t2": "until"}
    edges = windows.select("window_id", *names, *(F.col(c).alias(name) for c, name in names.items()))
    inside = boxes_inside(edges, place("", "enter", "last_").unionByName(place("last_", "leave", ""))).where("lo < east and la < north")
    # the message on the other side of the step is judged on the spot: no row for a window that holds both
    both = F.expr("other_lo >= west and other_lo < east and other_la >= south and other_la < north and other_t between since and until")
    return inside.where(~F.coalesce(both, F.lit(False))).select("window_id", "taxi_id", "msg_id", F.col("at").alias("t"), "kind")


def zone_events(messages: DataFrame, windows: DataFrame, out: str) -> DataFrame:
    """All events so far of a stream of ``messages`` (taxi_id, msg_id, t, lo, la), kept under ``out``.

    Spark keeps each taxi's last message as state. After a stop the next run goes on from there, and a micro-batch that is
    run again writes its events anew, so none is lost or repeated.
    """
    doubles = messages.select("taxi_id", "msg_id", "t", *(F.col(c).cast("double").alias(c) for c in ("lo", "la")))
    steps = doubles.groupBy("taxi_id").applyInPandasWithState(
        follow, STEPS, "t bigint, lo double, la double", "append", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/steps/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        found = crossings(batch.sparkSession.read.schema(STEPS).parquet(path), windows)
        found.write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")

    run(steps.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint"))
    return messages.sparkSession.read.schema(EVENTS).parquet(f"{out}/events").drop("batch_id")
