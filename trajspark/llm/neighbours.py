"""Approximate nearest neighbours by inner product on hierarchical small-world graphs.

Vectors are dealt to shards of bounded size. Each shard is a graph in layers, kept as flat arrays of neighbours: every
vector is in the lowest layer, few reach the upper ones, and a search walks from the top to the vectors that score
best. All shards answer every block of queries and the answers are merged.

One more coordinate gives all vectors of a shard the same length, so that the largest inner product is also the
nearest vector and links follow a true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajspark.llm.tables import settle

SHARD_ROWS = 16_384
# A block of queries travels with each shard's graph, so it holds as many rows; a walk takes a part of it at a time.
QUERY_ROWS = 16_384
WALK_ROWS = 2_048
LINKS = 16
# Candidates that a walk keeps on the upper layers; the next layer is entered at all of them.
UPPER_WIDTH = 48
# Further links of each point, to the nearest of FAR_PART random ones. They lead out of groups of near-equal vectors.
FAR_LINKS, FAR_PART = 4, 256
INDEX = "shard int, width int, ids binary, vectors binary, members array<binary>, links array<binary>"


def reverse(chosen: np.ndarray) -> np.ndarray:
    """For each point as many of those that chose it as it chose itself, padded with -1.

    Points that few others have chosen come first, or no search would reach them.
    """
    count, width = chosen.shape
    begin = np.repeat(np.arange(count, dtype=np.int32), width)
    end = chosen.ravel()
    popular = np.bincount(end[end >= 0], minlength=count)
    order = np.lexsort((popular[begin], end))
    begin, end = begin[order], end[order]
    rank = np.arange(len(end)) - np.searchsorted(end, end)
    back = np.full((count, width), -1, np.int32)
    fits = (rank < width) & (end >= 0)
    back[end[fits], rank[fits]] = begin[fits]
    return back


def link(points: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each point, padded with -1: those of its own choice, then points that chose it.

    A point takes ``links`` of its nearest candidates, first those nearer to it than to any one taken before, so that
    links lead in different directions, and FAR_LINKS from a random part of the others.
    """
    count = len(points)
    wide = min(2 * links, count - 1)
    close = min(links, max(wide, 0))
    far = min(FAR_LINKS, max(count - 1 - wide, 0))
    chosen = np.full((count, close + far), -1, np.int32)
    draw = np.random.default_rng(count)
    for start in range(0, count if wide > 0 else 0, 512):
        rows = np.arange(start, min(start + 512, count))
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
        own = np.take_along_axis(near, found, 1)
        between = np.einsum("qad,qbd->qab", points[found], points[found], optimize=True)
        taken = np.zeros(found.shape, bool)
        for n in range(wide):
            closest = np.where(taken[:, :n], between[:, n, :n], -np.inf).max(1, initial=-np.inf)
            taken[:, n] = own[:, n] > closest
        order = np.argsort(~taken, axis=1, kind="stable")[:, :close]
        chosen[rows, :close] = np.take_along_axis(found, order, 1)
        if far:
            np.put_along_axis(near, found, -np.inf, 1)
            part = draw.permutation(count)[: max(FAR_PART, far)]
            best = np.argpartition(-near[:, part], far - 1, axis=1)[:, :far]
            chosen[rows, close:] = np.where(np.isfinite(np.take_along_axis(near[:, part], best, 1)), part[best], -1)
    return np.concatenate([chosen, reverse(chosen[:, :close]), reverse(chosen[:, close:])], axis=1)


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, step: int = 4) -> np.ndarray:
    """For each query the ``width`` best points that a best-first walk from ``entries`` meets, padded with -1."""
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(points) + 1), bool)
    pool = np.full((count, width), -1, np.int64)
    pool[:, : entries.shape[1]] = entries[:, :width]
    seen[rows, pool] = True
    score = np.where(pool >= 0, np.einsum("qd,qpd->qp", queries, points[pool]), -np.inf)
    done = pool < 0
    while len(active := np.flatnonzero(~done.all(1))):
        mine = np.arange(len(active))[:, None]
        open_score = np.where(done[active], -np.inf, score[active])
        best = np.argpartition(-open_score, min(step, width - 1), axis=1)[:, :step]
        best_is_open = ~done[active][mine, best]
        done[active[:, None], best] = True
        around = np.where(best_is_open[..., None], links[pool[active[:, None], best]], -1).reshape(len(active), -1)
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[seen[active[:, None], around]] = -1
        seen[active[:, None], around] = True
        new = np.where(around >= 0, np.einsum("qd,qpd->qp", queries[active], points[around]), -np.inf)
        pool_all = np.concatenate([pool[active], around], 1)
        score_all = np.concatenate([score[active], new], 1)
        done_all = np.concatenate([done[active], around < 0], 1)
        keep = np.argpartition(-score_all, width - 1, axis=1)[:, :width]
        pool[active], score[active], done[active] = pool_all[mine, keep], score_all[mine, keep], done_all[mine, keep]
    return np.take_along_axis(pool, np.argsort(-score, axis=1, kind="stable"), 1)


def levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors as 32-bit floats with a last coordinate that makes them equally long."""
    squares = (vectors.astype(float) ** 2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def build_shard(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Ids, vectors, and the members and links of each layer, the lowest first.

    Rows that repeat an id count once. Of equal vectors only the ``copies`` smallest ids are kept: ties go to smaller
    ids, so no answer can hold another.
    """
    order = np.argsort(ids, kind="stable")
    ids, first = np.unique(ids[order], return_index=True)
    vectors = vectors[order][first]
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_vector = np.lexsort((ids, same.ravel()))
    sorted_same = same.ravel()[by_vector]
    kept = np.sort(by_vector[np.arange(len(ids)) - np.searchsorted(sorted_same, sorted_same) < copies])
    ids, vectors = ids[kept], vectors[kept]
    points = levelled(vectors)
    height = np.floor(-np.log(1 - np.random.default_rng(11).random(len(ids))) / np.log(LINKS)).astype(int)
    members = [np.flatnonzero(height >= layer).astype(np.int32) for layer in range(height.max(initial=0) + 1)]
    return ids, vectors, members, [link(points[x], LINKS) for x in members]


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, members: list[np.ndarray], links: list[np.ndarray],
    query_ids: np.ndarray, queries: np.ndarray, k: int, width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and exact score of up to ``k`` neighbours of each query, its own id left out."""
    points = levelled(vectors)
    wanted = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    entries = np.zeros((len(queries), 1), np.int64)
    for layer in reversed(range(len(members))):
        near = walk(points[members[layer]], links[layer], wanted, entries, width if layer == 0 else UPPER_WIDTH)
        if layer:
            found = members[layer][near]
            entries = np.where(near >= 0, np.searchsorted(members[layer - 1], found), -1)
    score = np.einsum("qd,qpd->qp", queries.astype(float), vectors[near].astype(float))
    score[(near < 0) | (ids[near] == query_ids[:, None])] = -np.inf
    order = np.lexsort((ids[near], -score), axis=1)[:, :k]
    found, score = np.take_along_axis(ids[near], order, 1), np.take_along_axis(score, order, 1)
    real = np.isfinite(score)
    return np.broadcast_to(query_ids[:, None], real.shape)[real], found[real], score[real]


def usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) that take part: no null id, and a vector of finite numbers that are not all zero."""
    vector = F.col("vector")
    fine = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(fine & F.col("id").isNotNull())


def number_type(rows: DataFrame) -> np.dtype:
    return np.dtype("<f8" if rows.schema["vector"].dataType.elementType.typeName() == "double" else "<f4")


def build_index(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its graph, written to the shared work folder.

    All usable vectors must have the same length. ``k`` is the most neighbours that will be asked for.
    """
    rows = usable(table, id_col, vector_col)
    shards = max(1, -(-rows.count() // shard_rows))
    dtype = number_type(rows)

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_list()).astype(dtype)
        ids, vectors, members, links = build_shard(group["id"].to_numpy(), vectors, k + 1)
        packed = [ids.tobytes(), vectors.tobytes(), [x.tobytes() for x in members], [x.tobytes() for x in links]]
        return pd.DataFrame([[key[0], vectors.shape[1], *packed]], columns=[x.split()[0] for x in INDEX.split(", ")])

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    return settle(rows.withColumn("shard", shard).groupBy("shard").applyInPandas(build, INDEX), "graph-index")


def search(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, width: int = 128) -> DataFrame:
    """The ``k`` nearest of every query row: query_id, rank (from 1), vec_id, score (inner product in double precision).

    Ties go to the smaller id; the query's own id is left out. ``width`` is how many candidates a walk keeps: more
    finds more of the true neighbours. Unusable queries and an empty index give no rows; queries that repeat an id
    count once.
    """
    rows = usable(queries, id_col, vector_col).dropDuplicates(["id"])
    dtype = number_type(rows)
    blocks = max(1, -(-rows.count() // QUERY_ROWS))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_list()).astype(dtype)
        return pd.DataFrame([[group["id"].to_numpy().tobytes(), vectors.tobytes()]], columns=["query_ids", "queries"])

    packed = rows.groupBy(F.pmod(F.xxhash64(F.lit("query"), "id"), F.lit(blocks))).applyInPandas(pack, "query_ids binary, queries binary")
    last = index.agg(F.max("shard")).first()[0] or 0
    work = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(index, "shard")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = {name: batch[name][n] for name in batch.schema.names}
                view = lambda x, kind: np.frombuffer(x.as_buffer(), kind)
                size = row["width"].as_py()
                links = [view(x, np.int32) for x in row["links"]]
                members = [view(x, np.int32) for x in row["members"]]
                links = [x.reshape(len(m), -1) for x, m in zip(links, members, strict=True)]
                ids, vectors = view(row["ids"], np.int64), view(row["vectors"], dtype).reshape(-1, size)
                query_ids, asked = view(row["query_ids"], np.int64), view(row["queries"], dtype).reshape(-1, size)
                for start in range(0, len(asked), WALK_ROWS):
                    part = slice(start, start + WALK_ROWS)
                    found = search_shard(ids, vectors, members, links, query_ids[part], asked[part], k, max(width, k + 1))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = work.mapInArrow(answer, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
