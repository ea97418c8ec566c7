"""Nearest neighbours by inner product along shifted space-filling curves.

1. Vectors are projected to a few dimensions and ordered along several Hilbert curves,
   each with its own projection and shift. Spark range-partitions every order, and each
   partition cuts it into blocks of neighbouring keys.
2. Every query is scored against its own block and the two beside it on each curve. The
   windows of all curves merge into one ranking, whose last score is what a further
   vector has to beat.
3. A block's centre and radius bound the inner products it can hold. Blocks of the first
   curve that may still hold a better vector are scored too, many queries against many blocks at a
   time. On clustered vectors few are left; on vectors spread evenly in many dimensions, where no
   curve keeps neighbours together, most are. The ranking is exact either way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txflow.llm.common import stored
from txflow.llm.vectors import matrix, usable_vectors
from txflow.session import shared_dir, ship_by_value

DIMENSIONS = 8
LEVELS = 7  # Bits of a curve coordinate.
BLOCK = 1024
GROUP = 16  # Blocks scored together.


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of points with integer coordinates below ``2**bits``
    (one row each; coordinates times bits at most 63)."""
    x = coords.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(t)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int, spread: float) -> np.ndarray:
    """Keys of vectors on one curve; ``spread`` is the usual size of a component."""
    rng = np.random.default_rng(100 + curve)
    axes, _ = np.linalg.qr(rng.standard_normal((vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))
    size = 1 << LEVELS
    cells = (vectors @ axes / spread + rng.random(axes.shape[1])) * size / 8 + size / 2
    return hilbert_keys(np.clip(cells, 0, size - 1), LEVELS)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> pd.DataFrame:
    """Up to ``k`` nearest of ``vectors`` for each query, none below its ``floor``. Scores
    are sums of products in double precision, taken the same way for every pair."""
    rough = queries @ vectors.T
    slack = 1e-9 * (1 + np.abs(rough).max(initial=0))
    rough[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        floor = np.maximum(floor, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k])
    q, v = np.nonzero((rough >= floor[:, None] - slack) & (rough > -np.inf))
    score = np.einsum("ij,ij->i", queries[q], vectors[v])
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": score, "q": q})
    found = found.sort_values(["q", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("q").cumcount() < k].drop(columns="q")


def nearest_vectors(
    rows: DataFrame, queries: str, k: int = 20, curves: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that the SQL condition ``queries`` picks, the ``k`` other vectors with the
    largest inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Ties go to
    the smaller ``vec_id``; fewer than ``k`` others are all returned.

    Vectors that are NULL, zero, of unusual length, or hold a NULL or non-finite component take no part,
    nor do rows with a NULL id. Rows that repeat an id are one candidate, with its best score.
    """
    ship_by_value()
    shared_dir(rows.sparkSession)
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks"), F.col(vector).alias("v"))
    rows = usable_vectors(rows.where("vec_id IS NOT NULL"), "v")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    spread = rows.agg(F.sqrt(F.avg(square / F.size("v")))).first()[0] or 1.0

    def place(batches):
        for batch in batches:
            v = matrix(batch.column("v")) if batch.num_rows else np.zeros((0, 1))
            for c in range(curves if batch.num_rows else 0):
                key = pa.array(curve_keys(v, c, spread))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), c, np.int32)), key, *batch.columns], names=["curve", "key", "vec_id", "asks", "v"])

    double = rows.withColumn("v", F.col("v").cast("array<double>"))
    ordered = double.mapInArrow(place, "curve int, key long, vec_id long, asks boolean, v array<double>")
    ordered = ordered.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")

    def cut(batches):
        """Blocks of one curve, in order."""
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            while held.num_rows:
                curve = held.column("curve").to_numpy()
                same = int(np.searchsorted(curve, curve[0], side="right"))
                if same < BLOCK and same == held.num_rows:
                    break
                yield held.slice(0, min(same, BLOCK))
                held = held.slice(min(same, BLOCK))
        if held is not None and held.num_rows:
            yield held

    def blocks(batches):
        before, group = None, None
        for n, part in enumerate(cut(batches)):
            group = part.column("vec_id")[0].as_py() if n % GROUP == 0 else group
            now = {"part": group, "curve": part.column("curve")[0].as_py(), "ids": part.column("vec_id").to_numpy(), "asks": part.column("asks").to_numpy(zero_copy_only=False), "v": matrix(part.column("v")), "hits": []}
            meet(now, now)
            if before is not None:
                if before["curve"] == now["curve"]:
                    meet(before, now)
                    meet(now, before)
                yield packed(before)
            before = now
        if before is not None:
            yield packed(before)

    def meet(asking, others):
        if asking["asks"].any():
            q = asking["v"][asking["asks"]]
            asking["hits"].append(best(q, asking["ids"][asking["asks"]], others["v"], others["ids"], k, np.full(len(q), -np.inf)))

    def packed(b):
        hits = pd.concat(b["hits"]) if b["hits"] else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        centre, first = b["v"].mean(axis=0), b["curve"] == 0
        row = {
            "curve": b["curve"], "part": b["part"], "block": int(b["ids"][0]), "ids": b["ids"].tobytes(), "v": b["v"].tobytes() if first else b"",
            "centre": centre.tolist(), "radius": float(np.sqrt(((b["v"] - centre) ** 2).sum(axis=1).max())),
            "queries": [{"query_id": int(i), "v": v.tolist()} for i, v in zip(b["ids"][b["asks"]], b["v"][b["asks"]])] if first else [],
            "hits": [{"query_id": int(q), "vec_id": int(i), "score": float(s)} for q, i, s in zip(hits["query_id"], hits["vec_id"], hits["score"])],
        }
        return pa.RecordBatch.from_pylist([row], schema=block_schema)

    wanted = "curve int, part long, block long, ids binary, v binary, centre array<double>, radius double, queries array<struct<query_id: long, v: array<double>>>, hits array<struct<query_id: long, vec_id: long, score: double>>"
    block_schema = to_arrow_schema(StructType.fromDDL(wanted))
    found = stored(ordered.mapInArrow(blocks, wanted), "curve_blocks")
    windows = found.select(F.explode("hits").alias("h")).select("h.*")
    windows = stored(ranked(windows, k), "window_hits")

    floors = windows.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    further = exact_rest(found.where("curve = 0"), floors, k)
    return ranked(windows.drop("rank").unionByName(further), k).select("query_id", "rank", "vec_id", "score")


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, each vector once, with their rank."""
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_rest(blocks: DataFrame, floors: DataFrame, k: int) -> DataFrame:
    """Vectors at or above their query's floor in every block whose bound reaches it.

    The queries of neighbouring blocks form a group. A group meets only blocks that may hold
    something better for one of its queries, and one matrix product scores both.
    """

    def gather(pdf: pd.DataFrame) -> pd.DataFrame:
        v = np.stack(pdf["v"])
        centre = v.mean(axis=0)
        return pd.DataFrame({
            "asking": pdf["part"].iloc[:1], "query_ids": [pdf["query_id"].to_numpy(np.int64).tobytes()], "floors": [pdf["floor"].to_numpy(np.float64).tobytes()],
            "q": [v.tobytes()], "q_centre": [centre.tolist()], "q_radius": [float(np.sqrt(((v - centre) ** 2).sum(axis=1).max()))],
            "q_norm": [float(np.sqrt((v**2).sum(axis=1).max()))], "q_floor": [float(pdf["floor"].min())],
        })

    def score(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        hits = []
        for a in asking.itertuples():
            ids, floor = np.frombuffer(a.query_ids, np.int64), np.frombuffer(a.floors, np.float64)
            q = np.frombuffer(a.q, np.float64).reshape(len(ids), -1)
            for b in others.itertuples():
                hits.append(best(q, ids, np.frombuffer(b.v, np.float64).reshape(-1, q.shape[1]), np.frombuffer(b.ids, np.int64), k, floor))
        found = pd.concat(hits) if hits else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found[found.groupby("query_id").cumcount() < k]

    asks = blocks.select("part", F.explode("queries").alias("q")).select("part", "q.*").join(floors, "query_id", "left")
    asks = asks.fillna(float("-inf"), ["floor"])
    groups = stored(
        asks.groupBy("part").applyInPandas(gather, "asking long, query_ids binary, floors binary, q binary, q_centre array<double>, q_radius double, q_norm double, q_floor double"),
        "query_groups",
    )
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    bound = dot("q_centre", "centre") + F.col("q_radius") * F.sqrt(dot("centre", "centre")) + F.col("q_norm") * F.col("radius")
    summary = groups.select("asking", "q_centre", "q_radius", "q_norm", "q_floor")
    pairs = blocks.select("part", "block", "centre", "radius").join(summary, bound * (1 + 1e-9) + 1e-9 >= F.col("q_floor")).select("asking", "part", "block").distinct().checkpoint()
    left = groups.join(pairs.select("asking", "part").distinct(), "asking").select("asking", "part", "query_ids", "floors", "q")
    right = blocks.select("block", "ids", "v").join(pairs, "block").select("asking", "part", "ids", "v")
    return left.groupBy("asking", "part").cogroup(right.groupBy("asking", "part")).applyInPandas(score, "query_id long, vec_id long, score double")
