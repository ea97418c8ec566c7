"""Near copies among embeddings by sorted projection passes.

Each pass gives every vector a word of random sign bits, one for each of some random
directions, and puts equal words of a label next to each other in lexicographic order.
Vectors in one run of equal words are compared in windows of bounded size. Two vectors at an angle
``t`` agree in one bit with probability ``1 - t / pi``; word length and number of passes
follow from the number of vectors, so that chance neighbours stay few at any size and a
pair right at the threshold escapes all passes once in a million.

Equal vectors enter as one with a weight. A run longer than a window is cut into tiles
and every pair of tiles is compared by some task, so no link is given up. A link is
counted in the first pass that shows it, without listing pairs: tasks return
sums per vector and one edge per vector for the components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from txflow.llm.common import connected_components, local_components, stored
from txflow.llm.vectors import matrix, usable, usable_vectors
from txflow.session import shared_dir, ship_by_value

TILE = 1024
MISSED = 1e-6


def plan_passes(n: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits per word and passes for ``n`` vectors."""
    bits = max(8, math.ceil(math.log2(max(2, n))) + 1)
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-agree))


def sign_words(vectors: np.ndarray, bits: int, passes: int) -> np.ndarray:
    """One integer of ``bits`` random sign bits per vector and pass."""
    rng = np.random.default_rng(11)
    words = np.empty((len(vectors), passes), dtype=np.int64)
    place = 1 << np.arange(bits, dtype=np.int64)
    for p in range(passes):
        words[:, p] = (vectors @ rng.standard_normal((vectors.shape[1], bits)) > 0) @ place
    return words


def _compare(own: np.ndarray, label: np.ndarray, weight: np.ndarray, unit: np.ndarray, words: np.ndarray, turn: int, cosine: float, crossed: bool):
    """Links within a tile, or between two tiles: added weights per row, and the lowest
    row that each is connected to."""
    near = np.triu(unit @ unit.T >= cosine, 1) & (label[:, None] == label)
    if crossed:
        near &= own[:, None] != own
    a, b = np.nonzero(near)
    for lo in range(0, len(a), 1 << 16):
        x, y = a[lo : lo + (1 << 16)], b[lo : lo + (1 << 16)]
        near[x, y] = ~(words[x, :turn] == words[y, :turn]).any(axis=1)
    a, b = np.nonzero(near)
    links = np.bincount(a, weight[b], len(own)) + np.bincount(b, weight[a], len(own))
    return links, local_components(a, b, len(own))


def near_vector_components(
    rows: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other rows of its label at or above
    ``cosine``), ``component_id`` (smallest ``vec_id`` reachable over links, itself
    included) and ``kept`` (whether that is its own).

    Rows link with nothing when the label is NULL or the vector is NULL, zero, of unusual
    length, or holds a NULL or non-finite component. Repeated rows are separate vectors.
    A NULL ``vec_id`` never names a component. Other columns are ignored.
    """
    ship_by_value()
    shared_dir(rows.sparkSession)
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.transform(vector, lambda x: x + F.lit(0.0).cast("float")).alias("v"))
    used = usable_vectors(rows.where("label IS NOT NULL"), "v").withColumn("node", F.xxhash64("label", "v"))
    distinct = used.groupBy("node", "label", "v").agg(F.count("*").alias("weight"), F.min("vec_id").alias("low"))
    distinct = stored(distinct, "distinct_vectors")
    bits, passes = plan_passes(distinct.count(), cosine)

    def hashed(batches):
        for batch in batches:
            words = sign_words(matrix(batch.column("v")), bits, passes) if batch.num_rows else np.zeros((0, passes), np.int64)
            ends = pa.array(np.arange(len(words) + 1, dtype=np.int32) * passes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(words.reshape(-1)))], names=[*batch.schema.names, "words"])

    base = distinct.select("node", F.xxhash64("label").alias("label"), "weight", "v")
    base = stored(base.mapInArrow(hashed, StructType([*base.schema.fields, StructField("words", ArrayType(LongType()))])), "vector_words")
    placed = base.select("node", "label", F.posexplode("words").alias("turn", "word")).select("node", "turn", F.xxhash64("label", "turn", "word").alias("run"))
    runs = placed.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), tiles).cast("int")
    shared = placed.join(runs, "run").select("run", "turn", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    shared = shared.select("run", "turn", "node", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(base, "node")

    def windows(batches):
        rest = None
        for batch in batches:
            rest = pa.concat_batches([rest, batch]) if rest is not None else batch
            if rest.num_rows:
                key = np.stack([rest.column(c).to_numpy() for c in ("run", "i", "j")])
                cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
                if len(cuts):
                    yield compare_runs(rest.slice(0, int(cuts[-1])), [0, *cuts])
                    rest = rest.slice(int(cuts[-1]))
        if rest is not None and rest.num_rows:
            yield compare_runs(rest, [0, rest.num_rows])

    def compare_runs(batch, cuts):
        node, label, weight, own, turn, i, j = (batch.column(c).to_numpy() for c in ("node", "label", "weight", "own", "turn", "i", "j"))
        v, words = matrix(batch.column("v")), batch.column("words").flatten().to_numpy().reshape(batch.num_rows, -1)
        unit = v / np.linalg.norm(v, axis=1, keepdims=True)
        links, root = np.zeros(len(node)), node.copy()
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if hi - lo > 1:
                s = slice(lo, hi)
                links[s], low = _compare(own[s], label[s], weight[s], unit[s], words[s], int(turn[lo]), cosine, i[lo] != j[lo])
                root[s] = node[s][low]
        keep = links > 0
        return pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(root[keep]), pa.array(links[keep].astype(np.int64))], names=["node", "root", "links"])

    found = shared.select("run", "i", "j", "turn", "own", "node", "label", "weight", "v", "words")
    found = found.repartition("run", "i", "j").sortWithinPartitions("run", "i", "j").mapInArrow(windows, "node long, root long, links long")
    found = stored(found, "vector_links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.select("node", "weight", "low").join(groups, "node", "left").join(sums, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    nodes = nodes.join(lowest, "component").select("node", "component_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    named = used.select("vec_id", "node").join(nodes, "node").select("vec_id", "n_links", "component_id")
    length = distinct.select(F.size("v").alias("d")).first()
    aside = rows.where(~(usable("v") & F.col("label").isNotNull() & (F.size("v") == (length["d"] if length else -2))))
    alone = aside.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
