"""Best-fit packing of documents into training sequences that keep apart what belongs apart.

Documents are dealt at random to shards of bounded size, each packed by one task, longest
first. A shard keeps its open bins in order of free space, each with one bitmap for the sources
in it and one for its duplicate clusters. The search starts at the tightest bin that a document
fits and goes on to the next larger until none of them conflicts; a new bin is opened when no bin is compatible.

Only ids and lengths are shuffled. A source or cluster that holds a third of all documents is
spread over all shards.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.session import ship_by_value

CAPACITY = 2048
SHARD_DOCS = 4096


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(bin, start)`` for every document; lengths must be from 1 to ``capacity`` and are best
    given in falling order. No bin holds one source or one cluster twice; -1 conflicts with nothing."""
    free: list[tuple[int, int]] = []  # (space left, bin), sorted
    in_bin: list[list[int]] = []  # bitmaps of sources and clusters
    out = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(free, (length, -1))
        while at < len(free) and (in_bin[free[at][1]][0] & s or in_bin[free[at][1]][1] & c):
            at += 1
        if at < len(free):
            left, b = free.pop(at)
        else:
            left, b = capacity, len(in_bin)
            in_bin.append([0, 0])
        in_bin[b][0] |= s
        in_bin[b][1] |= c
        if left > length:
            insort(free, (left - length, b))
        out.append((b, capacity - left))
    return out


def _codes(values: pd.Series, free: pd.Series) -> list[int]:
    """Small codes for the values that occur more than once; -1 for all others and where ``free``."""
    codes = np.where(free, -1, pd.factorize(values)[0])
    often = np.bincount(codes[codes >= 0], minlength=1) > 1
    renamed = np.append(np.where(often, np.cumsum(often) - 1, -1), -1)
    return renamed[codes].tolist()


def spread_sources(source: pd.Series, bins: int) -> np.ndarray:
    """Split each source with more documents than half of ``bins`` can take one by one into as few
    parts as will do: a bin holds one document of each part, and the rest leaves room for others."""
    group = source.groupby(source)
    parts = -(-2 * group.transform("size") // max(1, bins))
    return pd.factorize(pd.MultiIndex.from_arrays([source, group.cumcount() % parts]))[0]


def pack_documents(rows: DataFrame, doc_id: str = "doc_id", length: str = "length", source: str = "source", cluster: str = "cluster", capacity: int = CAPACITY) -> DataFrame:
    """Place every document in sequences of ``capacity`` tokens: ``doc_id``, ``piece_start`` and
    ``piece_length`` (the tokens of the document that the row places), ``bin`` and ``bin_start``.

    No sequence holds two documents of a cluster, nor of a source unless the source has more documents than half of the
    sequences could take. A document longer than a sequence fills whole ones, and only its rest is packed. One without
    tokens (zero or NULL ``length``) comes back with a NULL ``bin``. Rows that repeat an id are separate documents; a
    NULL source or cluster conflicts with nothing.
    """
    ship_by_value()
    rows = rows.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"), F.xxhash64(source).alias("source"), F.col(source).isNull().alias("free_source"), F.xxhash64(cluster).alias("cluster"), F.col(cluster).isNull().alias("free_cluster"))
    shards = max(1, -(-rows.count() // SHARD_DOCS))
    copies = rows.where("length > 0").groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    dealt = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "copy"), F.lit(shards)))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
        shard = int(pdf["shard"].iloc[0])
        whole, rest = pdf["length"] // capacity, pdf["length"] % capacity
        pieces = pdf.loc[pdf.index.repeat(whole), ["doc_id"]]
        pieces["piece_start"] = pieces.groupby(level=0).cumcount() * capacity
        pieces = pieces.assign(piece_length=capacity, bin=np.arange(len(pieces)), bin_start=0)
        part = pdf[rest > 0].assign(rest=rest).sort_values("rest", ascending=False, kind="stable")
        part["source"] = spread_sources(part["source"], -(-int(part["rest"].sum()) // capacity))
        sources, clusters = (_codes(part[c], part[f]) for c, f in (("source", "free_source"), ("cluster", "free_cluster")))
        placed = best_fit(part["rest"].tolist(), sources, clusters, capacity)
        packed = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "piece_start": (part["length"] - part["rest"]).to_numpy(), "piece_length": part["rest"].to_numpy(), "bin": [len(pieces) + b for b, _ in placed], "bin_start": [s for _, s in placed]})
        out = pd.concat([pieces, packed], ignore_index=True)
        out["bin"] = out["bin"].astype("int64") + (shard << 32)
        return out

    packed = dealt.groupBy("shard").applyInPandas(pack, "doc_id long, piece_start long, piece_length long, bin long, bin_start long")
    none = F.lit(None).cast("long")
    empty = rows.where("length <= 0").select("doc_id", F.lit(0).cast("long").alias("piece_start"), F.lit(0).cast("long").alias("piece_length"), none.alias("bin"), none.alias("bin_start"))
    return packed.unionByName(empty)
