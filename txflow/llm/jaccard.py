"""Exact Jaccard join of documents on their word shingles, as a metric-space join.

Jaccard distance is a metric, but two unrelated texts are at distance 1 from each
other and from any third text, so whole documents are useless as pivots: every
document would lie on every boundary. Single shingles serve as pivots instead.

1. Shingles are put in one global order, rare ones first. The order comes from a
   table of shared counts, which every task holds and which grows with the text; a collision
   in it costs time, never a link.
2. A document lies in the region of a pivot when it contains it. Two documents within
   distance ``1 - s`` miss at most a share ``1 - s`` of each other's shingles, so it is
   enough to place each in the regions of that share of its first shingles, and one
   more: its boundary window. Equal shingle sets enter as one.
3. In each region every document is compared with one centre, and with up to two that lie beside
   it in several regions. Most near copies meet there, and a group of any size costs a few comparisons each.
4. Each region is then joined again for the documents that are not connected to
   its centre, against all that are not yet connected to them. Pairs whose distances to the
   centre differ by more than ``1 - s`` fall to the triangle inequality.

Pairs that met by a chance shingle fall out by their profiles, 64 counters each, before any set is moved.

Every pair at or above the threshold is either compared or already connected, so
components are exact. All comparisons are exact set intersections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import connected_components, free_prefix, mix64, small_side, stored
from txflow.llm.shingles import shingle_sets
from txflow.session import shared_dir, ship_by_value

# The table of shared shingle counts has a slot for so many bytes of text, but at least 262,144 and
# at most 16 million (16 MB). Past that, rare shingles are told apart less well, and more chance pairs have to be compared.
SLOT_BYTES = 256
MIN_SLOTS = 1 << 18
MAX_SLOTS = 1 << 24
# Bits of the filter on compared sets (2 MB).
FILTER_BITS = 1 << 24
CHUNK = 1 << 14
# Counters of a set's profile: how many of its shingles hash to each.
PROFILE = 64


@dataclass(frozen=True)
class Similarity:
    """Link when ``den * intersection >= num * union``; shingles of ``words`` words."""

    words: int = 5
    num: int = 80
    den: int = 100

    def window(self, n: int) -> int:
        """How many of its first shingles place a set of ``n`` shingles in regions."""
        return n - (self.num * n + self.den - 1) // self.den + 1 if n else 0


def count_slots(docs: DataFrame, text: str) -> int:
    """Slots of the table of shingle counts, a power of two that grows with the text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(MAX_SLOTS, max(MIN_SLOTS, 1 << (size // SLOT_BYTES).bit_length()))


def shingle_levels(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """Rarity level of each slot, from the number of documents in which its shingles occur. Each task adds up its own
    table and sends it in chunks of one byte a slot, so it counts a slot up to 255 times."""
    slots = count_slots(docs, text)

    def count(batches):
        total = np.zeros(slots, dtype=np.int32)
        for batch in batches:
            for _, grams in shingle_sets(batch.column(0), words):
                np.add.at(total, (grams % np.uint64(slots)).astype(np.int64), np.int32(1))  # Of the same type: far faster.
        chunks = np.minimum(total, 255).astype(np.uint8).reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(used, pa.int32()), "counts": pa.array([chunks[i].tobytes() for i in used], pa.binary())})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK, dtype=np.int64)
        for raw in pdf["counts"]:
            total += np.frombuffer(raw, dtype=np.uint8)
        return pd.DataFrame({"chunk": pdf["chunk"].iloc[:1], "levels": [order_levels(total).astype(np.uint8).tobytes()]})

    parts = docs.select(text).mapInArrow(count, "chunk int, counts binary")
    total = np.zeros((slots // CHUNK, CHUNK), dtype=np.uint8)
    for row in parts.groupBy("chunk").applyInPandas(add, "chunk int, levels binary").toLocalIterator():
        total[row["chunk"]] = np.frombuffer(row["levels"], dtype=np.uint8)
    return total.reshape(-1)


def order_levels(counts: np.ndarray) -> np.ndarray:
    """Rarity level of each slot, four to an octave: the leading part of the order."""
    return np.minimum(255, np.round(4 * np.log2(1.0 + counts))).astype(np.uint64)


def set_id(grams: np.ndarray) -> int:
    """One 64-bit id for a shingle set."""
    with np.errstate(over="ignore"):
        x = mix64(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix64(np.array([x]))[0].astype(np.int64))


def document_sets(docs: DataFrame, doc_id: str, text: str, sim: Similarity, levels) -> DataFrame:
    """Per document: ``doc_id``, the id of its shingle set (``node``, NULL when empty), its
    size ``n``, its ``profile``, and the pivots whose regions it lies in. Copies of a set already
    seen by the task carry neither again."""

    def place(batches):
        level = levels.value
        seen: set[int] = set()
        for batch in batches:
            ids, nodes, sizes, pivots, profiles = batch.column(0), [], [], [], []
            for _, grams in shingle_sets(batch.column(1), sim.words):
                n = len(grams)
                node = set_id(grams) if n else None
                nodes.append(node)
                sizes.append(n)
                if not n or node in seen:
                    pivots.append(np.zeros(0, np.int64))
                    profiles.append(None)
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                keys = (level[(grams % np.uint64(len(level))).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                profiles.append(np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=PROFILE))
                p = sim.window(n)
                pivots.append(np.sort(np.partition(keys, p - 1)[:p]).astype(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in pivots])]).astype(np.int32)
            flat = np.concatenate([*pivots, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(profiles, pa.list_(pa.int32())), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int64()))],
                names=["doc_id", "node", "n", "profile", "pivots"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(place, "doc_id long, node long, n long, profile array<int>, pivots array<long>")


def region_members(sets: DataFrame, sim: Similarity) -> DataFrame:
    """Every region with two or more different sets: one row for each set but the centre, with the centre and the
    next smaller set (``beside``). Regions are read as a sorted stream, so none is held.

    The sets of a pivot are sorted by size, and a region ends where the next set is too large for a link with any before
    it. Most regions hold a ``single`` pair that met by chance; such a pair is dropped here if its places rule out a link.

    ``place`` packs a set's size and the pivot's position among its own.
    """
    rows = sets.where(F.size("pivots") > 0).select("node", "n", F.posexplode("pivots").alias("pos", "pivot"))
    rows = rows.select("pivot", "node", (F.shiftleft("n", 32) + F.col("pos")).alias("place"))

    def stream(batches):
        # The last row so far: pivot, node, place, its region, the region's centre and the centre's place.
        last = ()
        held = np.zeros((0, 6), dtype=np.int64)  # The last region's only row so far; more may follow.
        given = None  # The last region of which rows were given out.
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pivot, node, place = (np.concatenate([np.array(last[i : i + 1], dtype=np.int64), batch.column(i).to_numpy()]) for i in range(3))
            size = place >> 32
            first = np.ones(len(pivot), dtype=bool)
            first[1:] = (pivot[1:] != pivot[:-1]) | (size[:-1] * sim.den < size[1:] * sim.num)
            beside = np.roll(node, 1)
            again = ~first & (node == beside)
            at = np.maximum.accumulate(np.where(first, np.arange(len(pivot)), 0))
            region = mix64((pivot ^ size << 40).view(np.uint64)).view(np.int64)[at]
            centre, centre_place = node[at], place[at]
            if last:
                old = at == 0
                region[old], centre[old], centre_place[old] = last[3:]
            keep = ~again & (node != centre)
            keep[0] &= not last  # It came with the last batch.
            rows = np.concatenate([held, np.column_stack([region, node, place, centre, centre_place, beside])[keep]])
            single = np.ones(len(rows), dtype=bool)
            single[1:] &= rows[1:, 0] != rows[:-1, 0]
            single[:-1] &= rows[1:, 0] != rows[:-1, 0]
            if len(rows) and rows[0, 0] == given:
                single[0] = False
            last = (pivot[-1], node[-1], place[-1], region[-1], centre[-1], centre_place[-1])
            wait = len(rows) > 0 and single[-1]
            held = rows[-1:] if wait else rows[:0]
            if len(rows) > wait:
                given = rows[-1 - wait, 0]
            yield packed(rows[:-1] if wait else rows, single[:-1] if wait else single)
        yield packed(held, np.ones(len(held), dtype=bool))

    def packed(rows, single):
        n, pos = rows[:, [2, 4]] >> 32, rows[:, [2, 4]] & 0xFFFFFFFF
        fits = (n - pos).min(axis=1) * (sim.num + sim.den) >= n.sum(axis=1) * sim.num
        keep = ~single | fits
        return pa.RecordBatch.from_arrays([*[pa.array(rows[keep, i]) for i in range(6)], pa.array(single[keep])], names=["pivot", "node", "place", "centre", "centre_place", "beside", "single"])

    wanted = "pivot long, node long, place long, centre long, centre_place long, beside long, single boolean"
    return rows.repartition("pivot").sortWithinPartitions("pivot", "place", "node").mapInArrow(stream, wanted)


def central(members: DataFrame) -> DataFrame:
    """Give every region the centre that shares most pivots with most others: the copy with
    the fewest changes, to which the other copies of a group are closest."""
    own = members.select("pivot", F.col("centre").alias("node"), F.col("centre_place").alias("place")).distinct()
    rows = members.select("pivot", "node", "place").unionByName(own)
    sizes = rows.groupBy("pivot").agg(F.count("*").alias("size"))
    sized = rows.join(sizes, "pivot")
    shared = sized.groupBy("node").agg(F.sum("size").alias("shared"))
    best = sized.join(shared, "node").groupBy("pivot").agg(F.max(F.struct("shared", "node", "place")).alias("best"))
    placed = rows.join(best, "pivot").select("pivot", "node", "place", F.col("best.node").alias("centre"), F.col("best.place").alias("centre_place"))
    return placed.where("node <> centre")


def neighbours(members: DataFrame) -> DataFrame:
    """For each set the two that lie beside it in most regions, two at least: pairs ``node``, ``centre``. They connect
    most copies that are too far from the centre of their group, before all others of the region are tried."""
    beside = members.where("node <> beside").groupBy("node", "beside").agg(F.count("*").alias("shared")).where("shared > 1")
    ranked = beside.groupBy("node").agg(F.max(F.struct("shared", "beside")).alias("x"), F.max(F.struct("shared", -F.col("beside"))).alias("y"))
    return ranked.select("node", F.explode(F.array("x.beside", -F.col("y.col2"))).alias("centre")).distinct()


def may_link(a: str, b: str, sim: Similarity) -> F.Column:
    """Whether two sets that share a pivot at the given places can reach the threshold
    when it is the first that they share: what follows it bounds the intersection."""
    n = [F.shiftright(F.col(x), 32) for x in (a, b)]
    left = [x - F.col(p).bitwiseAND(0xFFFFFFFF) for x, p in zip(n, (a, b))]
    return F.least(*left) * (sim.num + sim.den) >= (n[0] + n[1]) * sim.num


def alike(pairs: DataFrame, nodes: DataFrame, sim: Similarity) -> DataFrame:
    """The pairs ``a``, ``b`` whose profiles allow the threshold, with one document of each set (``a_doc``,
    ``b_doc``). The smaller counters of two profiles add up to no less than the intersection, so
    no link is lost, while sets that share a pivot by chance fall out."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.coalesce("low", F.lit(0)).alias(f"{side}_doc"), F.col("profile").alias(f"{side}_profile")), side)
    add = lambda x: F.aggregate(x, F.lit(0), lambda s, c: s + c)
    both = add(F.zip_with("a_profile", "b_profile", lambda x, y: F.least(x, y)))
    total = add(F.col("a_profile")) + add(F.col("b_profile"))
    return pairs.where(both.cast("long") * (sim.num + sim.den) >= total.cast("long") * sim.num).select("a", "b", "a_doc", "b_doc").checkpoint()


def compare(docs: DataFrame, doc_id: str, text: str, pairs: DataFrame, sim: Similarity) -> DataFrame:
    """Exact ``inter`` and ``total`` (sum of the sizes) of the sets ``a`` and ``b`` of each pair.

    Only sets that occur in a pair leave their task, each from one of its documents: they are picked by a
    filter of fixed size, whose false positives the join removes.
    """
    spark = docs.sparkSession
    used = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a_doc").alias("doc")), F.struct(F.col("b").alias("node"), F.col("b_doc").alias("doc")))).alias("s"))
    slot = F.pmod(F.col("s.node").bitwiseXOR(F.col("s.doc")), F.lit(FILTER_BITS)).cast("int")
    words = used.select(F.shiftright(slot, 6).alias("w"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63)).alias("bit"))
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for row in words.groupBy("w").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[row["w"]] = row["bits"]
    wanted = spark.sparkContext.broadcast(bits)

    def pick(batches):
        chosen = np.unpackbits(wanted.value.view(np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            ids, nodes, sets, held = batch.column(0).to_pylist(), [], [], 0
            for i, grams in shingle_sets(batch.column(1), sim.words):
                node = set_id(grams) if len(grams) else None
                if node is None or not chosen[(node ^ (ids[i] or 0)) % FILTER_BITS]:
                    continue
                nodes.append(node)
                sets.append(grams.astype(np.int64))
                held += len(grams)
                if held > 1_000_000:
                    yield _set_batch(nodes, sets)
                    nodes, sets, held = [], [], 0
            yield _set_batch(nodes, sets)

    sets = stored(docs.select(F.col(doc_id).cast("long"), text).mapInArrow(pick, "node long, grams array<long>"), "compared_sets")
    left = pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
    both = left.join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
    sizes = both.select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("inter"), (F.size("x") + F.size("y")).cast("long").alias("total"))
    return sizes.distinct()  # A row that the table repeats sends its set again.


def _set_batch(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
    flat = np.concatenate([*sets, np.zeros(0, np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int64()))], names=["node", "grams"])


def jaccard_components(docs: DataFrame, sim: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its shingle set) and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself included.

    Documents without words, or with a NULL text, have no shingles and link with
    nothing. Rows that repeat a ``doc_id`` are separate documents. A document with a
    NULL ``doc_id`` links like any other but lends its group no id, so its component is
    NULL when nothing else is in it. Other columns are ignored; an empty table gives none.
    """
    ship_by_value()
    spark = docs.sparkSession
    shared_dir(spark)
    levels = spark.sparkContext.broadcast(shingle_levels(docs, text, sim.words))
    sets = stored(document_sets(docs, doc_id, text, sim, levels), "shingle_sets")
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("low"), F.max_by("profile", F.size("profile")).alias("profile"))
    nodes = stored(nodes, "shingle_set_nodes")
    regions = stored(region_members(sets, sim), "shingle_regions")
    members = stored(central(regions.where("NOT single")), "centred_regions")

    near = lambda df: df.where(F.col("inter") * (sim.num + sim.den) >= F.col("total") * sim.num)
    star = members.where(may_link("place", "centre_place", sim)).select("node", "centre").unionByName(regions.where("single").select("node", "centre"))
    star = star.unionByName(neighbours(regions.where("NOT single")))
    star = star.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    star = compare(docs, doc_id, text, alike(star, nodes, sim), sim).checkpoint()
    first = connected_components(near(star).select("a", "b"))

    group = lambda df, node, name: df.join(first.select(F.col("node").alias(node), F.col("component").alias(name)), node, "left").withColumn(name, F.coalesce(name, node))
    away = F.lit(1.0) - F.col("inter") / (F.col("total") - F.col("inter"))
    known = star.select(F.col("a").alias("node"), F.col("b").alias("centre"), away.alias("away"))
    known = known.unionByName(known.select(F.col("centre").alias("node"), F.col("node").alias("centre"), "away"))
    placed = group(group(members, "node", "own"), "centre", "main").join(known, ["node", "centre"], "left")
    rest = placed.where("own <> main").select("pivot", F.col("node").alias("b"), F.col("place").alias("b_place"), F.col("own").alias("b_own"), F.col("away").alias("b_away"))
    reach = 1.0 - sim.num / sim.den + 1e-9
    again = (
        placed.join(rest, "pivot")
        .where(F.col("own") != F.col("b_own"))
        .where((F.col("own") == F.col("main")) | (F.col("node") < F.col("b")))
        .where(may_link("place", "b_place", sim))
        .where(F.coalesce(F.abs(F.col("away") - F.col("b_away")) <= reach, F.lit(True)))
        .select(F.col("node").alias("a"), "b")
        .distinct()
    )
    links = near(star).select("a", "b").unionByName(near(compare(docs, doc_id, text, alike(again, nodes, sim), sim)).select("a", "b"))
    groups = connected_components(links)

    nodes = nodes.select("node", "low").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = nodes.join(lowest, "component").select("node", "component_id")
    out = sets.select("doc_id", "node", F.col("n").alias("n_shingles")).join(named, "node", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, sim: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest
    ``doc_id``. Documents without words, and rows with a NULL ``doc_id``, all stay.

    Rows are told apart by id and text: a row that repeats both goes, and one that shares only its id with a near copy stays.
    """
    row = f"{free_prefix(docs)}row"
    key = F.xxhash64(doc_id, text).alias(row)
    found = jaccard_components(docs.select(key, F.col(text).alias("text")), sim, row, "text").where("n_shingles > 0")
    ids = docs.where(F.col(doc_id).isNotNull()).groupBy(key).agg(F.min(doc_id).alias("id"), F.count("*").alias("rows"))
    found = stored(found.select(F.col("doc_id").alias(row), "component_id").distinct().join(ids, row), "near_copy_rows")
    first = found.groupBy("component_id").agg(F.min(F.struct("id", row)).alias("first"))
    gone = found.join(first, "component_id").where(F.col(row) != F.col(f"first.{row}")).select(row)
    kept = docs.withColumn(row, key).join(small_side(gone), row, "left_anti")
    repeated = small_side(found.where("rows > 1").select(row))
    once = kept.join(repeated, row, "left_anti")
    return once.unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row])).select(docs.columns)
