"""Mixing documents to target shares of domains, with soft membership.

A naive Bayes classifier over byte trigrams learns the domains from labelled documents and
gives every document a probability for each. A document read ``r`` times adds ``r`` times its tokens, spread by these
probabilities, to the domains' totals. Projected gradient descent finds non-negative rates whose totals meet
the targets in the least-squares sense.

The gradient is the same for all documents but for their probabilities, so a rate follows
from the list of past residuals, a few numbers each. An iteration is one sum over the
documents, and no table of rates is kept between iterations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import free_prefix, text_slices
from txflow.session import shared_dir, ship_by_value

SLOTS = 1 << 15
# The evidence of a longer text counts as that of so many bytes: mixed documents stay mixed.
STEADY_BYTES = 100
TOLERANCE = 1e-4
MAX_STEPS = 200


def trigram_slots(data: np.ndarray) -> np.ndarray:
    x = data.astype(np.uint32)
    return (((x[:-2] * np.uint32(0x9E3779B1) + x[1:-1]) * np.uint32(0x85EBCA6B) + x[2:]) * np.uint32(0xC2B2AE35)) >> np.uint32(17)


def learn_domains(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log probability of every trigram slot in each domain, from ``(text, domain)`` rows. The
    table has a fixed size; tasks add up their documents before anything is sent."""
    place = {d: i for i, d in enumerate(domains)}

    def count(batches):
        total = np.zeros(SLOTS * len(domains), dtype=np.int64)
        for batch in batches:
            own = np.array([place[d] for d in batch.column("domain").to_pylist()], dtype=np.int64)
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                if len(data) > 2:
                    of = np.repeat(own[lo:hi], np.diff(offsets))[:-2]
                    total += np.bincount(trigram_slots(data) * len(domains) + of, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["slot", "n"])

    rows = labelled.where(F.col("domain").isin(domains)).select("text", "domain").mapInArrow(count, "slot long, n long")
    sums = rows.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.full(SLOTS * len(domains), 0.5)
    total[sums["slot"].to_numpy(np.int64)] += sums["n"]
    total = total.reshape(SLOTS, len(domains))
    return np.log(total / total.sum(axis=0)).astype(np.float32)


def membership(text: str, table) -> Column:
    """``tokens`` (words between white space) of a text column, and its probability ``p`` for each domain."""

    @F.pandas_udf("struct<tokens: long, p: array<double>>")
    def classify(texts: pd.Series) -> pd.DataFrame:
        weight = table.value
        tokens, p = np.zeros(len(texts), dtype=np.int64), np.full((len(texts), weight.shape[1]), 1.0 / weight.shape[1])
        for lo, hi, data, offsets in text_slices(pa.array(texts, pa.string(), from_pandas=True)):
            if len(data) > 2:
                sums = np.zeros((len(data) - 1, weight.shape[1]))
                np.cumsum(weight[trigram_slots(data)], axis=0, dtype=np.float64, out=sums[1:])
                first = np.minimum(offsets[:-1], len(sums) - 1)
                last = np.maximum(first, np.minimum(offsets[1:] - 2, len(sums) - 1))
                size = np.maximum(last - first, 1)[:, None]
                log = (sums[last] - sums[first]) / size * np.minimum(size, STEADY_BYTES)
                p[lo:hi] = np.exp(log - log.max(axis=1, keepdims=True))
                p[lo:hi] /= p[lo:hi].sum(axis=1, keepdims=True)
            space = np.isin(data, (9, 10, 11, 12, 13, 32))
            start = ~space
            start[1:] &= space[:-1]
            edge = offsets[:-1][offsets[:-1] < len(data)]
            start[edge] = ~space[edge]
            each = np.concatenate([[0], np.cumsum(start)])
            tokens[lo:hi] = each[offsets[1:]] - each[offsets[:-1]]
        return pd.DataFrame({"tokens": tokens, "p": list(p)})

    # Spark copies a deterministic function into every later step that uses its result.
    return classify.asNondeterministic()(F.col(text))


def rate_column(p: str, steps: list[list[float]]) -> Column:
    """The rate that a document's probabilities ``p`` lead to after the given steps."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    dot = lambda h: F.aggregate(F.zip_with(p, h, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    return F.aggregate(history, F.lit(1.0), lambda r, h: F.greatest(F.lit(0.0), r + dot(h)))


def fit_steps(members: DataFrame, shares: list[float], total: float | None = None) -> list[list[float]]:
    """Gradient steps that bring the expected tokens of ``members`` (``tokens``, ``p``) to ``shares`` of
    ``total``; by default the smallest total for which no domain has to shrink. Domains
    without any tokens are left out and the other shares grow in proportion."""
    sums = lambda rate: np.array(members.agg(*[F.sum(rate * F.col("tokens") * F.get("p", F.lit(d))).alias(f"d{d}") for d in range(len(shares))]).first(), dtype=float)
    start = np.nan_to_num(sums(F.lit(1.0)))
    want = np.where(start > 0, shares, 0.0)
    if not want.sum():
        return []
    want = want / want.sum()
    used = want > 0
    want = want * (total if total is not None else (start[used] / want[used]).max())
    steps: list[list[float]] = []
    now = start
    while len(steps) < MAX_STEPS and np.abs(now - want)[used].max() > TOLERANCE * want.sum():
        steps.append(np.where(start > 0, (want - now) / np.maximum(start, 1e-300), 0.0).tolist())
        now = sums(rate_column("p", steps))
    return steps


def mix_to_targets(
    docs: DataFrame, targets: dict[str, float], labelled: DataFrame, text: str = "text", total: float | None = None, doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``tokens``, ``membership`` (probabilities in the order of ``targets``), ``rate``
    (how often to read the document on average) and ``copies`` (that rate rounded up or down by a hash of the id, so
    that copies add up to the rates). Columns with these names are replaced; all rows stay.

    ``targets`` maps each domain to its share of tokens; ``labelled`` has ``text`` and ``domain`` rows
    to learn from, and rows of other domains are ignored. A text of NULL or under three bytes belongs to all domains alike.
    """
    ship_by_value()
    shared_dir(docs.sparkSession)
    domains = list(targets)
    table = docs.sparkSession.sparkContext.broadcast(learn_domains(labelled, domains))
    m = free_prefix(docs) + "m"
    own = docs.select(*[c for c in docs.columns if c.lower() not in ("tokens", "membership", "rate", "copies")]).withColumn(m, membership(text, table))
    members = own.select(f"{m}.*").checkpoint()
    steps = fit_steps(members, [targets[d] for d in domains], total)
    out = own.withColumn("tokens", F.col(f"{m}.tokens")).withColumn("membership", F.col(f"{m}.p")).drop(m).withColumn("rate", rate_column("membership", steps))
    chance = F.pmod(F.xxhash64(doc_id, text), F.lit(1_000_003)) / 1_000_003
    return out.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
