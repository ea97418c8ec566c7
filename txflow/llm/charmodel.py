"""Character n-gram model with interpolated modified Kneser-Ney smoothing.

Characters are mapped to 48 symbols: six classes and the most frequent characters of the
training text. N-gram counts come from all training texts. Spark adds them up and joins them, sharded by
n-gram: each with the totals of its context, and with the probability of its shorter
form. The result has at most ``48 ** 4`` entries of four bytes (21 MB) whatever was read, and tasks
hold it as one array.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.session import ship_by_value

SYMBOLS = 48
ORDER = 4
SPACE, NEWLINE, DIGIT, UPPER, LETTER, OTHER = range(6)
PLANE = 1 << 16
BATCH_CHARS = 1 << 20


@cache
def classes() -> np.ndarray:
    """The class of every character of the basic plane; the last entry serves all others."""
    kind = np.full(PLANE, OTHER, dtype=np.uint8)
    for i in range(PLANE):
        c = unicodedata.category(chr(i))
        kind[i] = UPPER if c == "Lu" else LETTER if c[0] == "L" else DIGIT if c[0] == "N" else SPACE if c[0] == "Z" else OTHER
    kind[[9, 11, 12, 13]], kind[10] = SPACE, NEWLINE
    return kind


def code_points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4"), PLANE - 1)


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts joined into one array of code points, each text after ``ORDER - 1`` line
    feeds: ``(first text, points, end of each text)``."""
    pad, lo = "\n" * (ORDER - 1), 0
    while lo < len(texts):
        hi, size = lo, 0
        while hi < len(texts) and (hi == lo or size < BATCH_CHARS):
            size += len(texts[hi] or "") + len(pad)
            hi += 1
        part = [t or "" for t in texts[lo:hi]]
        yield lo, code_points(pad + pad.join(part)), np.cumsum([len(t) + len(pad) for t in part])
        lo = hi


def grams(symbols: np.ndarray) -> np.ndarray:
    """The n-gram ending at each symbol but the first ``ORDER - 1``, as one number."""
    n = len(symbols) - ORDER + 1
    out = np.zeros(max(0, n), dtype=np.int32)
    for j in range(ORDER if n > 0 else 0):
        out = out * SYMBOLS + symbols[j : j + n]
    return out


@dataclass
class CharModel:
    symbol: np.ndarray  # Of every character of the basic plane.
    log_prob: np.ndarray  # Natural logarithm, by n-gram.

    def text_scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Sum of log probabilities and number of characters of each text."""
        total, size = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        for lo, points, ends in text_groups(texts):
            each = np.concatenate([[0.0], np.cumsum(self.log_prob[grams(self.symbol[points].astype(np.int32))], dtype=np.float64)])
            starts = np.concatenate([[0], ends[:-1]])
            first = np.minimum(starts, len(each) - 1)
            last = np.maximum(first, ends - ORDER + 1)
            total[lo : lo + len(ends)] = each[last] - each[first]
            size[lo : lo + len(ends)] = last - first
        return total, size


def _sums(batches, slots: int, numbers) -> Iterator[pa.RecordBatch]:
    total = np.zeros(slots, dtype=np.int64)
    for batch in batches:
        for _, points, ends in text_groups(batch.column(0).to_pylist()):
            total += np.bincount(numbers(points, ends), minlength=slots)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["gram", "n"])


def learn_symbols(texts: DataFrame) -> np.ndarray:
    """Classes, with symbols of their own for the most frequent characters that are not
    upper case, digits or white space."""
    counted = texts.mapInArrow(lambda b: _sums(b, PLANE, lambda points, ends: points), "gram long, n long")
    counted = counted.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    symbol = classes().copy()
    own = counted[np.isin(symbol[counted["gram"]], (LETTER, OTHER)) & (counted["gram"] < PLANE - 1)]
    own = own.sort_values(["n", "gram"], ascending=[False, True])["gram"].to_numpy()[: SYMBOLS - OTHER - 1]
    symbol[own] = np.arange(len(own)) + OTHER + 1
    return symbol


def train(texts: DataFrame) -> CharModel:
    """Fit the model to a table with one text column. Without text all n-grams are alike."""
    ship_by_value()
    symbol = learn_symbols(texts)

    def numbers(points, ends):
        g = grams(symbol[points].astype(np.int32))
        inside = np.ones(len(g), dtype=bool)
        for j in range(ORDER - 1):  # N-grams that start in one text and end in the padding of the next.
            at = ends - 1 - j
            inside[at[(at >= 0) & (at < len(g))]] = False
        return g[inside]

    counts = texts.mapInArrow(lambda b: _sums(b, SYMBOLS**ORDER, numbers), "gram long, n long")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    table = np.full(1, 1.0 / SYMBOLS)
    levels = [counts]
    for k in range(ORDER - 1, 0, -1):  # A shorter n-gram counts the symbols seen before it.
        levels.append(levels[-1].groupBy((F.col("gram") % SYMBOLS**k).alias("gram")).agg(F.count("*").alias("n")))
    for k, level in enumerate(reversed(levels), start=1):
        seen = {r["n"]: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
        y = seen.get(1, 0) / max(1, seen.get(1, 0) + 2 * seen.get(2, 0))
        cut = [0.0] + [min(j, max(0.1, j - (j + 1) * y * seen.get(j + 1, 0) / max(1, seen.get(j, 0)))) for j in (1, 2, 3)]
        discount = F.when(F.col("n") == 1, cut[1]).when(F.col("n") == 2, cut[2]).otherwise(cut[3])
        own = level.withColumn("context", F.floor(F.col("gram") / SYMBOLS)).withColumn("cut", discount)
        context = own.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        joined = own.join(context, "context").select(F.col("gram").cast("int"), ((F.col("n") - F.col("cut")) / F.col("total")).cast("float").alias("p")).toArrow()
        spare = np.ones(SYMBOLS ** (k - 1))
        rows = context.select("context", (F.col("freed") / F.col("total")).alias("spare")).toArrow()
        spare[rows["context"].to_numpy()] = rows["spare"].to_numpy()
        table = np.repeat(spare, SYMBOLS) * (np.tile(table, SYMBOLS) if k > 1 else table[0])
        table[joined["gram"].to_numpy()] += joined["p"].to_numpy()
    return CharModel(symbol, np.log(table).astype(np.float32))
