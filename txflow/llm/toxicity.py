"""Toxicity scores that see through disguised spelling.

A disguised word is read as the output of a noisy channel: letters replaced by look-alike digits
and signs, stretched by repetition, or spread out with spaces and dots. All readings of such a
word form a lattice of characters; the Viterbi path through it under a character model of the
corpus (:mod:`txflow.llm.charmodel`) is the restored word. An ordinary word has one reading, itself.

Restored words and their beginnings are then weighed by how often they occur in toxic and in other
labelled documents, and a logistic function of a document's heaviest ones is its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.charmodel import ORDER, SYMBOLS, CharModel, train
from txflow.llm.common import small_side
from txflow.session import shared_dir, ship_by_value

# What a look-alike may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
REPLACED, REMOVED, STRETCHED = -1.0, -0.5, -1.0  # Log probabilities of the channel's steps.
LONGEST_WORD = 60  # Longer runs without a space are not words that somebody disguised.

SLOTS = 1 << 20  # Of the table of word weights (float32: 4 MB).
DOUBT = 3.0  # Documents' worth of doubt about a word's weight.
TOP = 6  # Heaviest features that make up a score.
CALIBRATION_DOCS = 20_000  # Labelled documents that fit the three numbers of the logistic function.
CACHED_WORDS = 500_000

_EDGE = re.compile(r"^[^\w$@!|+(€£]+|[^\w$@+€£]+$|[!|]+$")
_FILLING = re.compile(r"([^\w\s])\1+")
_ODD = re.compile(r"[\W\d_]|(.)\1\1")


def restore(word: str, model: CharModel) -> str:
    """The most likely letters behind ``word``, by Viterbi search."""
    start = (int(model.symbol[32]),) * (ORDER - 1)
    paths = {start: (0.0, "")}
    for run in re.finditer(r"(.)\1*", word):
        c, n = run[1], len(run[0])
        readings = [(c, 0.0)] if c.isalpha() else [(x, REPLACED) for x in LOOKALIKES.get(c, "")]
        outputs = [(x * k, cost * n + (0.0 if k == n else STRETCHED)) for x, cost in readings for k in {min(n, 2), 1}]
        if not c.isalnum():
            outputs.append(("", REMOVED * n))
        if not outputs:
            outputs = [(run[0], 0.0)]
        after: dict[tuple, tuple[float, str]] = {}
        for context, (score, text) in paths.items():
            for output, cost in outputs:
                s, ctx = score + cost, context
                for x in output:
                    code = int(model.symbol[min(ord(x), len(model.symbol) - 1)])
                    s += float(model.log_prob[((ctx[0] * SYMBOLS + ctx[1]) * SYMBOLS + ctx[2]) * SYMBOLS + code])
                    ctx = (*ctx[1:], code)
                if ctx not in after or s > after[ctx][0]:
                    after[ctx] = (s, text + output)
        paths = after
    return max(paths.values())[1]


def word_features(word: str, model: CharModel) -> tuple[int, ...]:
    """Slots of a word as written in a text: the restored word and its first 5 and 4 letters."""
    bare = _EDGE.sub("", _FILLING.sub(r"\1", word) if not word.isalpha() else word)
    if _ODD.search(bare) and len(bare) <= LONGEST_WORD and re.search(r"[^\W\d_]", bare):
        bare = restore(bare, model)
    if len(bare) < 3:
        return ()
    return tuple({crc32(x.encode("utf-8", "replace")) % SLOTS for x in (bare, "5" + bare[:5], "4" + bare[:4])})


def document_words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text; three or more single letters in a row also
    count as one word."""
    words = (text or "").lower().split()
    found = set(words)
    if sum(map((1).__eq__, map(len, words))) >= 3:
        run: list[str] = []
        for w in [*words, ""]:
            if len(w) == 1 and w.isalnum():
                run.append(w)
            else:
                if len(run) >= 3:
                    found.add("".join(run))
                run = []
    return found


def cached(compute: Callable[[str], object]) -> Callable[[str], object]:
    """``compute`` with a bounded memory of earlier words."""
    known: dict[str, object] = {}

    def get(word):
        value = known.get(word)
        if value is None:
            if len(known) >= CACHED_WORDS:
                known.clear()
            value = known[word] = compute(word)
        return value

    return get


def strongest(weights: np.ndarray) -> tuple[float, float]:
    """The heaviest weight, and the sum of the ``TOP`` heaviest."""
    best = np.sort(np.maximum(weights, 0))[::-1][:TOP]
    return (float(best[0]), float(best.sum())) if len(best) else (0.0, 0.0)


def log_odds(toxic: np.ndarray, other: np.ndarray, rate: float) -> np.ndarray:
    """How much a feature seen in so many toxic and other documents speaks for toxicity."""
    p = (toxic + DOUBT * rate) / (toxic + other + DOUBT)
    return np.log(p / (1 - p)) - np.log(rate / (1 - rate))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` and a constant, by Newton's method with a slight ridge."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, learned from the documents that
    ``labels`` marks 0 or 1 in ``toxic``.

    Only the text is looked at. A document without text scores what a document without toxic words does. Without labels of both kinds
    every score is 0. A document labelled more than once counts as its highest label.
    """
    ship_by_value()
    spark = docs.sparkSession
    shared_dir(spark)
    known = labels.where(F.col(toxic).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(toxic).cast("int").alias("y"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = rows.join(small_side(known), "doc_id").select("doc_id", "text", "y")
    language = train(marked.select("text"))
    letters = spark.sparkContext.broadcast((language.symbol, language.log_prob))

    def count(batches):
        model = CharModel(*letters.value)
        features = cached(lambda w: word_features(w, model))
        seen = np.zeros((2, SLOTS + 1), dtype=np.int32)
        for batch in batches:
            for t, y in zip(batch.column("text").to_pylist(), batch.column("y").to_pylist()):
                slots = set(chain.from_iterable(map(features, document_words(t))))
                seen[y, np.fromiter(slots, np.int64, len(slots))] += 1
                seen[y, SLOTS] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(seen[0, used], pa.int64()), pa.array(seen[1, used], pa.int64())], names=["slot", "other", "toxic"])

    counts = marked.mapInArrow(count, "slot long, other long, toxic long").groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, SLOTS + 1), dtype=np.int64)
    seen[:, counts["slot"].to_numpy()] = counts["other"].to_numpy(), counts["toxic"].to_numpy()
    if not seen[0, SLOTS] or not seen[1, SLOTS]:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    rate = seen[1, SLOTS] / seen[:, SLOTS].sum()
    tally = spark.sparkContext.broadcast(seen.astype(np.int32))
    share = min(1.0, CALIBRATION_DOCS / seen[:, SLOTS].sum())

    def examples(batches):
        """Each document weighed by the others only."""
        model = CharModel(*letters.value)
        features = cached(lambda w: word_features(w, model))
        for batch in batches:
            ys = batch.column("y").to_pylist()
            top = []
            for t, y in zip(batch.column("text").to_pylist(), ys):
                slots = np.unique(np.fromiter(chain.from_iterable(map(features, document_words(t))), np.int64))
                top.append(strongest(log_odds(tally.value[1, slots] - y, tally.value[0, slots] - (1 - y), rate)))
            one, all_ = zip(*top) if top else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.float64()), pa.array(all_, pa.float64()), pa.array(ys, pa.int32())], names=["one", "all", "y"])

    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = picked.mapInArrow(examples, "one double, all double, y int").toPandas()
    curve = fit_logistic(sample[["one", "all"]].to_numpy(), sample["y"].to_numpy(float))
    weights = spark.sparkContext.broadcast(log_odds(seen[1, :SLOTS], seen[0, :SLOTS], rate).astype(np.float32))

    def score(batches):
        model, weight = CharModel(*letters.value), weights.value
        heavy = cached(lambda w: tuple(s for s in word_features(w, model) if weight[s] > 0.5))
        for batch in batches:
            out = []
            for t in batch.column("text").to_pylist():
                slots = set(chain.from_iterable(map(heavy, document_words(t))))
                one, all_ = strongest(weight[np.fromiter(slots, np.int64, len(slots))])
                out.append(1 / (1 + np.exp(-np.clip(curve[0] * one + curve[1] * all_ + curve[2], -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.float64())], names=["doc_id", "score"])

    return rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(score, "doc_id long, score double")
