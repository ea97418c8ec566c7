"""Word bigram model with interpolated Kneser-Ney smoothing, kept and applied as Spark tables.

The model grows with its training text, so no task or driver holds it. The log probability of a
text is written as a sum over its distinct words and word pairs:

* each word as if it were unknown: the share of new words, and its spelling under a character
  model (:mod:`txflow.llm.charmodel`), both known where the text is read;
* for each word the model knows, a correction, and what a word after it pays for being new there;
* for each pair the model knows, a correction.

So one join of the counted words and pairs of every text with the table of corrections, and one sum
by text, give exact probabilities. The corrections of the most frequent entries are broadcast and added where
the text is read: they are most of a text, and no task gets all rows of a common word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.charmodel import ORDER, CharModel
from txflow.llm.charmodel import train as train_letters
from txflow.llm.common import small_side, stored
from txflow.session import ship_by_value

WORD = r"\w+|[^\w\s]+"
# Stands before the first word of a text and after the last one.
EDGE = "\n"
# Entries whose corrections are broadcast (1.5 MB).
FREQUENT = 1 << 17
BATCH_CHARS = 1 << 21
# Known words are joined by broadcast up to this number. The driver builds two tables of them, some 100 bytes a word.
BROADCAST_WORDS = 1 << 18
# Texts are scored in so many parts, one after the other: the words and pairs of one part are on disk at a time.
PARTS = 3


def batch_words(texts: list[str | None], letters: CharModel) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts as ``(first text, words, spelling, ends)``: the hash and log probability of spelling
    of each word, every text closed by ``EDGE``, and where each text ends."""
    find, lo = re.compile(WORD).findall, 0
    while lo < len(texts):
        hi, size = lo, 0
        while hi < len(texts) and (hi == lo or size < BATCH_CHARS):
            size += len(texts[hi] or "")
            hi += 1
        found = [[*find((t or "").lower()), EDGE] for t in texts[lo:hi]]
        at, distinct = pd.factorize(np.array(list(chain.from_iterable(found)), dtype=object))
        hashes = pd.util.hash_array(distinct, categorize=False)
        spelling = letters.text_scores([w if w == EDGE else w + " " for w in distinct])[0]
        yield lo, hashes[at], spelling[at], np.cumsum([len(f) for f in found])
        lo = hi


def pairs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, ``EDGE`` before the first of a text, and the hash of both."""
    before = np.roll(words, 1)
    before[np.concatenate([[0], ends[:-1]])] = words[-1]
    return before, (before << np.uint64(1)) ^ words


@dataclass
class WordModel:
    letters: CharModel
    new_word: float  # Log probability that a word is new, whatever stands before it.
    corrections: DataFrame  # entry (hash of a word or pair), weight, n (how often it was read)


def discounts(counts: DataFrame) -> F.Column:
    """What modified Kneser-Ney smoothing takes off a count ``n``."""
    seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    y = seen.get(1, 0) / max(1, seen.get(1, 0) + 2 * seen.get(2, 0))
    cut = [min(j - 0.1, max(0.1, j - (j + 1) * y * seen.get(j + 1, 0) / max(1, seen.get(j, 0)))) for j in (1, 2, 3)]
    return F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])


def train(texts: DataFrame) -> WordModel:
    """Fit the model to a table with one text column."""
    ship_by_value()
    words = F.regexp_extract_all(F.lower(texts.columns[0]), F.lit("(?U)" + WORD), F.lit(0))
    letters = train_letters(texts.select(F.array_join(words, " " + "\n" * (ORDER - 1)).alias("text")))
    shared = texts.sparkSession.sparkContext.broadcast((letters.symbol, letters.log_prob))

    def count(batches):
        model = CharModel(*shared.value)
        for batch in batches:
            for _, word, spelling, ends in batch_words(batch.column(0).to_pylist(), model):
                before, both = pairs(word, ends)
                _, at, n = np.unique(both, return_index=True, return_counts=True)
                again = np.ones(len(at), dtype=bool)  # One row of each word tells its spelling.
                again[np.unique(word[at], return_index=True)[1]] = False
                columns = [pa.array(before[at].view(np.int64)), pa.array(word[at].view(np.int64)), pa.array(spelling[at].astype(np.float32), mask=again), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["before", "word", "spelling", "n"])

    found = texts.mapInArrow(count, "before long, word long, spelling float, n long").groupBy("before", "word")
    both = stored(found.agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n")), "word_pairs")
    entry = F.call_function("shiftleft", "before", F.lit(1)).bitwiseXOR(F.col("word")).alias("entry")  # As in `pairs`.
    both = both.withColumn("cut", discounts(both))
    # A word counts by how many different words stand before it, and a new one by its spelling.
    known = both.groupBy("word").agg(F.count("*").alias("n"), F.min("spelling").alias("spelling"), F.sum("n").alias("read"))
    known = stored(known, "words")
    known = known.withColumn("cut", discounts(known))
    total, freed = known.agg(F.sum("n"), F.sum("cut")).first()
    if not total:
        return WordModel(letters, 0.0, both.select(entry, F.lit(0.0).cast("float").alias("weight"), "n"))
    share = freed / total
    alone = F.log((F.col("n") - F.col("cut")) / total + share * F.exp("spelling"))
    after = both.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("total"), F.log(F.sum("cut") / F.sum("n")).alias("spare"))
    known = known.select("word", "spelling", "read", alone.alias("alone")).join(after, "word")
    known = stored(known, "known_words")
    single = known.select(F.col("word").alias("entry"), (F.col("alone") - float(np.log(share)) - F.col("spelling") + F.col("spare")).alias("weight"), F.col("read").alias("n"))
    # There are far fewer words than pairs. While they are few enough to broadcast, the pairs need no shuffle here.
    joined = both.select("before", "word", "n", "cut").join(small_side(known.select("word", "alone"), BROADCAST_WORDS), "word")
    joined = joined.join(small_side(known.select(F.col("word").alias("before"), "total", "spare"), BROADCAST_WORDS), "before")
    backed = F.col("spare") + F.col("alone")
    double = joined.select(entry, (F.log((F.col("n") - F.col("cut")) / F.col("total") + F.exp(backed)) - backed).alias("weight"), "n")
    return WordModel(letters, float(np.log(share)), stored(single.unionByName(double).withColumn("weight", F.col("weight").cast("float")), "corrections"))


def repeated_share(words: np.ndarray, both: np.ndarray) -> float:
    """Share of a text's words that only repeat the word before, or the text's most frequent pair, whichever
    is more. A short text counts as if it had 20 more words."""
    again = max(int((words[1:] == words[:-1]).sum()), int(np.unique(both, return_counts=True)[1].max()) - 1)
    return again / (len(words) + 20)


def most_frequent(corrections: DataFrame, most: int = FREQUENT) -> pa.Table:
    """``entry`` and ``weight`` of the most frequent entries, at most so many, in order of ``entry``.

    The cut-off comes from a small histogram of how often entries were read, so nothing else leaves the executors."""
    step = F.floor(F.log2("n") * 16).cast("int")
    least, total = None, 0
    for r in corrections.groupBy(step.alias("step")).count().sort(F.desc("step")).collect():
        total += r["count"]
        if total > most:
            break
        least = r["step"]
    chosen = corrections.where(F.lit(False) if least is None else step >= least)
    return chosen.select("entry", "weight").toArrow().sort_by("entry")


def text_scores(texts: DataFrame, model: WordModel) -> DataFrame:
    """``(key, total, size, repeats)`` for each ``key`` (a long) of ``texts`` (key, text): log probability, number of
    characters that are not white space, and :func:`repeated_share`. Rows with the same key must have the same text."""
    top = most_frequent(model.corrections)
    # The last entry keeps every search inside the table.
    entries = np.append(top["entry"].to_numpy(), np.iinfo(np.int64).max)
    shared = texts.sparkSession.sparkContext.broadcast((model.letters.symbol, model.letters.log_prob, entries, np.append(top["weight"].to_numpy().astype(float), 0.0)))
    new_word, names = model.new_word, ["key", "entry", "value", "size", "repeats"]

    def read(batches):
        """A row for each text with what is known here, and one for each of its rarer words and pairs."""
        symbol, log_prob, entries, weights = shared.value
        letters = CharModel(symbol, log_prob)
        for batch in batches:
            keys, texts = batch.column("key").to_numpy(), batch.column("text").to_pylist()
            for lo, word, spelling, ends in batch_words(texts, letters):
                both, word = pairs(word, ends)[1].view(np.int64), word.view(np.int64)
                own, rare, counts, repeats = [], [], [], []
                for a, b in zip([0, *ends[:-1]], ends):
                    entry, n = np.unique(np.concatenate([word[a:b], both[a:b]]), return_counts=True)
                    at = np.searchsorted(entries, entry)
                    listed = entries[at] == entry
                    own.append(spelling[a:b].sum() + new_word * (b - a) + (weights[at] * n)[listed].sum())
                    rare.append(entry[~listed])
                    counts.append(n[~listed])
                    repeats.append(repeated_share(word[a:b], both[a:b]))
                key = keys[lo : lo + len(ends)]
                size = [len("".join((t or "").split())) for t in texts[lo : lo + len(ends)]]
                columns = [pa.array(key), pa.array(key), pa.array(own, pa.float64()), pa.array(size, pa.int64()), pa.array(repeats, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                rare_key = np.repeat(key, [len(r) for r in rare])
                columns = [pa.array(rare_key), pa.array(np.concatenate(rare)), pa.array(np.concatenate(counts).astype(float)), pa.nulls(len(rare_key), pa.int64()), pa.nulls(len(rare_key), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    value = F.when(F.col("size").isNotNull(), F.col("value")).otherwise(F.col("value") * F.coalesce("weight", F.lit(0.0)))
    scored = []
    for part in range(PARTS):
        some = texts.select("key", "text").where(F.pmod("key", F.lit(PARTS)) == part)
        rows = some.mapInArrow(read, "key long, entry long, value double, size long, repeats double")
        joined = rows.join(model.corrections.select("entry", "weight"), "entry", "left")
        # A text that was read several times counts once.
        totals = joined.groupBy("key").agg((F.sum(value) / F.count("size")).alias("total"), F.max("size").alias("size"), F.max("repeats").alias("repeats"))
        scored.append(stored(totals, "text_scores"))
    return reduce(DataFrame.unionByName, scored)
