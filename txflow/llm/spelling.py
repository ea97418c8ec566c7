"""Grouping spelling variants: words that one inserted, deleted or replaced letter turns into a much more frequent one.

Near words are found by their letters. A word's multiset of letters is a binary vector (first e, second e, first n, ...), and
one edit changes at most two places of it. The places are dealt into four parts; whichever two parts the edit touches, the
other two stay equal. So each word gives one signature for every choice of two parts, near words share at least one, and
an equality join finds them. Since seven letters or more are longer than two ends of three, one edit also leaves the
first or the last three letters as they are; these join the signature. Every pair found is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txflow.llm.common import mix64, stored
from txflow.session import ship_by_value

PARTS, TOUCHED = 4, 2
END = 3
SHORTEST = 2 * END + 1
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame, shortest: int = SHORTEST, text: str = "text") -> DataFrame:
    """``word`` for each run of at least ``shortest`` Latin letters in whole texts, with A-Z in lower case, beside the other columns.

    A letter is A-Z, a-z or a character from U+00C0 to U+00FF. NULL texts have no words."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    words = docs.withColumn(text, F.explode(runs)).withColumnRenamed(text, "word")
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", CAPITALS, SMALL)).otherwise(F.col("word")))


def part_hashes(letters: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` words and each part, a hash of the word's letters in it. ``word`` tells which word a letter is from."""
    order = np.argsort(word << 32 | letters)
    word, letters = word[order], letters[order]
    new = np.concatenate([[True], (np.diff(word) != 0) | (np.diff(letters) != 0)])[: len(word)]
    start = np.flatnonzero(new)
    copy = np.arange(len(word)) - np.repeat(start, np.diff(np.append(start, len(word))))
    hashes = np.zeros((PARTS, n), dtype=np.uint64)
    np.add.at(hashes, ((letters + copy) % PARTS, word), mix64((copy << 32 | letters).astype(np.uint64) + np.uint64(1)))
    return hashes


def signatures(words: list[str]) -> np.ndarray:
    """One row per word: a signature for every two parts that stay equal, each with the first and with the last three letters."""
    n = len(words)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    parts = part_hashes(letters, np.repeat(np.arange(n), lengths), n)
    last = np.cumsum(lengths) - END
    ends = []
    for side, start in enumerate((last + END - lengths, last)):
        three = [letters[start + i].astype(np.uint64) << np.uint64(21 * i) for i in range(END)]
        ends.append(mix64(three[0] | three[1] | three[2]) + np.uint64(side))
    columns = []
    for number, kept in enumerate(combinations(range(PARTS), PARTS - TOUCHED)):
        same = sum((mix64(parts[p] + np.uint64(PARTS * number + p)) for p in kept), np.zeros(n, np.uint64))
        columns += [mix64(same + mix64(end + np.uint64(number))) for end in ends]
    return np.column_stack(columns).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` values of at least seven letters, and ``n``. The result has ``word``, ``n``, ``near`` and ``near_n``."""
    ship_by_value()
    schema = StructType([*words.select("word", "n").schema.fields, *StructType.fromDDL("signature array<bigint>").fields])
    arrow = to_arrow_schema(schema)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = signatures(batch.column(0).to_pylist())
                stops = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(stops, found.ravel())], schema=arrow)

    signed = words.select("word", "n").mapInArrow(sign, schema).select(F.explode("signature").alias("signature"), "word", "n")
    a, b = signed.alias("a"), signed.alias("b")
    close = (F.abs(F.length("a.word") - F.length("b.word")) <= 1) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & close)
    pairs = pairs.select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from each ``word`` over ``form``.

    Each step doubles the way that every word has gone, so a few steps suffice. Ways can't be circular here: a form is
    always more frequent than its word."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if not moved.where("moved").head(1):
            return roots


def spelling_variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Frequent words and the spellings that belong to them.

    ``words`` has one row per occurrence, in ``word``. Words of at least seven letters that occur ``least`` times or more take part. The
    result has one row for each: ``word``, ``form`` (its most frequent near word, the first in code-point order among equals, if that
    is at least ``ratio`` times as frequent; otherwise NULL), ``root`` (the last word reached over forms, or the word itself), ``n``,
    ``n_near`` (near words) and ``form_n``. NULL words are left out, as are other columns.
    """
    counted = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted = stored(counted, "word_counts")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(counted).groupBy("word").agg(F.first("n").alias("own"), F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.minus_n") >= ratio * F.col("own")
    near = stored(near.select("word", "n_near", F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.minus_n")).alias("form_n")), "near_words")
    roots = follow_forms(near.where("form IS NOT NULL"))
    found = counted.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
