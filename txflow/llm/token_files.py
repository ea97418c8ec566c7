"""Token-id files: one compressed frame per document, all under one shared dictionary.

Short documents compress badly on their own, so a zstandard dictionary is trained on the serialised
ids of a sample, and every document becomes a frame of its own: any one can be read without its
neighbours. A dataset is a folder with three Parquet tables, written by Spark like any other:

``dictionary``  one row: ``hash`` (SHA-256) and the dictionary's ``bytes``
``frames``      rows of neighbouring documents: ``shard``, ``part``, ``doc_ids``, ``counts`` (tokens), ``offsets``
                (of each frame, and the end), ``frames`` and ``dictionary`` (its hash)
``index``       per row of ``frames``: its first and last document, and ``start``, the number of tokens
                before it

Ids are unsigned 32-bit little-endian integers. Documents lie in ascending order of their id.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txflow.llm.common import small_side
from txflow.session import run_dir, ship_by_value

DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on up to so many documents, and so many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 4000
LEVEL = 3
ROW_BYTES, ROW_DOCS = 4 << 20, 4096
# Pieces of text that a worker remembers (about 200 MB).
CACHED_PIECES = 1_000_000

# A byte-level tokenizer never joins a space that stands before a visible character to what precedes it,
# so the parts between such places can be encoded apart.
_BREAK = re.compile(r"(?= \S)")
_LONE_SPACE = re.compile(r" (?:\s|\Z)")


def split_text(text: str | None) -> list[str]:
    """The parts of a text; joined they give it back."""
    if not text:
        return []
    if "\0" in text or _LONE_SPACE.search(text):
        return _BREAK.split(text)
    return text.replace(" ", "\0 ").split("\0")  # Every space is such a place: the same, several times as fast.


def encoder(tokenizer: Tokenizer, end_id: int | None, known: dict[str, bytes]) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their serialised ids, each with ``end_id`` at the end. Pieces of
    text are encoded once and remembered in ``known``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
    # In a byte-level vocabulary a character stands for a byte.
    size = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, dtype=np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        size[i] = len(token)
    for i, token in tokenizer.get_added_tokens_decoder().items():
        size[i] = len(token.content.encode())

    def learn(part: list[str]) -> None:
        """Encode pieces that begin with a space as one text, which is faster, and cut its ids where pieces end."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.cumsum([len(p.encode()) for p in part])
        reached = np.cumsum(size[ids])
        cut = np.searchsorted(reached, ends)
        if len(ids) == 0 or cut[-1] == len(ids) or (reached[cut] != ends).any():  # Its tokens don't spell the text.
            return learn_apart(part)
        raw, cut = ids.tobytes(), (4 * (cut + 1)).tolist()
        known.update(zip(part, map(raw.__getitem__, map(slice, [0, *cut], cut))))

    def learn_apart(part: list[str]) -> None:
        for piece, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
            known[piece] = np.array(e.ids, dtype="<u4").tobytes()

    def encode(texts: list[str | None]) -> list[bytes]:
        pieces = [split_text(t) for t in texts]
        new = set().union(*pieces).difference(known)
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = set().union(*pieces)
        inner = [p for p in new if p[:1] == " " and p[1:2].strip()]
        for step, some in ((learn, inner), (learn_apart, list(new.difference(inner)))):
            for lo in range(0, len(some), 10_000):
                step(some[lo : lo + 10_000])
        return [b"".join(map(known.__getitem__, p)) + end for p in pieces]

    return encode


def train_dictionary(docs: DataFrame, text: str, tokenizer: Tokenizer) -> bytes:
    """A dictionary from a bounded sample of documents; empty when there is no text."""
    n = docs.count()
    some = F.pmod(F.xxhash64(text), F.lit(max(1, n // (2 * SAMPLE_DOCS)))) == 0
    texts = [r[0] for r in docs.where(some).select(F.substring(text, 1, SAMPLE_CHARS)).where(F.length(text) > 0).limit(SAMPLE_DOCS).collect()]
    samples = encoder(tokenizer, None, {})(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # Too little text to train on: it serves as it is.
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int | None = None, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text of ``docs`` into the new dataset ``folder``.

    A NULL text is empty. Rows that repeat an id are all written, next to each other; those with a NULL id come
    first. ``tokenizer_json`` is the content of a tokenizer file, so tasks need no file.
    """
    ship_by_value()
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = train_dictionary(docs, text, tokenizer)
    digest = hashlib.sha256(words).hexdigest()
    spark.createDataFrame([(digest, bytearray(words))], "hash string, bytes binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    # A worker keeps its copy from task to task, so the empty table of known pieces fills up there.
    shared = spark.sparkContext.broadcast((tokenizer, words, {}))

    def write(batches):
        from pyspark import TaskContext

        tokenizer, words, known = shared.value
        encode = encoder(tokenizer, end_id, known)
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        shard, part = TaskContext.get().partitionId(), 0
        ids, counts, frames = [], [], []

        def row():
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
            return pa.RecordBatch.from_pylist([{"shard": shard, "part": part, "doc_ids": ids, "counts": counts, "offsets": offsets, "frames": b"".join(frames), "dictionary": digest}], schema=schema)

        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                for i, raw in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    ids.append(i)
                    counts.append(len(raw) // 4)
                    frames.append(pack.compress(raw))
                if len(ids) >= ROW_DOCS or sum(map(len, frames)) >= ROW_BYTES:
                    yield row()
                    ids, counts, frames, part = [], [], [], part + 1
        if ids:
            yield row()

    schema = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()), ("dictionary", pa.string())])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(write, "shard int, part int, doc_ids array<long>, counts array<long>, offsets array<long>, frames binary, dictionary string").write.option("compression", "none").parquet(f"{folder}/frames")

    id_at = lambda i: F.coalesce(F.element_at("doc_ids", i), F.lit(-(2**63)))  # NULL ids come first.
    sizes = spark.read.parquet(f"{folder}/frames").select("shard", "part", id_at(1).alias("first_doc"), id_at(-1).alias("last_doc"), F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x).alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # One row per shard.
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("all")).select("shard", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = sizes.join(small_side(shards), "shard").withColumn("start", F.col("base") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    index.select("shard", "part", "first_doc", "last_doc", "tokens", "start").write.parquet(f"{folder}/index")


def read_dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(row["bytes"]).hexdigest() != row["hash"]:
        raise ValueError(f"the dictionary of {folder} is damaged")
    return row["hash"], bytes(row["bytes"])


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None, ids: bool = True) -> DataFrame:
    """Documents of a dataset: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the serialised ids) and, unless ``ids`` is false, the ``ids``.

    With ``doc_ids`` only the rows that the index gives for them are read, and only their frames
    decompressed.
    """
    ship_by_value()
    digest, words = read_dictionary(spark, folder)
    index = spark.read.parquet(f"{folder}/index").select("shard", "part", "start", "first_doc", "last_doc")
    rows = spark.read.parquet(f"{folder}/frames")
    if doc_ids is not None:
        wanted = {int(i) for i in doc_ids}
        index = index.where(F.exists(F.array(*[F.lit(i).cast("long") for i in sorted(wanted)]), lambda i: i.between(F.col("first_doc"), F.col("last_doc")))) if wanted else index.limit(0)
    rows = rows.join(small_side(index), ["shard", "part"]).select("start", "doc_ids", "counts", "offsets", "frames", "dictionary")

    def read(batches):
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        for batch in batches:
            for r in batch.to_pylist():
                if r["dictionary"] != digest:
                    raise ValueError("a row was written with another dictionary")
                starts = r["start"] + np.concatenate([[0], np.cumsum(r["counts"])[:-1]])
                out = []
                for i, n, start, lo, hi in zip(r["doc_ids"], r["counts"], starts.tolist(), r["offsets"], r["offsets"][1:]):
                    if doc_ids is None or i in wanted:
                        raw = unpack.decompress(r["frames"][lo:hi], max_output_size=4 * n)
                        out.append({"doc_id": i, "start": start, "n_tokens": len(raw) // 4, "ids_crc32": crc32(raw)} | ({"ids": np.frombuffer(raw, "<u4").astype(np.int64)} if ids else {}))
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema([*fields, ("ids", pa.list_(pa.int64()))] if ids else fields)
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids)


def new_dataset(spark: SparkSession) -> str:
    """A fresh folder under the shared checkpoint folder."""
    return run_dir(spark, "token_files")
