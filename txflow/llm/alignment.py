"""Aligning two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes. Where both end a token, the text is cut into groups; all pairs of tokens in a
group are linked. The pointers of all texts of a slice advance together, one token a step, in a few numpy arrays.

Tokenizer A is a byte-level BPE (its ``tokenizer.json``), B a sentencepiece model with byte fallback.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txflow.llm.common import BROADCAST_ROWS, stored, text_slices
from txflow.session import ship_by_value

SLICE = 1 << 20
# Tokens of A after which a long text may go on as a lane of its own.
LANE_TOKENS = 256
CACHED_WORDS = 400_000
# How a byte-level BPE of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neither tokenizer joins spaces to what precedes them, unless that is other white space.
_WORD = re.compile(r" +[^ ]*(?: +\Z)?")
_MIXED_SPACE = re.compile(r"[^\S ] \s")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Encodes texts with both tokenizers. Words are encoded once and then looked up."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        letters = byte_letters()
        described = json.loads(byte_bpe)
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_bytes[list(ranks.values())] = [len(t) for t in ranks]
        n = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(n)]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_bytes = np.array([len(p) for p in self.pieces], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int32), np.zeros(1, np.int64))] * 2
        self.whole = np.zeros(0, dtype=bool)

    def learn(self, words: list[str]) -> None:
        """Encode new words; each starts with the space that both tokenizers see in front of it."""
        a = [self.a.encode_ordinary(w) for w in words]
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        whole = [b"".join([self.pieces[i] for i in ids]) == w.encode() for w, ids in zip(words, b)]
        self.whole = np.concatenate([self.whole, whole])
        for side, new in enumerate((a, b)):
            known, ends = self.ids[side]
            more = np.array(list(chain.from_iterable(new)), dtype=np.int32)
            self.ids[side] = np.concatenate([known, more]), np.concatenate([ends, ends[-1] + np.cumsum([len(ids) for ids in new])])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B: the ids of all texts in a row, and where those of each text end. A text that B doesn't give back
        byte for byte has no ids."""
        if len(self.number) > CACHED_WORDS:
            self.forget()
        split = [([f" {t}"] if _MIXED_SPACE.search(t) else _WORD.findall(f" {t}")) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        if new := list(set(words).difference(self.number)):
            self.learn(new)
        word = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        ends = np.cumsum([len(s) for s in split])
        broken = np.concatenate([[0], np.cumsum(~self.whole[word])])
        good = np.diff(broken[np.concatenate([[0], ends])]) == 0
        word, ends = word[np.repeat(good, np.diff(ends, prepend=0))], np.cumsum(np.diff(ends, prepend=0) * good)
        out = []
        for ids, at in self.ids:
            count = at[word + 1] - at[word]
            stop = np.concatenate([[0], np.cumsum(count)])
            out.append((ids[np.arange(stop[-1]) + np.repeat(at[word] - stop[:-1], count)], stop[ends]))
        return out


def shared_ends(a_end: np.ndarray, b_end: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that end at the same byte: the numbers of the A tokens, ascending, and of their B tokens.

    ``a_end`` and ``b_end`` say where each token ends in the bytes of all texts, ``last`` which A tokens end a text. One
    pointer pair per lane advances its A token, its B token or both. A lane is a text or, where one is long, a part that
    begins after a shared end.
    """
    if len(a_end) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    stops = np.union1d(last, np.arange(LANE_TOKENS, len(a_end), LANE_TOKENS))
    meet = np.searchsorted(b_end, a_end[stops])
    same = b_end[meet] == a_end[stops]
    stops, meet = stops[same], meet[same]
    i, j = np.concatenate([[0], stops[:-1] + 1]), np.concatenate([[0], meet[:-1] + 1])
    partner = np.full(len(a_end), -1, dtype=np.int64)
    while len(i):
        a, b = a_end[i], b_end[j]
        cut = a == b
        partner[i[cut]] = j[cut]
        done = i == stops
        done &= cut
        i += a <= b
        j += b <= a
        if done.any():  # Finished lanes leave the arrays.
            going = ~done
            i, j, stops = i[going], j[going], stops[going]
    cuts = np.flatnonzero(partner >= 0)
    return cuts, partner[cuts]


def group_links(a: np.ndarray, b: np.ndarray, a_count: np.ndarray, b_count: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked ids of every group as ``(group, a * width + b, times)``; groups lie one after the other in ``a`` and ``b``.

    Equal ids of a group are counted before they are paired, so a long group without shared ends stays small."""
    sides = []
    for ids, count in ((a, a_count), (b, b_count)):
        group = np.repeat(np.arange(len(count)), count)
        times = np.ones(len(ids), dtype=np.int64)
        if (count > 8).any():
            keys, times = np.unique(group * (1 << 32) + ids, return_counts=True)
            group, ids = keys >> 32, keys & 0xFFFFFFFF
            count = np.bincount(group, minlength=len(count))
        sides.append((ids.astype(np.int64), times, count, np.cumsum(count) - count, group))
    (a, a_times, a_count, _, group), (b, b_times, b_count, b_start, _) = sides
    partners = b_count[group]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + b_start[group[left]]
    return group[left], a[left] * width + b[right], a_times[left] * b_times[right]


def counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their times."""
    once = times == 1
    distinct, total = np.unique(keys[once], return_counts=True)
    if not once.all():  # Few keys come with other numbers; sorting those alone is faster than moving all numbers along.
        distinct, place = np.unique(np.concatenate([distinct, keys[~once]]), return_inverse=True)
        total = np.bincount(place, weights=np.concatenate([total, times[~once]]), minlength=len(distinct)).astype(np.int64)
    return distinct, total


class Aligner:
    def __init__(self, byte_bpe: str, piece_model: bytes):
        self.pair = TokenizerPair(byte_bpe, piece_model)
        self.width = len(self.pair.pieces)
        # Ids as decimal text, each with the sign that follows it.
        self.spelled = [b"%d%s" % (i, sign) for sign in (b",", b"|", b";") for i in range(max(len(self.pair.a_bytes), self.width))]

    def align(self, texts: list[str]) -> dict[str, list]:
        """Per text: the numbers of tokens, groups and links, a digest of the groups, and the linked id pairs with their number."""
        (a, a_stop), (b, b_stop) = self.pair.encode(texts)
        cuts, meets = shared_ends(np.cumsum(self.pair.a_bytes[a]), np.cumsum(self.pair.b_bytes[b]), np.unique(a_stop[a_stop > 0]) - 1)
        a_count, b_count = np.diff(cuts, prepend=-1), np.diff(meets, prepend=-1)
        group_stop = np.searchsorted(cuts, a_stop)
        n = len(texts)

        # The ids in the order of the digest: those of A, then those of B, group by group.
        signs = len(self.spelled) // 3
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        a_sign, b_sign = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_sign[cuts], b_sign[meets] = signs, 2 * signs
        order[np.arange(len(a)) + np.repeat(np.cumsum(b_count) - b_count, a_count)] = a + a_sign
        order[np.arange(len(b)) + np.repeat(np.cumsum(a_count), b_count)] = b + b_sign

        group, pair, times = group_links(a, b, a_count, b_count, self.width)
        text = np.searchsorted(group_stop, group, side="right")
        # One entry per text and linked pair of ids.
        key, times = counted(text << 40 | pair, times)
        text, pair = key >> 40, key & (1 << 40) - 1
        links = np.bincount(text, weights=times, minlength=n).astype(np.int64)
        stops = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)

        digests, start = [], 0
        for stop in (a_stop + b_stop).tolist():
            spelled = b"".join([self.spelled[i] for i in order[start:stop].tolist()])
            digests.append(hashlib.sha256(spelled[:-1]).hexdigest() if stop > start else "")
            start = stop
        return {
            "n_a": np.diff(a_stop, prepend=0), "n_b": np.diff(b_stop, prepend=0), "n_groups": np.diff(group_stop, prepend=0), "n_links": links,
            "groups_sha256": digests, "pairs": pa.ListArray.from_arrays(stops, pair), "times": pa.ListArray.from_arrays(stops, times),
        }


def align_texts(docs: DataFrame, byte_bpe: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, with ``row`` (a number of its own), ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and, for
    each pair of linked ids, ``pairs`` (A's id times the size of B's vocabulary, plus B's id) and ``times`` (how often).

    The digest is over the decimal ids, as in ``1,2|7;3|8,9``. NULL and empty texts have no tokens, nor have those that B
    changes, such as texts with U+2581, which stands for the space there. Other columns are left out.
    """
    ship_by_value()
    rows = docs.select(docs[doc_id].alias("doc_id"), F.monotonically_increasing_id().alias("row"), docs[text].cast("string").alias("text"))
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    schema = StructType([rows.schema["doc_id"], rows.schema["row"], *StructType.fromDDL(counts).fields])
    arrow = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_bpe, piece_model)
        for batch in batches:
            texts = batch.column(2).fill_null("")
            for lo, hi, _, _ in text_slices(texts, SLICE):
                found = aligner.align(texts[lo:hi].to_pylist())
                columns = [batch.column(0)[lo:hi], batch.column(1)[lo:hi], *found.values()]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=arrow.names).cast(arrow)

    return rows.mapInArrow(align, schema)


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts of :func:`align_texts` for every row, and how usual its links are among all rows.

    The count of a pair of ids is the number of rows that hold it linked. ``count_sum`` adds up the counts of a row's links;
    ``n_best`` is how many of them have the highest count of all pairs with their A id.
    """
    width = _pieces(piece_model)
    aligned = stored(align_texts(docs, byte_bpe, piece_model, doc_id, text), "aligned")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    same_a = Window.partitionBy(F.expr(f"pair div {width}"))
    counts = stored(counts.withColumn("best", (F.col("docs") == F.max("docs").over(same_a)).cast("long")), "pair_counts")
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("row").agg(F.sum(F.expr("times * best")).alias("n_best"), F.sum(F.expr("times * docs")).alias("count_sum"))
    found = aligned.drop("pairs", "times").join(sums, "row", "left").drop("row")
    return found.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n_best", "count_sum")})


def _pieces(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
