"""The operators applied to a folder of tables, each with its production parameters.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label) are read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.alignment import align_tokenizers
from txflow.llm.common import load, small_side
from txflow.llm.jaccard import Similarity, jaccard_components
from txflow.llm.lines import drop_boilerplate_lines
from txflow.llm.mixing import mix_to_targets
from txflow.llm.packing import pack_documents
from txflow.llm.quality import score_quality
from txflow.llm.secret_scan import RULES, find_secrets
from txflow.llm.token_files import new_dataset, read_token_files, write_token_files
from txflow.llm.toxicity import score_toxicity
from txflow.llm.vector_dedup import near_vector_components
from txflow.llm.vector_search import nearest_vectors

# Share of training tokens that each language should have.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
TOXIC_SCORE = 0.3


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled good."""
    return load(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def language_examples(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """Texts of labelled documents with their language as the domain."""
    labelled = load(spark, tables_dir, "labels").where("doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(small_side(labelled), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def text_cluster(text: str = "text"):
    """The same for texts that differ only in case and outer white space."""
    return F.xxhash64(F.lower(F.trim(F.col(text))))


def packing_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``length`` in words, ``source`` and ``cluster``: one for all texts linked by a Jaccard similarity
    of 0.8 on five-word shingles.

    Texts are grouped by what they say, not by ``doc_id``, so rows that share an id or have none are grouped too.
    """
    texts = docs.select(text_cluster().alias("_text"), "text")
    found = jaccard_components(texts, Similarity(words=5, num=80, den=100), doc_id="_text")
    moved = found.where("component_id <> doc_id").groupBy(F.col("doc_id").alias("_text")).agg(F.min("component_id").alias("_group"))
    rows = docs.select("doc_id", word_count().alias("length"), "source", text_cluster().alias("_text"))
    return rows.join(small_side(moved), "_text", "left").select("doc_id", "length", "source", F.coalesce("_group", "_text").alias("cluster"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document, the limit of its language, and whether it is accepted."""
    scored = score_quality(load(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
    return scored.select("doc_id", "lang", "perplexity", "limit", "accepted")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    return nearest_vectors(load(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", 20)


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many those were."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, dropped="dropped_lines")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard_components(load(spark, tables_dir, "documents"), Similarity(words=4, num=85, den=100))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that languages reach their shares."""
    docs = load(spark, tables_dir, "documents")
    mixed = mix_to_targets(docs, LANGUAGE_TARGETS, language_examples(spark, tables_dir, docs))
    return mixed.select("doc_id", "tokens", "membership", "rate", "copies")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = new_dataset(spark)
    write_token_files(load(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder, ids=False)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; ``held_out`` marks
    the documents whose labels were not used."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = load(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(load(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.98."""
    return near_vector_components(load(spark, tables_dir, "embeddings"), 0.98)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words; near copies are kept apart."""
    return pack_documents(packing_rows(load(spark, tables_dir, "documents")), capacity=2048)


# The rules that the counts and the digest of a document's secrets cover; the others only add spans.
COUNTED_SECRETS = ["assign", "access", "hex"]


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each counted kind, a digest of those, and the spans of all kinds."""
    found = find_secrets(load(spark, tables_dir, "documents"), RULES)
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_SECRETS],
        F.sha2(spelled(of_kinds(*COUNTED_SECRETS)).cast("binary"), 256).alias("base_sha256"),
        spelled(F.col("secrets")).alias("spans"),
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how usual their links are in the whole table."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_bpe = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    found = align_tokenizers(load(spark, tables_dir, "documents"), byte_bpe, piece_model)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
