"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` over a table like ``documents``
(doc_id, text, lang, source, n_chars); all but the last return those columns again. A stage's
result is written as Parquet and read back before the next one starts, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.common import load, stored
from txflow.llm.jaccard import Similarity, drop_near_copies
from txflow.llm.lines import drop_boilerplate_lines
from txflow.llm.mixing import mix_to_targets
from txflow.llm.packing import pack_documents
from txflow.llm.quality import score_quality
from txflow.llm.queries import LANGUAGE_TARGETS, language_examples, text_cluster, trusted_documents, word_count


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    return score_quality(docs, trusted_documents(spark, tables_dir)).where("accepted").select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many pages out of every document."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    return drop_near_copies(docs, Similarity(words=5, num=80, den=100)).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of languages below their target share. Every document stays, also where texts of mixed
    language bring a rate slightly below 1."""
    mixed = mix_to_targets(docs, LANGUAGE_TARGETS, language_examples(spark, tables_dir, docs))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 words."""
    rows = docs.select("doc_id", word_count().alias("length"), "source", text_cluster().alias("cluster"))
    return pack_documents(rows, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_boilerplate),
    ("near copies", keep_one_of_each_group),
    ("source mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
