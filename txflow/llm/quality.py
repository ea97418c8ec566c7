"""Quality classifier: perplexity under a language model of trusted text.

The model (:mod:`txflow.llm.wordmodel`) learns from four fifths of the trusted documents; the rest shows
how perplexing good text is to it. In each language a document passes up to the
perplexity that all but a small share of those held-out documents stay under. A text that says one word or
pair over and over is easy to predict, so the share of such repeats has a limit of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import free_prefix, small_side
from txflow.llm.wordmodel import text_scores, train
from txflow.session import shared_dir

# Share of held-out trusted documents that stay under the limit of their language.
QUANTILE = 0.995
# The limit lies above that quantile by this factor.
MARGIN = 1.05
# A short text counts as if it had this many more characters of usual perplexity.
STEADY_CHARS = 100
# Share of repeated words that any text may have, however few trusted ones have.
REPEATS = 0.1
# A language's limit below the common one is raised towards it: half way with so many held-out documents.
HALF_WAY_DOCS = 200


def score_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``perplexity``, ``limit`` (of its language) and ``accepted``; all rows and
    columns stay, and columns with these names are replaced.

    ``trusted`` holds the ids of trusted documents. A document without text has no
    perplexity and is not accepted. Without trusted text everything else is. A NULL
    ``lang`` is a language of its own.
    """
    shared_dir(docs.sparkSession)
    own = free_prefix(docs)  # Of helper columns.
    known = small_side(trusted.select(F.col(doc_id)).where(F.col(doc_id).isNotNull()).distinct())
    held_out = F.pmod(F.xxhash64(doc_id), F.lit(5)) == 0
    key = F.xxhash64(doc_id, text)
    good = docs.select(doc_id, F.col(text).alias("text"), F.col(lang).alias("lang"), key.alias("key")).join(known, doc_id, "left_semi")
    scores = text_scores(docs.where(F.col(text).isNotNull()).select(key.alias("key"), F.col(text).alias("text")), train(good.where(~held_out).select("text")))
    scores = small_side(scores.select(F.col("key").alias(own + "key"), F.col("total").alias(own + "total"), F.col("size").alias(own + "size"), F.col("repeats").alias(own + "repeats")))

    sample = good.where(held_out).select("lang", "key").join(scores, F.col("key") == F.col(own + "key")).checkpoint()
    usual = sample.agg(F.sum(own + "total") / F.sum(own + "size")).first()[0] or 0.0
    mean = -(F.col(own + "total") + STEADY_CHARS * usual) / (F.col(own + "size") + STEADY_CHARS)
    perplexity = F.when(F.col(own + "size") > 0, F.exp(mean))
    scored = sample.select("lang", perplexity.alias("p"), own + "repeats")
    most = scored.agg(F.percentile_approx(own + "repeats", QUANTILE, 10000)).first()[0]
    fluent = F.lit(True) if most is None else F.col(own + "repeats") <= max(REPEATS, most * MARGIN)
    high = (F.percentile_approx("p", QUANTILE, 10000) * MARGIN).alias("limit")
    every = scored.agg(high).first()["limit"]
    by_lang = scored.groupBy(F.col("lang").alias(own + "lang")).agg(high, F.count("*").alias("n"))
    raised = F.greatest(F.lit(every) - F.col("limit"), F.lit(0.0)) * HALF_WAY_DOCS / (F.col("n") + HALF_WAY_DOCS)
    by_lang = by_lang.select(own + "lang", (F.col("limit") + raised).alias(own + "limit"))

    kept = [c for c in docs.columns if c.lower() not in ("perplexity", "limit", "accepted")]
    out = docs.select(*kept, key.alias(own + "key")).join(scores, own + "key", "left").join(small_side(by_lang), F.col(lang).eqNullSafe(F.col(own + "lang")), "left")
    out = out.withColumn("perplexity", perplexity).withColumn("limit", F.coalesce(own + "limit", F.lit(every if every is not None else float("inf"))))
    return out.withColumn("accepted", F.coalesce((F.col("perplexity") <= F.col("limit")) & fluent, F.lit(False))).drop(own + "lang", own + "limit", own + "key", own + "total", own + "size", own + "repeats")
