"""Boilerplate lines: those on too large a share of a site's pages.

All steps are DataFrame expressions. Lines are hashed inside each row, so a line that a
page repeats counts once, and only (site, hash) pairs are shuffled, added up before they
leave their task. A page holds on average ``l`` distinct lines, so at most ``l / ratio``
lines of a site can reach the ratio: each site's list is short whatever the site's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import free_prefix, small_side

# Share of a site's pages above which a line is boilerplate. A notice that only some of a site's sections
# carry is on a few per cent of its pages; a sentence of its own is on one.
RATIO = 0.01
# Sites whose lists are broadcast together: up to a few thousand 8-byte hashes each.
BROADCAST_SITES = 4_000


def line_key(line: F.Column) -> F.Column:
    """Hash of a line without its case and outer spaces; NULL for a blank line."""
    bare = F.lower(F.trim(line))
    return F.when(bare != "", F.xxhash64(bare))


def text_lines(text: str) -> F.Column:
    return F.split(F.col(text), "\n", -1)


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = 5) -> DataFrame:
    """``(site, line, pages, total)`` for lines on more than ``ratio`` of a site's pages, and on
    at least ``min_pages``, so that a small site's ordinary lines are not boilerplate."""
    pages = docs.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.col(text).alias("text"))
    lines = pages.select("site", F.explode(F.array_distinct(F.transform(text_lines("text"), line_key))).alias("line"))
    counts = lines.where("line IS NOT NULL").groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    return counts.join(small_side(totals), "site").where(F.col("pages") > F.col("total") * ratio).select("site", "line", "pages", "total")


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = 5, dropped: str | None = None
) -> DataFrame:
    """``docs`` with its boilerplate lines cut out of ``text``; all other columns and all rows
    stay. ``dropped`` names a column for the number of lines cut.

    Every row is a page. A page without a site, or with a NULL text, is returned as it is; one that held
    nothing but boilerplate keeps an empty text. Blank lines stay.
    """
    rules = boilerplate_lines(docs, site, text, ratio, min_pages)
    rule_site, rule_lines = (free_prefix(docs) + c for c in ("site", "lines"))
    rules = rules.groupBy(F.col("site").alias(rule_site)).agg(F.collect_set("line").alias(rule_lines))
    joined = docs.join(small_side(rules, BROADCAST_SITES), F.col(site) == F.col(rule_site), "left")
    listed = lambda x: F.coalesce(F.array_contains(rule_lines, line_key(x)), F.lit(False))
    kept = F.filter(text_lines(text), lambda x: ~listed(x))
    cleaned = F.when(F.col(rule_lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else docs[c] for c in docs.columns if c != dropped]
    if dropped:
        columns.append(F.when(F.col(rule_lines).isNull() | F.col(text).isNull(), 0).otherwise(F.size(text_lines(text)) - F.size(kept)).alias(dropped))
    return joined.select(*columns)
