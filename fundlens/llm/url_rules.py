"""Allow and block rules for URLs, joined by one sorted sweep.

A rule names a host and the beginning of a path; it fits the host and its
subdomains. With a host's labels reversed (org.example) and the path behind
them, the keys that a rule covers form one interval, and the intervals of
rules nest or are disjoint. A URL asks once for its host and once for each
parent domain. Rules and questions are sorted together by key. Where an
interval begins, its rule goes on a stack; where it ends, the rule below comes
back. The top of the stack at a question is the longest rule that fits it.

Spark carries the top of the stack along with a running window. What lies
below each rule is worked out from the rules alone. A domain with very many
pages is swept in several parts, each with its own copy of the domain's rules.

Defined results: a null URL, or one without "://", has an empty host and path
and fits no rule. Of a URL's rules the longest text wins, then the longer host,
then block before allow. URLs that fit no rule get the default verdict. Rows
that repeat are judged and returned each. Empty tables of pages or rules work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.shared import SHARES, frequent_keys, salted, stored
from fundlens.sources.tables import read_table

SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# No UTF-8 text has this byte, so it closes an interval behind every path.
CLOSING = "FF"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first "://", A-Z lower-cased, and the path up to a
    query or fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules (host, path, verdict) given in code as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    empty = "array<struct<host string, path string, verdict string>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(empty)))


def _boundaries(rules: DataFrame) -> DataFrame:
    """domain, key and top: the rule on top of the stack from that key on."""
    rules = rules.where("host is not null and path is not null and verdict is not null")
    own = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        F.col("verdict"),
        F.concat("host", "path").alias("rule"),
    )
    rules = rules.select(F.concat_ws(".", reversed_labels(F.col("host"))).alias("domain"), "path", own.alias("own"))
    rules = stored(rules.groupBy("domain", "path").agg(F.max("own").alias("own")))
    shorter = rules.where("path != ''").select(
        "domain", "path", F.explode(F.transform(F.sequence(F.lit(0), F.length("path") - 1), lambda n: F.substring("path", F.lit(1), n))).alias("outer")
    )
    outer = rules.select("domain", F.col("path").alias("outer"), F.col("own").alias("below"))
    below = shorter.join(outer, ["domain", "outer"]).groupBy("domain", "path").agg(F.max("below").alias("below"))
    none = F.struct(*(F.lit(None).cast(t).alias(n) for n, t in (("length", "int"), ("host_length", "int"), ("verdict", "string"), ("rule", "string"))))
    key = F.col("path").cast("binary")
    opening = rules.select("domain", key.alias("key"), F.col("own").alias("top"))
    closing = rules.join(below, ["domain", "path"], "left").select(
        "domain", F.concat(key, F.unhex(F.lit(CLOSING))).alias("key"), F.coalesce("below", none).alias("top")
    )
    return opening.unionByName(closing)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    shares: int = SHARES,
) -> DataFrame:
    """One row per page: id, url, host, path, rule (the text of the one that
    decides, or null) and verdict. rules: (host, path, verdict)."""
    labels = rules.agg(F.coalesce(F.max(F.size(reversed_labels(F.col("host")))), F.lit(0))).first()[0]
    boundaries = stored(_boundaries(rules))
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    # The host and its parent domains, as far down as any rule's host. A
    # question without a domain is asked once for each page, fits no rule,
    # and keeps the page in the result.
    parts = reversed_labels(F.col("host"))
    depths = F.sequence(F.lit(0), F.least(F.size(parts), F.lit(labels)))
    domains = F.transform(depths, lambda n: F.when(n > 0, F.concat_ws(".", F.slice(parts, 1, n))))
    asked = pages.withColumn("domain", F.explode(domains))
    frequent = stored(frequent_keys(asked.select("domain"), "domain", shares))
    salts = F.struct("id", "url")
    asked = salted(asked.withColumn("spread", F.xxhash64(salts)), frequent, "domain", "spread")
    copies = boundaries.join(F.broadcast(frequent), "domain", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
    )
    questions = asked.withColumn("salt", F.when(F.col("domain").isNull(), F.pmod("spread", F.lit(shares)).cast("int")).otherwise(F.col("salt")))
    swept = questions.select("id", "url", "host", "path", "domain", "salt", F.col("path").cast("binary").alias("key"), F.lit(1).alias("turn"))
    swept = swept.unionByName(copies.select("domain", "salt", "key", "top", F.lit(0).alias("turn")), allowMissingColumns=True)
    sweep = Window.partitionBy("domain", "salt").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = swept.withColumn("top", F.last("top", ignorenulls=True).over(sweep)).where("turn = 1")
    # A closed interval leaves an empty top, which sorts below every rule.
    judged = answers.groupBy("id", "url", "host", "path").agg(
        F.max("top").alias("top"), F.count(F.when(F.col("domain").isNull(), 1)).alias("rows")
    )
    return judged.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "id", "url", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, and what the site rules say about it."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, SITE_RULES))
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")
