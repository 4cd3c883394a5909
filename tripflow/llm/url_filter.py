"""Judge web addresses: by a list of rules for hosts and paths, and beyond it by learned combinations of tokens.

Frequent pattern growth mines token combinations of labelled addresses that go with a verdict.  Rules with
enough support and confidence are kept unless they do as well without one of their tokens.  To judge an address,
an inverted index from each rule's rarest token yields the rules that may match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import checkpointed, work_dir


class Rule(NamedTuple):
    """A verdict for the addresses of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


POLICY = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
          Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
# Learned rules are right for this share of the labelled addresses at least, for this many, and this often.
LEAST_SUPPORT = 0.01
LEAST_ADDRESSES = 20
LEAST_CONFIDENCE = 0.8
_VERDICT = "verdict "


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(policy: tuple[Rule, ...]) -> Column:
    """The rule that fits ``host`` and ``path`` as ``struct<rule, verdict>``, null if none does; the longest wins."""
    ordered = sorted(policy, key=lambda rule: len(rule.host + rule.path), reverse=True)
    fits = [F.when((F.concat(F.lit("."), "host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_tokens() -> Column:
    """The distinct tokens of ``host`` and ``path``: the host's labels, and the words of the path's segments."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.concat(F.lit(kind), part))

    return F.array_distinct(F.concat(named("host ", F.split("host", r"\.")), named("path ", F.split(F.lower("path"), "[^\\p{L}]+"))))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict: ``tokens, verdict, confidence, support``.

    ``labelled`` has ``tokens`` and ``verdict``.  A rule is left out if one with a
    token fewer and the same verdict is at least as often right, as that one matches all its addresses too.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(items).associationRules
    verdict = F.element_at("consequent", 1)
    rules = checkpointed(found.where(verdict.startswith(_VERDICT))
                         .select(F.array_sort("antecedent").alias("tokens"), F.substring(verdict, len(_VERDICT) + 1, 99)
                                 .alias("verdict"), "confidence", "support"))
    parts = rules.select("*", F.explode("tokens").alias("dropped")).select(
        F.col("tokens").alias("whole"), "verdict", "confidence", F.array_remove("tokens", F.col("dropped")).alias("tokens"))
    better = rules.select("tokens", "verdict", F.col("confidence").alias("of_part"))
    redundant = parts.join(better, ["tokens", "verdict"]).where("of_part >= confidence").select(
        F.col("whole").alias("tokens"), "verdict").distinct()
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back: Spark then knows its size when it chooses how to join."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def match_rules(looked: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, learned``: the verdict of the most confident rule for each row of distinct ``tokens`` that one matches."""
    words = looked.select("tokens", F.explode("tokens").alias("token"))
    entries = rules.select("*", F.explode("tokens").alias("token"))
    counts = words.join(entries.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    # The rarest token of a rule is its entry in the index, which keeps the index's lists short.
    rarest = F.row_number().over(Window.partitionBy("tokens", "verdict").orderBy("count", "token"))
    index = _kept(entries.join(counts, "token").withColumn("nth", rarest).where("nth = 1")
                  .select("token", F.col("tokens").alias("needed"), "verdict", "confidence", "support"), "url-rules")
    best = F.max(F.struct("confidence", "support", "verdict")).alias("best")
    return (words.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("tokens").agg(best).select("tokens", F.col("best.verdict").alias("learned")))


def filter_urls(pages: DataFrame, labelled: DataFrame, policy: tuple[Rule, ...] = POLICY, support: float = LEAST_SUPPORT,
                addresses: int = LEAST_ADDRESSES, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Judge each row of ``pages`` (``page_id, url``): ``page_id, host, path, rule, verdict``.

    ``rule`` is the longest fitting rule of the policy, such as ``net/``, and gives the verdict, ``allow`` or
    ``block``.  Where none fits, ``rule`` is null and rules learned from ``labelled`` (``url, verdict``) decide: the
    most confident one that matches, or ``allow`` if none does.  A null address, or one without ``://``, has an empty
    host and path and is allowed.  Repeated rows are judged alike, labels without an address or verdict are
    ignored, and so are other columns; without labels the policy alone blocks.
    """
    def split(rows: DataFrame, *columns: str) -> DataFrame:
        host, path = split_url(F.col("url"))
        return rows.select(*columns, host.alias("host"), path.alias("path")).withColumn("tokens", url_tokens())

    known = split(labelled.where("url is not null and verdict is not null"), "verdict").where("host != ''")
    rules = mine_rules(known, min(1.0, max(support, addresses / max(1, known.count()))), confidence)
    judged = split(pages, "page_id").withColumn("fit", fitting_rule(policy))
    learned = _kept(match_rules(judged.where("fit is null").select("tokens").distinct(), rules), "url-verdicts")
    return judged.join(learned, "tokens", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "learned", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page.

    Labels come from documents: the last number of a page's path is the id of the document that was made from
    it.  A toxic or poor document speaks for blocking addresses like its own.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    number = F.regexp_extract(split_url(F.col("url"))[1], r"([0-9]+)[^0-9]*$", 1).try_cast("long")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.select("url", number.alias("doc_id")).join(
        labels.select("doc_id", F.when(bad, "block").otherwise("allow").alias("verdict")), "doc_id")
    return filter_urls(pages, labelled)
