"""URL filtering: listed host and path rules first, mined association rules for the rest.

A listed rule covers its host, all subdomains and every path that starts with
its own; the longest one decides. Where none applies, rules mined from
labelled pages decide: FP-growth finds combinations of URL tokens that occur
often enough and mostly on bad pages. A mined rule is looked up under its
rarest token, so a page meets only rules that it may satisfy.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import table
from lotline.sources.tables import materialize

LISTED_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
                ("net/es/", "block"), ("net/fr/", "block"))
BAD = "page=bad"
MIN_PAGES = 20
MIN_CONFIDENCE = 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = LISTED_RULES) -> Column:
    """Struct (length, rule, verdict) of the longest listed rule that covers the URL, else null."""
    def covers(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)

    found = [F.when(covers(rule), F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
             for rule, verdict in rules]
    return F.array_max(F.array(*found))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels and words of path and query, each marked with its part; numbers are left out."""
    def marked(part: Column, mark: str) -> Column:
        words = F.filter(F.split(part, r"[^\p{L}\p{N}-]+"), lambda w: (w != "") & ~w.rlike(r"^\d+$"))
        return F.transform(words, lambda w: F.concat(F.lit(mark), w))

    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.array_distinct(F.concat(marked(host_of(url), "host="), marked(F.coalesce(rest, F.lit("")), "path=")))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``, ``rarest``) that mark bad pages, from ``url`` and ``bad`` rows.

    A combination must occur on bad pages at least ``min_pages`` times, however
    many pages are labelled, and at least ``min_confidence`` of the pages that
    have it must be bad. Of nested
    combinations that pass, the shortest suffice, but longer ones do no harm.
    """
    baskets = materialize(labelled.filter("bad IS NOT NULL").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())).alias("items")), "baskets")
    pages = baskets.count()
    # FP-growth rounds the share up to whole pages; half a page less keeps it from rounding to one too many.
    support = min(1.0, (min_pages - 0.5) / max(pages, 1))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD))).select(F.col("antecedent").alias("tokens"))
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
            .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest")))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = LISTED_RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the listed rule that decided, else null. Null URLs and URLs
    without ``://`` have no host and no tokens, and are allowed.
    """
    url = F.col("url")
    mined = materialize(mine_rules(labelled), "mined-rules")
    tokens = pages.select("url").distinct().withColumn("of_url", url_tokens(url))
    bad = (tokens.select("url", "of_url", F.explode("of_url").alias("rarest")).join(mined, "rarest")
           .filter(F.size(F.array_except("tokens", "of_url")) == 0).select(F.col("url").alias("bad_url")).distinct())
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined_verdict = F.when(F.col("bad_url").isNotNull(), "block").otherwise("allow")
    return (judged.join(bad, F.col("url") == F.col("bad_url"), "left")
            .select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", mined_verdict).alias("verdict")))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``bad`` of the pages whose document is labelled.

    The number in a page's path is the id of the document taken from it; a
    page is bad if that document is of low quality or toxic.
    """
    verdicts = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    doc_id = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) AS bigint)")
    return pages.select("url", doc_id.alias("doc_id")).join(verdicts, "doc_id").select("url", "bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages, with rules mined from the labelled ones."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_pages(pages, table(spark, data_dir, "labels")))
