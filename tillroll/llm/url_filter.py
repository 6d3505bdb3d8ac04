"""Judging URLs: site rules first, then a character language-model ratio for the rest.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs, give every
character its probability after up to four characters.  A URL's score is the mean log ratio of the
two.  URLs that a rule decides are the training examples and calibrate the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

ORDER = 4
ALPHABET = 256
PAD = "\x01"

#: Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(rules: tuple) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct of rule and verdict."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(path)
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _by_order(windows: DataFrame) -> DataFrame:
    """Each window once per order, as the context and gram that this order sees."""
    return (windows.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDER))))
            .withColumn("gram", F.expr("right(window, order + 1)"))
            .withColumn("context", F.expr(f"substring(window, {ORDER + 1} - order, order)")))


def gram_ratios(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(window, ratio): log probability ratio of each window's last character after the ones before.

    ``counts`` has, per window, how often accepted (``good``) and rejected (``bad``) URLs hold it.
    An order's estimate is its counts plus the shorter order's estimate, weighted by how many
    different characters have followed the context (Witten-Bell smoothing).
    """
    grams = _by_order(counts).groupBy("order", "context", "gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    kinds = lambda name: F.sum((F.col(name) > 0).cast("long"))
    contexts = grams.groupBy("order", "context").agg(
        F.sum("good").alias("good_all"), kinds("good").alias("good_kinds"),
        F.sum("bad").alias("bad_all"), kinds("bad").alias("bad_kinds"))
    levels = (_by_order(windows).join(contexts, ["order", "context"])
              .join(grams, ["order", "context", "gram"], "left").na.fill(0, ["good", "bad"])
              .groupBy("window").agg(F.sort_array(F.collect_list(F.struct(
                  "order", "good", "good_all", "good_kinds", "bad", "bad_all", "bad_kinds"))).alias("levels")))

    def smoothed(name: str) -> Column:
        def longer(shorter: Column, level: Column) -> Column:
            total = level[f"{name}_all"] + level[f"{name}_kinds"]
            return F.when(total > 0, (level[name] + level[f"{name}_kinds"] * shorter) / total).otherwise(shorter)
        return F.aggregate("levels", F.lit(1.0 / ALPHABET), longer)
    return levels.select("window", (F.log(smoothed("good")) - F.log(smoothed("bad"))).alias("ratio"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES) -> DataFrame:
    """One row per page: id, host, path, rule, verdict ("allow" or "block") and ``score``.

    The longest fitting rule decides; a rule fits its host and all subdomains, if the path starts
    with the rule's.  Other URLs are allowed if their score reaches the threshold, halfway between
    the mean scores of allowed and blocked training URLs.  Null URLs and URLs without "://" have an
    empty host and path, score 0, and are judged like the rest.  Without examples of both kinds,
    undecided URLs are allowed.  Repeated rows are returned as often as they occur.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col(url_col)
    split = (pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
             .withColumn("rule", longest_rule(rules)).withColumn("address", F.concat("host", "path")))
    addresses = split.groupBy("address").agg(F.first("rule.verdict").alias("verdict")).where("address <> ''")
    windows = (addresses.withColumn("padded", F.concat(F.lit(PAD * ORDER), "address"))
               .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("address"))))
               .select("address", "verdict", F.col("padded").substr(F.col("at"), F.lit(ORDER + 1)).alias("window")))
    is_kind = lambda verdict: F.coalesce(F.sum((F.col("verdict") == verdict).cast("long")), F.lit(0))
    counts = windows.groupBy("window").agg(is_kind("allow").alias("good"), is_kind("block").alias("bad")).checkpoint()
    ratios = gram_ratios(counts.select("window"), counts.where("good + bad > 0"))
    scores = (windows.join(ratios, "window").groupBy("address")
              .agg(F.avg("ratio").alias("score"), F.first("verdict").alias("known")).checkpoint())
    mean = lambda verdict: F.avg(F.when(F.col("known") == verdict, F.col("score")))
    good, bad = scores.agg(mean("allow"), mean("block")).first()
    threshold = float("-inf") if good is None or bad is None else (good + bad) / 2
    score = F.coalesce("score", F.lit(0.0))
    verdict = F.coalesce("rule.verdict", F.when(score >= threshold, "allow").otherwise("block"))
    return split.join(scores.select("address", "score"), "address", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"), score.alias("score"))
