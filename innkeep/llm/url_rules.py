"""URL filtering by host and path rules.

Every address is expanded into expressions: the last labels of its host with the first
characters of its path. Expressions meet the rules in an equi-join on a short hash prefix; the
full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.session import checkpoint_root

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # of the digest's 64 hexadecimal digits


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's url.

    ``pages`` has page_id and url; ``rules`` has host, path and verdict (``allow`` or ``block``).
    A rule fits its host and all subdomains when the url's path starts with the rule's path. The
    longest fitting rule wins (host and path together; then the longer host; of two equal rules
    ``block``); where none fits, ``default`` holds.

    Returns page_id, host, path, rule (host and path of the winner, or null) and verdict, one row
    for each row of ``pages``. A url that is null or lacks ``://`` has an empty host and path,
    which no rule fits. Rules with a null or empty host, or a null path or verdict, are ignored.
    Other columns of either table are ignored.
    """
    checkpoint_root(pages.sparkSession)
    rules = rules.where("host != '' AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    rules = rules.select("*", *_hashed(F.col("rule_host"), F.col("rule_path")))
    addresses = pages.select(
        "page_id",
        F.coalesce(F.translate(F.regexp_extract("url", ADDRESS, 1), UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", ADDRESS, 2), F.lit("")).alias("path"),
    )
    winners = _expressions(addresses.select("host", "path").distinct(), rules).join(rules, ["short", "digest"]).groupBy("host", "path").agg(
        F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
            F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
        )).alias("won")
    )
    return addresses.join(winners, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict")
    )


def _expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each address with the hashes of its expressions. Only host depths and path lengths that
    occur among the rules can match, so only those are made: a few numbers, however many rules."""
    depths, lengths = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("rule_host", r"\.")))), F.sort_array(F.collect_set(F.length("rule_path")))
    ).first()
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.filter(F.lit(depths) if depths else F.array().cast("array<int>"), lambda n: n <= F.size("labels")),
        lambda n: F.array_join(F.slice("labels", -n, n), "."),
    )
    paths = F.transform(
        F.filter(F.lit(lengths) if lengths else F.array().cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring("path", F.lit(1), n),
    )
    return (
        addresses.withColumn("labels", labels)
        .select("host", "path", F.explode(hosts).alias("suffix"), paths.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "path", *_hashed(F.col("suffix"), F.col("prefix")))
    )


def _hashed(host: Column, path: Column) -> tuple[Column, Column]:
    digest = F.sha2(F.concat_ws("\n", host, path), 256)
    return F.substring(digest, 1, PREFIX_DIGITS).alias("short"), digest.alias("digest")
