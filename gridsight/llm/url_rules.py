"""Judge urls by host and path rules with a sort-merge range join.

A url is written under each domain it belongs to as a key: the domain's labels
from the last to the first, then the path.  A rule covers exactly the keys that
begin with its own key, an interval in sort order.  Rules and keys are sorted
together and swept once with a stack of the rules that are open at that point;
the innermost one applies.  Keys are dealt out by ranges, and a rule is copied
to each range that its interval touches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm.common import corpus

PATH_MARK = "\x01"
LAST = "\U0010ffff"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` and `path`; both are empty for a null url or one without `://`."""
    rest = F.coalesce(F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def _key(labels, path):
    return F.concat(F.array_join(labels, "."), F.lit(PATH_MARK), path)


def matching_rules(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """`key` and `covers` (the innermost rule's key) for the distinct keys that a rule covers."""
    spark = keys.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = keys.select("key").distinct()
    # Cut points from at most 20 keys a range; they decide only how even the ranges are.
    seen = sorted(r[0] for r in keys.orderBy(F.xxhash64("key")).limit(20 * parts).collect())
    cuts = sorted(set(seen[20::20]))

    @F.pandas_udf("array<int>")
    def ranges(first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_right(cuts, a), bisect_right(cuts, z) + 1)) for a, z in zip(first, last)])

    def sweep(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, active = None, []
        for frame in frames:
            found = []
            for at, key, is_url in zip(frame["part"], frame["key"], frame["is_url"]):
                if at != part:
                    part, active = at, []
                while active and not key.startswith(active[-1]):
                    active.pop()
                if not is_url:
                    active.append(key)
                elif active:
                    found.append((key, active[-1]))
            yield pd.DataFrame(found, columns=["key", "covers"])

    dealt = (keys.select(F.explode(ranges("key", "key")).alias("part"), "key", F.lit(True).alias("is_url"))
             .unionByName(rules.select("key").distinct().select(
                 F.explode(ranges("key", F.concat("key", F.lit(LAST)))).alias("part"), "key",
                 F.lit(False).alias("is_url"))))
    return (dealt.repartition(parts, "part").sortWithinPartitions("part", "key", "is_url")
            .mapInPandas(sweep, "key string, covers string"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each page.

    `rules` has `host`, `path` and `verdict`.  A rule fits its host and every
    subdomain if the url's path begins with the rule's.  The longest rule decides
    (the deeper host, then the longer path), `block` if two are the same.  Urls
    without a rule get `otherwise` and a null `rule`.
    """
    pages = with_host_and_path(pages)
    reverse = F.reverse(F.split("host", r"\."))
    rules = rules.select(_key(reverse, F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict",
                         F.size(reverse).alias("depth"))
    rules = rules.groupBy("key").agg(F.max(F.struct("depth", F.length("rule").alias("length"), "verdict", "rule")).alias("rule"))
    urls = pages.select("host", "path").distinct().where("host != ''")
    keys = urls.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(reverse)))).select(
        "host", "path", _key(F.slice(reverse, F.lit(1), F.col("depth")), F.col("path")).alias("key"))
    covered = matching_rules(keys, rules).join(rules.withColumnRenamed("key", "covers"), "covers")
    best = keys.join(covered, "key").groupBy("host", "path").agg(F.max("rule").alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns], F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(corpus(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
