"""Allow or block URLs by host and path rules, as a sort-merge range join.

A host is written with its labels reversed (``a.example.net`` becomes
``net|example|a|``), so a rule's host and all its subdomains are one interval of
keys, and intervals of different rules either nest or do not touch.  Rules and
URLs are sorted by key together.  Every interval start and end carries the stack
of rules that are open from there on, so one sweep hands each URL the rules
around it.

The sweep runs in many lanes: URLs are dealt to lanes by hash, which spreads a
popular host, and each lane gets its own copy of the interval bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sockledger.session import shuffle_partitions

#: Ends every label in a key; ``AFTER`` is the next character, which closes an interval.
LABEL_END, AFTER = "\x01", "\x02"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(action, host, path)`` as a table; ``action`` is ``allow`` or ``block``."""
    rows = [F.struct(F.lit(action).alias("action"), F.lit(host).alias("host"), F.lit(path).alias("path"))
            for action, host, path in rules]
    if not rows:
        return spark.createDataFrame([], "action string, host string, path string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_key(host: Column) -> Column:
    """Labels last to first, each with its end mark."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END), F.lit(LABEL_END))


def _enclosing_hosts(host: Column) -> Column:
    """The host itself and every domain it is part of."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _interval_bounds(rules: DataFrame) -> DataFrame:
    """``(key, open)``: from ``key`` on, up to the next bound, the rules ``open`` apply."""
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND action IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "action").distinct()
    around = rules.select(F.col("host").alias("inner_host")).distinct().select(
        "inner_host", F.explode(_enclosing_hosts(F.col("inner_host"))).alias("host"))
    stacks = around.join(rules, "host").groupBy("inner_host").agg(
        F.collect_list(F.struct("host", "path", "action")).alias("open"))
    key = host_key(F.col("inner_host"))
    start = F.struct(key.alias("key"), F.col("open"))
    end = F.struct(F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit(AFTER)).alias("key"),
                   F.filter("open", lambda r: r["host"] != F.col("inner_host")).alias("open"))
    return stacks.withColumn("key", key).select(F.inline(F.array(start, end)))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    Returns ``id_col, host, path, rule, verdict``, one row per input row; other
    input columns are not read.  A rule fits its host and all subdomains where
    the URL's path starts with the rule's path.  The longest fitting rule wins,
    then the one with the longer host, then ``block``.  Without a fitting rule
    (also for a null URL, one without ``://`` or an empty rule table) ``rule``
    is null and the verdict is ``default``.  Rules with a null field are ignored.
    """
    lanes = 4 * shuffle_partitions(urls.sparkSession)
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url_col), URL_PARTS, i), F.lit(""))
    rows = urls.select(F.col(id_col).alias("id"), F.translate(part(1), UPPER, LOWER).alias("host"),
                       part(2).alias("path"))
    rows = rows.select("*", host_key(F.col("host")).alias("key"),
                       F.pmod(F.xxhash64("id", "host", "path"), F.lit(lanes)).alias("lane"),
                       F.lit(True).alias("is_url"))
    bounds = _interval_bounds(rules).select(
        "key", "open", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"),
        F.lit(False).alias("is_url"))
    sweep = Window.partitionBy("lane").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = rows.unionByName(bounds, allowMissingColumns=True).withColumn(
        "open", F.last("open", ignorenulls=True).over(sweep)).where("is_url")
    fits = F.filter("open", lambda r: F.col("path").startswith(r["path"]) & (
        (F.col("host") == r["host"]) | F.col("host").endswith(F.concat(F.lit("."), r["host"]))))
    best = F.array_max(F.transform(fits, lambda r: F.struct(
        F.length(F.concat(r["host"], r["path"])).alias("length"), F.length(r["host"]).alias("host_length"),
        r["action"].alias("action"), F.concat(r["host"], r["path"]).alias("rule"))))
    return swept.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))


#: The same judgement for the rules of ``queries.URL_RULES``, stated over table ``pages``.
URL_VERDICTS_SQL = r"""
WITH rules(action, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parts AS (
  SELECT page_id,
         lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), '')) AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
),
ranked AS (
  SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.action,
         row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC NULLS LAST) AS place
  FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM ranked WHERE place = 1
"""
