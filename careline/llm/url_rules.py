"""URL filter: allow and block rules on hosts and paths, found by a sorted sweep.

A rule ``host/path`` fits every url of the host and its subdomains whose path starts
with the rule's path; the longest fitting rule decides.  With the labels of hosts
reversed (``com.example.www.``), the hosts that a rule covers are one interval of the
sort order, and intervals are nested or apart.  A sweep along the order therefore needs
a stack of the open rules only: each rule host brings the stack that is open from there
on, every url takes the stack last seen, and rules that have closed since are passed over.

Urls are dealt out by a hash, so a host with most of the urls is spread over all sweeps.
The rules are added to each sweep; a sweep takes at least as many urls as there are rules,
so this at most doubles the rows.

Defined results: a url that is null or without ``://`` has an empty host and path and fits
no rule; among fitting rules of equal length the one with the longer host decides, then
the one that sorts last; repeated urls each get their row; result columns replace columns
of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careline.llm.columns import ascii_lower, checkpointed, fresh, row_hash

SWEEP_URLS = 500_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each host with rules, its sort key and all rules open there, from ``rule`` and ``verdict``."""
    slash = F.instr("rule", "/")
    host = ascii_lower(F.when(slash > 0, F.substring("rule", F.lit(1), slash - 1)).otherwise(F.col("rule")))
    path = F.when(slash > 0, F.substring("rule", slash, F.length("rule"))).otherwise(F.lit(""))
    each = rules.where(F.col("rule").isNotNull()).select(
        host_key(host).alias("key"), F.struct(
            F.length("rule").alias("length"), F.length(host).alias("host_length"), F.col("rule"), F.col("verdict"),
            host_key(host).alias("key"), path.alias("path")).alias("entry"))
    labels = F.split(F.expr("rtrim('.', key)"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.concat(
        F.array_join(F.slice("labels", F.lit(1), n), "."), F.lit(".")))
    hosts = each.select("key").distinct().withColumn("labels", labels) \
        .select(F.col("key").alias("at"), F.explode(above).alias("key"))
    return hosts.join(each, "key").groupBy(F.col("at").alias("key")).agg(F.collect_set("entry").alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, the deciding ``rule`` (null if none) and ``verdict``."""
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url))
    stacks = checkpointed(rule_stacks(rules))
    sweeps = 1 + urls.count() // max(SWEEP_URLS, stacks.count())
    row, sweep, key, stack = (fresh(urls, n) for n in ("_row", "_sweep", "_key", "_stack"))
    rows = urls.select(
        F.pmod(row_hash(urls), F.lit(sweeps)).alias(sweep), host_key(host).alias(key),
        F.struct(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path")).alias(row))
    opened = stacks.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(sweeps - 1).cast("bigint"))).alias(sweep),
                           F.col("key").alias(key), F.col("stack").alias(stack))
    along = Window.partitionBy(sweep).orderBy(F.col(key), F.col(row).isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = rows.unionByName(opened, allowMissingColumns=True) \
        .withColumn(stack, F.last(stack, ignorenulls=True).over(along)).where(F.col(row).isNotNull())
    fits = F.filter(stack, lambda r: F.startswith(F.col(key), r["key"]) & F.startswith(F.col(f"{row}.path"), r["path"]))
    return swept.withColumn(stack, F.array_max(fits)).select(
        f"{row}.*", F.col(f"{stack}.rule").alias("rule"),
        F.coalesce(F.col(f"{stack}.verdict"), F.lit(default)).alias("verdict"))
