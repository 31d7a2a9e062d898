"""Quality rules for documents and for the hosts they come from.

Every document is tested by rules on its own text.  The failures of each rule are
then counted by host, and each host's failure rate is drawn towards the rate usual
among all hosts by a beta prior fitted to them, so that a few documents do not
condemn a host.

The drawn-in rate sets how strictly a host's documents are judged.  Where it is usual or
lower, a document goes if it fails a rule; the higher it is, the closer to a limit a
document may not come, up to half way to it.  A host whose rate passes ``max_rate`` for
any rule is rejected with all its documents.

Everything is built-in expressions.  Host counts are summed before they are shuffled,
and only hosts judged more strictly than usual are joined back.

Defined results: a null text has no words; documents with a null host are judged as one
host; repeated rows count each; columns named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.llm.columns import WORD, fresh
from careline.sources.files import new_run_dir, store_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 1
MAX_HOST_RATE = 0.9
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _neighbours(array: Column, make) -> Column:
    """``make(x, next)`` for each element of an array; ``next`` is null at the end."""
    return F.zip_with(array, F.slice(array, F.lit(2), F.greatest(F.size(array), F.lit(1))), make)


def count_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text counts that the rules use.

    Repeated three-word windows are found by their hashes.  Most texts have none, which
    a set shows; only for the others are the windows sorted to place the repeats.
    """
    docs = docs.drop(*COUNTS)
    words, hashes, sorted_, repeats = (fresh(docs, n) for n in ("_words", "_hashes", "_sorted", "_repeats"))
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    pairs = _neighbours(F.col(hashes), lambda a, b: F.xxhash64(a, b))
    out = docs.withColumn(words, F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))).withColumns({
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        hashes: F.transform(words, lambda w: F.xxhash64(w)),
    }).drop(words)
    # Two equal neighbouring pairs are an equal window of three.
    out = out.withColumn(hashes, pairs).withColumn(hashes, pairs) \
        .withColumn(hashes, F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))))
    out = out.withColumn(sorted_, F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    both = _neighbours(F.col(sorted_), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
                       .otherwise(F.array().cast("array<int>")))
    out = out.withColumn(repeats, F.array_sort(F.array_distinct(F.flatten(both))))
    covered = _neighbours(F.col(repeats), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda s, x: s + x), F.lit(0).cast("bigint"))) \
        .drop(hashes, sorted_, repeats)


def rules(strictness: Callable[[str], Column] = lambda rule: F.lit(1)) -> dict[str, Column]:
    """Each rule is true for a document that fails it; a strictness of two doubles what counts against it."""
    return {
        "short": F.col("n_words") < MIN_WORDS * strictness("short"),
        "repetitive": 100 * F.col("n_repeat_words") * strictness("repetitive") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "symbols": F.col("n_symbols") * strictness("symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"),
    }


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return rules()["short"] | rules()["repetitive"]


def host_rates(counted: DataFrame, host: str = "source") -> DataFrame:
    """Per host and rule: documents, failures, the failure rate drawn in by the prior, and the usual rate.

    The prior's mean and strength match the mean and variance of the rates of all hosts,
    less the variance that comes from hosts having few documents.
    """
    by_rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_{name}").alias("failures"))
                                  for name in rules()])).alias("r")
    each = counted.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(c).alias(f"_{n}") for n, c in rules().items()])
    each = each.select("host", "documents", by_rule).select("host", "documents", "r.*")
    rate = F.col("failures") / F.col("documents")
    prior = each.groupBy("rule").agg(F.avg(rate).alias("usual"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var"),
                                     F.avg(1 / F.col("documents")).alias("chance"))
    spread = F.col("usual") * (1 - F.col("usual"))
    var = F.col("var") - spread * F.col("chance")
    strength = F.when(var > 0, F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.try_divide(spread, var) - 1))) \
        .otherwise(F.lit(1e6))
    return each.join(prior.withColumn("strength", strength), "rule").select(
        "host", "rule", "documents", "failures",
        ((F.col("failures") + F.col("usual") * F.col("strength")) / (F.col("documents") + F.col("strength")))
        .alias("rate"), "usual")


def strict_hosts(counted: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Hosts judged more strictly than usual: whether they are rejected, and their strictness by rule."""
    excess = F.coalesce(F.try_divide(F.col("rate") - F.col("usual"), 1 - F.col("usual")), F.lit(0.0))
    strictness = 1 + F.greatest(F.lit(0.0), F.least(F.lit(1.0), excess))
    return host_rates(counted, host).withColumn("strictness", strictness).groupBy("host").agg(
        F.max(F.col("rate") > max_rate).alias("rejected"),
        *[F.max(F.when(F.col("rule") == name, F.col("strictness"))).alias(name) for name in rules()]) \
        .where(F.col("rejected") | (F.greatest(*rules()) > 1))


def judge(counted: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``counted`` with ``base_failed``, ``host_failed`` and ``kept``.

    ``host_failed`` marks documents of rejected hosts, and those that do not fail by
    ``base_failed`` but by the rules as strict as they are for their host.
    """
    counted = counted.drop("base_failed", "host_failed", "kept")
    strict = fresh(counted, "_strict_host")
    hosts = strict_hosts(counted, host, max_rate).select(F.struct("*").alias(strict))
    of_host = rules(lambda rule: F.coalesce(F.col(f"{strict}.{rule}"), F.lit(1.0)))
    failed = of_host["short"] | of_host["repetitive"] | of_host["symbols"]
    return counted.join(hosts, F.col(f"`{host}`").eqNullSafe(F.col(f"{strict}.host")), "left") \
        .withColumn("base_failed", base_failed()) \
        .withColumn("host_failed", F.coalesce(F.col(f"{strict}.rejected"), F.lit(False)) | (~F.col("base_failed") & failed)) \
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")).drop(strict)


def drop_low_quality(docs: DataFrame, text: str = "text", host: str = "source", **options) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Documents are stored with their counts first, so that texts are counted once and the
    verdict filters stored numbers.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                         F.col(text).alias("text"), F.col(host).alias("host"))
    counted = store_table(count_text(packed).drop("text"), new_run_dir(docs.sparkSession, "counted_documents"))
    return judge(counted, "host", **options).where("kept").select("document.*")
