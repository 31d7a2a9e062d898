"""Ready-made queries: each corpus operator over the whole tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.llm import (byte_bpe, decontamination, host_rules, main_text, merkle, mixing, near_duplicates,
                          quality_classifier, repeated_passages as passages, token_alignment, url_rules, warc)
from careline.llm import personal_data as finder
from careline.llm.columns import ascii_lower, checkpointed, count_words
from careline.sources.files import new_run_dir

#: Rules for the ``url_verdicts`` query.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, tables_dir, "documents")
    sized = checkpointed(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mixing.mix(sized, F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether its own text and its source pass the rules."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    counted = checkpointed(host_rules.count_text(docs).select("doc_id", "source", *host_rules.COUNTS))
    return host_rules.judge(counted).select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "host_failed")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides about every page's url, and how."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES])))
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one to keep."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    runs = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", runs.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds email and IP addresses, card and phone numbers."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    proposed = checkpointed(finder.propose(docs).drop("text"))
    found = finder.choose(proposed, finder.fit(spark))
    count = lambda kind: F.size(F.filter("exact_spans", lambda s: s["kind"] == finder.KINDS.index(kind)))
    return found.select("doc_id", *[count(k).cast("bigint").alias(f"n_{k}") for k in finder.KINDS],
                        F.sha2(finder.span_text(F.col("exact_spans")), 256).alias("base_sha256"),
                        finder.span_text(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in a new folder, as read back from there."""
    folder = new_run_dir(spark, "page_archives")
    warc.write_archives(table(spark, tables_dir, "pages"), folder, key="page_id", payload="html")
    return warc.read_archives(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality and not toxic, and whether to keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    model = quality_classifier.fit(docs, table(spark, tables_dir, "labels"), good)
    return quality_classifier.score(docs, model).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as byte-level tokens, and what those decode to.

    ``tokenizers`` is the folder of vocabulary files; without it, ``TOKENIZER_DIR`` names it.
    """
    ranks = byte_bpe.load_ranks(spark, _tokenizer(tokenizers, "byte_bpe_50k.tiktoken"))
    docs = table(spark, tables_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("t"))
    return docs.select("doc_id", (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def token_alignment_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are.

    ``tokenizers`` is the folder of vocabulary files; without it, ``TOKENIZER_DIR`` names it.
    """
    files = token_alignment.load_tokenizers(
        spark, _tokenizer(tokenizers, "byte_bpe_50k.json"), _tokenizer(tokenizers, "piece_bpe_32k.model"))
    docs = table(spark, tables_dir, "documents").select("doc_id", token_alignment.align(F.col("text"), files).alias("t"))
    aligned = checkpointed(docs.select("doc_id", "t.n_a", "t.n_b", "t.links", F.when(
        F.col("t.n_a") > 0, F.sha2("t.groups", 256)).otherwise("").alias("groups_sha256")))
    weights = token_alignment.weigh_links(F.col("links"), token_alignment.count_links(aligned))
    size = F.size("links").cast("bigint")
    return aligned.select("doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"), weights.alias("w"), "groups_sha256") \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "w.n_best", "w.count_sum", "groups_sha256")


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every document, checked against documents of which some were altered.

    Of the documents whose id has a checksum divisible by 3, the text is put in lower case first.
    """
    docs = table(spark, tables_dir, "documents")
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(altered, digest(ascii_lower(F.col("text")))).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", digest(F.col("text"))).withColumn("found", found).select("doc_id", "lang", "leaf", "found")
    proved = merkle.prove(checkpointed(leaves)).withColumn("folded_root", merkle.fold(F.col("found"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
