"""The corpus jobs over a folder of tables, each as a function (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import (
    chat,
    decontamination,
    gram_join,
    languages,
    lexical_search,
    licenses,
    manifest,
    packing,
    quality,
    quality_classifier,
    url_filters,
    warc_packages,
)
from zonecast.session import fresh_folder
from zonecast.llm.storage import stored

URL_RULES = [
    url_filters.PathRule("allow", "org"),
    url_filters.PathRule("block", "example.org", "/es/"),
    url_filters.PathRule("block", "example.org", "/en/1"),
    url_filters.PathRule("allow", "com", "/fr/"),
    url_filters.PathRule("block", "com", "/de/"),
]
#: Hosts with one of these words in their name go on the block list.
BLOCKED_WORDS = ("casino", "pills", "spam", "porn", "viagra", "warez")

#: Rows of a table of ids and labels that may be sent to every executor: about 16 MB.
BROADCAST_ROWS = 1_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the two thirds that are not held out."""
    documents = _table(spark, folder, "documents").withColumn("held_out", languages.held_out(F.col("doc_id")))
    model = languages.fit_languages(documents.where(~F.col("held_out")))
    return languages.predict_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    statistics = stored(quality.text_statistics(documents), "text-statistics")
    return quality.judge_quality(statistics).select("doc_id", *quality.STATISTICS, "base_failed", "kept", "distance")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of every document stand in a passage of the benchmark, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(documents, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, each with its place in a training sequence of 1,024 tokens."""
    return packing.pack_pieces(stored(packing.tokenize_pieces(_table(spark, folder, "documents")), "pieces"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 85 % of its shingles."""
    return gram_join.near_duplicates(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and detected licenses of every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    own = F.transform("detections", lambda d: d["label"])
    strongest = F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / licenses.TAG
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", own)), ",").alias("labels"),
        F.greatest(strongest, F.when(F.col("n_phrases") > 0, 1 / licenses.TAG).otherwise(0.0)).alias("score"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host and path of every page, and whether the url rules or else the block list let it in."""
    host, path = url_filters.host_and_path(F.col("url"))
    pages = _table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    hosts = pages.select("host").distinct()
    listed = url_filters.fit_listed_keys(hosts, hosts.where(F.col("host").rlike("|".join(BLOCKED_WORDS))), "host")
    judged = url_filters.mark_listed(pages, listed, "host").withColumn("fits", url_filters.longest_rule(F.col("host"), F.col("path"), URL_RULES))
    verdict = F.coalesce("fits.verdict", F.when(F.col("listed"), url_filters.BLOCK).otherwise(url_filters.ALLOW))
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC packages and read back: its payload's size and digest, and what it revisits."""
    packages = stored(warc_packages.write_packages(_table(spark, folder, "pages"), fresh_folder(spark, "archives")), "packages")
    records = warc_packages.read_packages(packages, payloads=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what the formatted ones hold."""
    read = chat.read_conversations(chat.format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("rendered").cast("bigint").alias("formatted_chars"),
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted on the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", languages.held_out(F.col("doc_id")).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    if labels.count() <= BROADCAST_ROWS:
        labels = F.broadcast(labels)
    model = quality_classifier.fit_quality(documents.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = quality_classifier.score_quality(documents, model, score="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every item of the benchmark."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still proves to belong there.

    The proofs are tried on a copy in which about a seventh of the documents have another n_chars."""
    documents = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = documents.select("doc_id", "lang", manifest.row_digest(*map(F.col, fields)).alias("leaf"), F.when(tampered, manifest.row_digest(*changed)).alias("changed"))
    proved = manifest.append_manifest(leaves, group="lang", order=["doc_id"], digest="leaf")
    folded = proved.withColumn("folded_root", manifest.fold(F.coalesce("changed", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda s: s["digest"]), "")
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
