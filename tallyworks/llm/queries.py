"""Reports over a folder of tables: each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import alignment, contamination, exact, language, mixing, near, personal, substrings, tokens, urls, warc
from tallyworks.storage import scratch_path

TOKEN_LIMIT = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stays."""
    return near.group_near_copies(_table(spark, tables_dir, "documents")).drop("text_key")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents to source weights takes of each document."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by site rules, else by the list of addresses captured more than once."""
    pages = _table(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), "url")
    verdicts = urls.filter_urls(pages, urls.repeated_urls(pages))
    return verdicts.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "listed")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is passages that occur elsewhere too, and a digest of the rest."""
    kept = substrings.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", exact.sha256_hex(F.col("text")).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    labels = exact.label_copies(_table(spark, tables_dir, "documents"))
    return labels.withColumnRenamed("text_digest", "text_sha256")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with equal payloads stored once."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages").withColumnRenamed("page_id", "record_id"), path)
    records = warc.read_archives(spark, path)
    stored = F.col("record_type") == "response"
    return records.select(
        warc.record_number(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.split_part("payload_digest", F.lit(":"), F.lit(2))).alias("payload_digest"),
        "record_type",
        warc.record_number(F.col("refers_to")).alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; a cache given by path is reused between runs."""
    counts = tokens.count_tokens(
        _table(spark, tables_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer),
        cache or scratch_path(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees, by a checksum of their id; null ids are not in it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fit on three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    found = contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        exact.sha256_hex(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, tables_dir, "documents")
    found = personal.find_personal_data(docs, personal.train_tagger(docs))

    def listed(condition: str) -> Column:
        return F.expr(
            f"array_join(transform(filter(spans, s -> {condition}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    counts = {f"n_{k}": F.expr(f"size(filter(spans, s -> s.by_pattern and s.kind = '{k}'))").cast("bigint") for k in personal.KINDS}
    return found.select(
        "doc_id",
        *[n.alias(c) for c, n in counts.items()],
        exact.sha256_hex(listed("s.by_pattern")).alias("base_sha256"),
        listed("true").alias("spans"),
    )


def aligned_tokenizers(
    spark: SparkSession, tables_dir: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How two tokenizers cut every document, and how usual their linked tokens are in the corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (byte_level, pieces)]
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), *files)
    found = alignment.describe_alignment(aligned, alignment.count_linked_pairs(aligned))
    digest = F.when(F.col("groups") == "", "").otherwise(exact.sha256_hex(F.col("groups")))
    return found.withColumn("groups_sha256", digest).drop("groups")
