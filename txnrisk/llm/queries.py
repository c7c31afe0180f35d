"""The corpus jobs, each a function of ``(spark, tables_dir)`` over the standard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    byte_bpe, decontamination, exact_duplicates, fill_in_middle, mixing, near_duplicates, quality, repeated_spans, sharding, token_counts,
    url_filter, whitening,
)
from txnrisk.sources.tables import table_path

SHARDS = [f"shard-{i:04d}" for i in range(256)]
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
CONTAMINATED_SHARE = 20
"""A document is contaminated if one word in so many, or more, lies in a benchmark passage."""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out() -> Column:
    """Documents whose labels no model may see: a third of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(spark: SparkSession, tables_dir: str) -> quality.AttentionModel:
    labels = _table(spark, tables_dir, "labels").where(~held_out())
    return quality.train(_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from its text alone."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, train_quality_model(spark, tables_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.count_by_line(_table(spark, tables_dir, "documents"), byte_bpe.read_ranks())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    kept = repeated_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, judged by its URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items every document holds passages of, and how much of it they cover."""
    found = decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicates.find_exact_duplicates(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each, with the check values of the fit."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    rows = whitening.transform(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    made = fill_in_middle.restore(fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix with weighted sources takes of every document."""
    return mixing.mix(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
