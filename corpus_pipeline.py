"""From raw documents to encoded training texts, in five stages.

Every stage is a function of ``(spark, docs, tables_dir)`` that works on all that the stage
before has kept. Its result is written as Parquet and read again, so a later failure
does not cost earlier stages.

1. Documents that the quality classifier rejects go.
2. Of equal texts one stays, that with the smallest ``doc_id``.
3. Of each group of near-duplicates one stays, likewise.
4. Documents of which a twentieth or more lies in benchmark passages go.
5. Texts become token ids; the columns of the documents stay beside them.

Columns may have any names; those of the input stay as they are, and ``token_ids`` replaces one of that name. A null text counts
as empty: it is judged, and all such rows but the first are copies. Rows without an id count as one document if their
texts are equal. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import byte_bpe, decontamination, exact_duplicates, near_duplicates, quality, queries
from txnrisk.llm.components import free_name, stored
from txnrisk.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = queries.train_quality_model(spark, tables_dir)
    name = free_name(docs, "quality")
    return quality.score(docs, model, name).where(F.col(name) >= 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    groups = near_duplicates.find_near_duplicates(docs)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_doc_id"))
    return docs.join(others, docs["doc_id"] == others["_doc_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.find_contamination(docs, benchmark).where(queries.contaminated())
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    same = docs["doc_id"].eqNullSafe(found["_doc_id"]) & (F.xxhash64(docs["text"]) == found["_text_hash"])
    return docs.join(found, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return byte_bpe.add_token_ids(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
