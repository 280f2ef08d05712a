"""A corpus prepared for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and gives the documents that the next one
works on; the last gives the packed sequences.  ``run`` applies them in order and
stores every stage's rows, so a stage that fails can start from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.exact_dedup import comparable_text, exact_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.secrets import redact_secrets
from cohortlens.llm.simhash import simhash_groups
from cohortlens.llm.toxicity import learn_toxicity, toxicity_score
from cohortlens.llm.work import WorkTables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below a half, by a model learnt from the folder's labels."""
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set with equal texts; of rows that repeat an id with its text, one.

    Rows are told apart by id and text together, so ids may repeat or be null.
    """
    kept = exact_duplicates(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("_copy")).distinct()
    keyed = docs.withColumn("_copy", F.struct("doc_id", F.sha2(comparable_text(F.col("text")), 256)))
    return keyed.dropDuplicates(["_copy"]).join(kept, "_copy", "left_semi").drop("_copy")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    Rows with one id share their fate, and so do those without an id.
    """
    groups = simhash_groups(docs, words=4, max_bits=4)
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with every secret in their texts replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs, tables = spark.read.parquet(f"{folder}/documents.parquet"), WorkTables(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = tables.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
