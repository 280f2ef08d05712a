"""Each corpus operator applied to the tables of one folder, one function per query.

Every function takes (spark, folder) and works on the whole table.  Columns such
as checksums are derived from the operators' results, so that two runs can be
compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    masked_lm,
    mixing,
    packing,
    repeated_passages,
    secrets,
    simhash,
    toxicity,
)

#: Rows whose id has checksum 0 by this divisor are never learnt from.
FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document, by four-word shingles and up to four differing bits."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), words=4, max_bits=4)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How fluent every document is to a language model trained on all of them."""
    return masked_lm.score_documents(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when strings of 50 bytes known from smaller ids are removed."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents"), length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95 or more."""
    return embedding_dedup.similar_embeddings(_table(spark, folder, "embeddings"), cosine=0.95)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the bytes they decode to."""
    decoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), decoded=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document: counts by kind, and where they are."""
    found = F.col("secrets")

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.filter(found, lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        listed(found).alias("spans"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, of those with equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in training sequences of 2048, one row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out for testing."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.SourceMix(_table(spark, folder, "documents")).taken()
