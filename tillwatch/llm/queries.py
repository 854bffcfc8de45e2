"""The corpus operators applied to stored tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns the operator's full result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import bpe, chat, clusters, embeddings, jaccard, language, mixing, pages, quality, sharding, toxicity
from tillwatch.llm.scratch import Scratch

#: Times that the smallest source may be read while the largest is read once.
REPEATS = 2.0

#: Quality score from which a document is worth keeping.
GOOD = 0.3

#: File of token ranks in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight randomly filled shards whose row counts differ by one at most."""
    placed = sharding.shuffle_into_shards(_table(spark, sf_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(_table(spark, sf_dir, "pages"), keep=["page_id", "url"])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's expected severity, grade and whether it is toxic."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.learn_severity(docs, _table(spark, sf_dir, "labels"))
    return toxicity.grade_toxicity(docs, model, keep=["doc_id"])


def _documents_with_held_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with ``held_out``: a fifth of them, by id, that no model learns from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return _table(spark, sf_dir, "documents").withColumn("held_out", held_out)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and 1 for those to keep; a fifth of the documents, by id, is held out from learning."""
    docs = _documents_with_held_out(spark, sf_dir)
    trees = quality.learn_quality(docs.where(~F.col("held_out")), _table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, trees, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents, by id, is held out from learning."""
    docs = _documents_with_held_out(spark, sf_dir)
    model = language.fit_language_model(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.predict_language(docs, model, keep=["doc_id", "held_out"])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    return jaccard.similar_documents(_table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("n_shingles").cast("long").alias("n_shingles"), F.col("component").alias("component_id")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in the order of a mixture that reads small sources up to ``REPEATS`` times."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"), repeats=REPEATS).select("doc_id", "source", "epoch", "part")


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as training text from the perspective of each participant."""
    return chat.rotate_perspectives(_table(spark, sf_dir, "conversations"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and the group it belongs to; the first of each group is kept."""
    return embeddings.similar_vectors(_table(spark, sf_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every complete vector's cluster and distance, with the inertia of the cluster and of all, and a digest of the centroid."""
    found = clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))
    assigned = Scratch(spark).keep(found.assigned, "assigned")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    told = [(k, own, sum(inertia.values()), digests[k]) for k, own in inertia.items()]
    told = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(told), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens: how many, and digests of their ids and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    encoded = bpe.encode_texts(_table(spark, sf_dir, "documents"), ranks, keep=["doc_id"])
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
