"""From raw documents to token ids, in five stages that each take what the one before kept.

``run`` writes every stage's result to the shared checkpoint folder and reads
it back for the next.  Run it with a session whose ``spark.checkpoint.dir`` all
executors reach, and TOKENIZER_DIR naming the folder of token ranks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm import bpe, jaccard, language, mixing, toxicity
from tillwatch.llm.queries import RANKS, REPEATS
from tillwatch.llm.scratch import Scratch, copied_if_small

#: Probability that a text must have for its likeliest language to be kept.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, and those whose language cannot be told.

    The model learns from the stored documents with a language; the language
    noted for a document is not looked at when it is judged.
    """
    model = language.fit_language_model(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    told = language.predict_language(docs, model)
    return told.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents graded above 0 by a model learned from the labelled documents."""
    model = toxicity.learn_severity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.grade_toxicity(docs, model).where(~F.col("toxic")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones.

    Of several rows with that id, the first by text stays.  Documents without an
    id cannot be named, so all of them stay.
    """
    scratch = Scratch(spark)
    groups = scratch.keep(jaccard.similar_documents(docs).where("id is not null"), "groups")
    known = groups.groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("rows"), F.min("component").alias("first"))
    others = scratch.keep(known.where("doc_id <> first").select("doc_id"), "others")
    repeated = scratch.keep(known.where("doc_id = first and rows > 1").select("doc_id"), "repeated")
    kept = docs.join(copied_if_small(others), "doc_id", "left_anti")
    again = kept.join(copied_if_small(repeated), "doc_id", "left_semi")
    firsts = again.withColumn("__row", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))).where("__row = 1")
    return kept.join(copied_if_small(repeated), "doc_id", "left_anti").select(*docs.columns).unionByName(firsts.select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources until the sources have their weights; every document stays at least once."""
    return mixing.mix_sources(docs, repeats=REPEATS).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    return bpe.encode_texts(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("mixture", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the result of the last."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
