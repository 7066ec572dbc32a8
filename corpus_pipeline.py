"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and writes its result
as Parquet below spark.checkpoint.dir, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import decode, default_rank_file, with_token_ids
from ledgerline.llm.decontaminate import benchmark_matches
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.pseudonyms import pseudonymize, session_key
from ledgerline.llm.scratch import new_folder
from ledgerline.llm.toxicity import fit_on_labels

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below TOXIC_FROM; the model learns from the table of labels."""
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.score(docs, to="__toxicity").where(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data; n_chars follows the text."""
    return pseudonymize(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and whether these decode to the text again."""
    ranks = default_rank_file()
    encoded = with_token_ids(docs, ranks).withColumn("n_tokens", F.size("token_ids").cast("long"))
    return encoded.withColumn("lossless", decode(F.col("token_ids"), ranks) == F.encode(F.coalesce("text", F.lit("")), "utf-8"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents below sf_dir after all stages."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
