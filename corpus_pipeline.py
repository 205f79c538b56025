"""From raw documents to token ids: a pipeline of five stages over the whole corpus.

Each stage takes the documents that the one before it kept, as ``(spark, docs,
folder)``, and its result is written before the next stage reads it, so a lost
executor never repeats earlier stages.  Stages keep whatever columns documents
have; the last returns token ids.

Run it with ``spark-submit corpus_pipeline.py FOLDER``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import bpe, decontamination, jobs, language, quality, simhash
from atelier.llm.batches import small_batches
from atelier.session import build_session, new_workspace
from atelier.sources.snapshot import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    small_batches(spark)
    model = jobs.quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents near enough to one of the languages that the corpus is labelled with."""
    small_batches(spark)
    return docs.where(~language.identify(F.col("text"), jobs.language_model(docs))["rejected"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least id; ids may repeat or be missing."""
    small_batches(spark)
    return simhash.first_of_each_group(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    small_batches(spark)
    overlap = decontamination.unused_name(docs)
    found = decontamination.benchmark_overlap(docs, read_table(spark, folder, "benchmark"), overlap)
    return found.where(F.size(f"{overlap}.hits") == 0).drop(overlap)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the text they decode to as a hash."""
    small_batches(spark)
    coded = docs.select("doc_id", bpe.round_trip(F.col("text"), jobs.tokenizer_file("word_bpe_49k.json")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"), F.sha2("coded.decoded", 256).alias("decoded_sha256"), "coded.ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written under the shared work folder."""
    workspace, docs = new_workspace(spark, "corpus"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).select("doc_id", "n_tokens").show()
