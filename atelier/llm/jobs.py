"""The operators applied to a folder of tables, each with a compact result to compare runs by.

Every job takes ``(spark, folder)``, reads ``<table>.parquet`` there and returns one
row per document, page, vector or conversation.  Texts, token ids and files are
summed up as lengths and hashes.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import bpe, chat, decontamination, html_text, language, licenses, quality, repair, sharding, simhash, token_counts, vectors, whitening
from atelier.llm.batches import small_batches
from atelier.session import new_workspace
from atelier.sources.snapshot import read_table

SHARDS = 40
#: Notices whose exact places are counted.
EXACT_NOTICES = ("mit license", "apache license", "general public license")
#: Tokens that fit in the context which over-long documents are measured against.
CONTEXT_TOKENS = 1024
#: Labelled documents held out of training, by the remainder of a checksum of their id.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, whose texts tasks will hand to Python in small batches."""
    small_batches(spark)
    return read_table(spark, folder, name)


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Check values of each conversation, read back from the shared tree of formatted turns."""
    turns = chat.read_turns(chat.chat_tree(conversations))
    ordered = F.array_sort(F.collect_list(F.struct("depth", "role", "text", "learned")))
    joined = lambda part: F.array_join(F.transform("turns", part), "")
    learned = joined(lambda t: t["learned"])
    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(joined(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), 256).alias("turns_sha256"),
            F.length(learned).cast("bigint").alias("loss_chars"),
            F.sha2(learned, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and hashes."""
    coded = bpe.round_trip(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("coded")
    return table(spark, folder, "documents").select("doc_id", coded).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order to 40 shards of equal row counts and list where each went."""
    path = f"{new_workspace(spark, 'shards')}/documents"
    sharding.write_shuffled(table(spark, folder, "documents").select("doc_id", "text"), path, "doc_id", "text", SHARDS)
    return spark.read.parquet(path).select(
        "doc_id",
        sharding.row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least 0.9; the least id of a group is kept."""
    found = vectors.near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    count = token_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    counted = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    text = html_text.extract_text(F.col("html"), html_text.learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in benchmark items, and which items these are."""
    documents = table(spark, folder, "documents")
    found = decontamination.benchmark_overlap(documents.select("doc_id", "text"), table(spark, folder, "benchmark"), "found")
    names = F.array_sort(F.col("found.items").cast("array<string>"))
    return found.select(
        "doc_id",
        F.col("found.n_words").cast("bigint").alias("n_words"),
        F.size("found.hits").cast("bigint").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.AttentionModel:
    """A quality model fitted on the labelled documents outside the held-out fold."""
    labelled = documents.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    return quality.fit_quality(labelled.where(_fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT), "doc_id", "text", "quality")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    documents = table(spark, folder, "documents")
    model = quality_model(documents, table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", (_fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Language centroids learned from the documents outside the held-out fold."""
    return language.fit_languages(documents.where(_fold("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT), "doc_id", "text", "lang")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by its nearest centroid."""
    documents = table(spark, folder, "documents")
    found = language.identify(F.col("text"), language_model(documents)).alias("found")
    return documents.select("doc_id", (_fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected")
    )


def repair_conversations(conversations: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of every ``known`` conversation, also of those that have no turn left."""
    found = known.where("conv_id is not null").distinct().join(repair.summarise(repair.repair_conversations(conversations)), "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, and the places of three common notices that are spelt exactly."""
    found = table(spark, folder, "documents").select("doc_id", licenses.license_notices(F.col("text")).alias("found"))
    exact = F.filter("found.notices", lambda n: n["phrase"].isin(*EXACT_NOTICES) & (n["edits"] == 0))
    named = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["license"]))), ",")
    likeness = F.transform("found.notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        named("exact").alias("base_labels"),
        named("found.notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one row for each, rounded down to 64ths first."""
    found = whitening.whiten(table(spark, folder, "embeddings"), step=64.0, shift=1_000_000)
    return found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )
