"""Text-preparation jobs over a folder of tables (documents, benchmark, labels, conversations).

Each job applies one operator of this package to its whole table and derives compact
columns, such as counts and digests, from what the operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import chat, decontamination, embedding_links, language_id, packing, quality, secrets, simhash, suffix_dedup, toxicity
from cadenza.llm.text import id_remainder, stored
from cadenza.plans.warehouse import spread_small_input


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spread_small_input(_table(spark, sf_dir, "documents").select("doc_id", *columns))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which items."""
    find = decontamination.contamination(_table(spark, sf_dir, "benchmark"))
    found = _documents(spark, sf_dir, "text").select("doc_id", find("text").alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier in the corpus."""
    left = suffix_dedup.remove_repeats(_documents(spark, sf_dir, "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of documents it is linked to."""
    prints = _documents(spark, sf_dir, "text").select("doc_id", simhash.fingerprint("text").alias("fingerprint"))
    return simhash.groups(stored(prints)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The credentials in every document, and a digest of the text without them."""
    forest = secrets.train(secrets.made_up_findings(spark))
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scanned = documents.select("doc_id", secrets.scan("text", forest).alias("scanned"))
    found = secrets.found(F.col("scanned"))
    return scanned.select(
        "doc_id",
        (F.size("scanned") - 1).cast("long").alias("n_candidates"),
        F.size(found).cast("long").alias("n_secrets"),
        found.alias("secrets"),
        F.sha2(secrets.redacted(F.col("scanned")), 256).alias("redacted_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents that are not held out."""
    documents = _documents(spark, sf_dir, "text")
    measured = stored(documents.select("doc_id", quality.text_statistics("text").alias("statistics")))
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = quality.train(measured.where(~held_out).join(labels, "doc_id"))
    score = quality.scorer(model)("statistics")
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    documents = _documents(spark, sf_dir, "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    score = toxicity.scorer(toxicity.train(documents.join(labels.where(~held_out), "doc_id")))
    return documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, sf_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training text, summed up by what that text reads back as."""
    formatted = chat.format_conversations(rows)
    read = formatted.select(
        "conv_id",
        "formatted",
        chat.parse(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        "exact",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "exact",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from those whose language is known and that are not held out."""
    documents = _documents(spark, sf_dir, "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    predict = language_id.predictor(language_id.train(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings that point in almost the same direction as others with their label."""
    return embedding_links.link_embeddings(_table(spark, sf_dir, "embeddings"), threshold=0.93)
