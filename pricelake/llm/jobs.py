"""Corpus jobs over a folder of Parquet tables, one function for each result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    chat_format,
    conversation_repair,
    decontamination,
    language_id,
    quality_model,
    quality_rules,
    ranked_search,
    repeats,
    secret_scan,
    simhash,
    token_files,
    tokenize,
)
from pricelake.llm.storage import written
from pricelake.session import new_run_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def encoded_and_decoded(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    tokenizer = byte_tokenizer()
    documents = table(spark, tables, "documents").select("doc_id", "text")
    encoded = tokenize.encode(documents, tokenizer).withColumn("ids", F.col("token_ids"))
    decoded = tokenize.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as packed files of token ids; what the files hold of each document."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables, "documents"), folder, byte_tokenizer())
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is linked with."""
    found = simhash.near_duplicates(table(spark, tables, "documents"), shingle=4, most_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur more than once."""
    found = repeats.remove_repeats(table(spark, tables, "documents").select("doc_id", "text"), length=200)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the size of each overlap."""
    return decontamination.contaminated(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def held_out() -> Column:
    """Whether a document takes no part in training: a fixed quarter of all documents."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from the languages of the documents that are not held out."""
    documents = table(spark, tables, "documents")
    model = language_id.train(documents.where(~held_out()))
    found = language_id.predict(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learnt from the labels of the documents that are not held out."""
    measured = written(quality_model.with_statistics(table(spark, tables, "documents").select("doc_id", "text")), "statistics")
    labels = table(spark, tables, "labels").where(~held_out()).select("doc_id", "quality")
    model = quality_model.train(measured.join(labels, "doc_id"))
    return quality_model.predict(measured, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether the adaptive rules keep it."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return quality_rules.judge(table(spark, tables, "documents")).select(*columns)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from formatted conversations."""
    formatted = chat_format.format_conversations(conversations, byte_tokenizer())
    turns = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chat_format.read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Number of secrets of each known form in every document, and where all secrets stand."""
    found = secret_scan.find_secrets(table(spark, tables, "documents").select("doc_id", "text"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id",
        *[of_kind(kind) for kind in secret_scan.FORMS],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair."""
    return conversation_repair.report(conversation_repair.repair(conversations))


def benchmark_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranked_search.search(table(spark, tables, "documents"), table(spark, tables, "benchmark"), k=20)
