"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentlab.llm import (
    byte_dedup, chat, decontaminate, fill_in_middle, importance, line_templates as templates, mixture, near_duplicates as near, quality_classifier,
    quality_rules, records, substring_dedup, tokens,
)
from incidentlab.session import shared_root
from incidentlab.sources.tables import read_table

VOCABULARY, EXACT_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines whose template recurs in ten documents or more."""
    return templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def substring_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once sequences of 35 words found elsewhere are removed."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items of each document that windows of ten benchmark words hit."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document keeps once strings of 200 bytes found elsewhere are removed."""
    return byte_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records and report each as read back."""
    folder = new_folder(spark, "token_records")
    index = records.write_records(read_table(spark, data_dir, "documents"), folder, tokens.vocabulary_file(VOCABULARY))
    return records.read_records(index, folder)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), tokens.vocabulary_file(VOCABULARY))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, cleaned text and verdict of each document by line-first rules."""
    return quality_rules.clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("cleaned").alias("cleaned_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among those that share 80 % of their five-word shingles."""
    return near.group_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each document, and their places, in a mixture that reads no source more than twice."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "source", "copy", "place")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the ids, by checksum, is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scores = quality_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of each document by its likeness to the benchmark items, and ranks of the twentieth that is drawn."""
    return importance.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, sizes and digest of each document's fill-in-the-middle example, and of the text restored from it."""
    examples = fill_in_middle.restore_texts(fill_in_middle.to_examples(read_table(spark, data_dir, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with a mask of the assistant's tokens, and report sizes and digests of what is read back."""
    vocabulary = tokens.vocabulary_file(EXACT_VOCABULARY)
    back = chat.read_conversations(chat.format_conversations(turns, vocabulary), vocabulary)
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"), digest(learnt).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def digest(text: Column | str) -> Column:
    """SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def new_folder(spark: SparkSession, job: str) -> str:
    """The URI of a folder that only this run uses, in the storage that all executors share."""
    root = re.sub("^(file:)?/+", "file:///", shared_root(spark))
    return f"{root}/corpus/{job}/{uuid.uuid4().hex}"
