"""From raw documents to token records: filter, deduplicate, decontaminate, mix and encode a corpus.

Each stage takes the documents that the stage before it kept. `run` writes every stage's result to the
shared storage and reads it again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentlab.llm import decontaminate, mixture, near_duplicates, quality_rules, records, tokens
from incidentlab.llm.jobs import VOCABULARY, new_folder
from incidentlab.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject poor documents, and cut the lines that break a rule from the others.

    Rows are judged one by one. Those without text go, as do all with fewer than ten words.
    """
    cleaned = quality_rules.clean_lines(docs.select(whole_row(docs), "text")).where("kept")
    text = F.col("cleaned").alias("text")
    sizes = {"text": text, "n_chars": F.length("cleaned").cast("bigint").alias("n_chars")}
    return cleaned.select(*[sizes.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group.

    Of repeated rows one stays. Rows that share an id but not a text stay or go together; rows without an id stay.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    rows = docs.select(whole_row(docs), "doc_id", F.xxhash64("text").alias("digest"))
    first = rows.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return first.dropDuplicates(["doc_id", "digest"]).unionByName(rows.where("doc_id IS NULL")).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop each document that holds ten words in a row of a benchmark item, or a whole shorter item.

    Rows are judged one by one, so that a clean row stays whatever others have its id, or none.
    """
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, twice at most, and add each copy's place; no document is left out.

    A null source is a source of its own.
    """
    return mixture.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token records in order of their places in the mixture, and return what they hold as read back.

    Every row becomes a record, also one without an id or text.
    """
    folder = new_folder(spark, "pipeline_records")
    return records.read_records(records.write_records(docs, folder, tokens.vocabulary_file(VOCABULARY), order_by="place"), folder)


def whole_row(docs: DataFrame) -> Column:
    """All columns as one, out of the way of the names that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("source mixture", mix),
    ("token records", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; an empty table gives an empty result."""
    folder, docs = new_folder(spark, "pipeline"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
