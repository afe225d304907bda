"""Prepare a corpus for training: filter, deduplicate, mix and encode the documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the other tables as ``<name>.parquet``,
and returns the documents that the next stage works on. ``run`` writes every stage's result before the
next one reads it, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.bpe import encode_texts
from starload.llm.exact_dedup import duplicate_groups
from starload.llm.quality import keep_good
from starload.llm.simhash import near_duplicates
from starload.llm.source_mix import mix_sources
from starload.session import work_dir
from starload.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts, learnt from the `labels` table."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def with_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_place``: the identifier along with the row's place in its file, so that rows that share an identifier stay apart."""
    place = F.struct("doc_id", "_metadata.file_path", "_metadata.row_index").alias("_place")
    try:
        return docs.select("*", place)
    except AnalysisException:  # not read from files, so put into some first
        folder = work_dir(spark, "documents")
        docs.write.parquet(folder)
        return spark.read.parquet(folder).select("*", place)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the newest."""
    placed = with_places(spark, docs)
    dropped = duplicate_groups(placed, id_col="_place", keep="largest").filter("not kept")
    return placed.join(dropped.select(F.col("doc_id").alias("_place")), "_place", "left_anti").select(*docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: one without an identifier if there is any, else the oldest."""
    placed = with_places(spark, docs)
    dropped = near_duplicates(placed, shingle_words=4, max_distance=4, id_col="_place").filter("doc_id != component_id")
    return placed.join(dropped.select(F.col("doc_id").alias("_place")), "_place", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), decoded_col="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table. Empty tables are fine: without labels no document is rejected."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
