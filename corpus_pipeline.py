"""The corpus pipeline: from raw documents to shards ready for training.

Bad texts go first, then all but one of each group of near copies, then texts
that hold benchmark items. What is left is mixed to the sources' target weights
and dealt into shards. Each stage's result is written to the cluster's shared
folder and read again by the next, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesledger.llm.corpus import delete_folder, documents
from salesledger.llm.decontamination import without_leaks
from salesledger.llm.mixing import mix
from salesledger.llm.near_copies import without_near_copies
from salesledger.llm.quality import only_good
from salesledger.llm.sharding import assign_shards
from salesledger.session import work_dir
from salesledger.sources.tables import read_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return only_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return assign_shards(docs)


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed and filtered documents with their ``shard``.

    The folder that the result is read from stays; those of earlier stages are
    deleted when the next stage has been written.
    """
    folder = work_dir(spark, f"corpus-pipeline-{uuid.uuid4().hex}")
    docs, before = documents(spark, tables_dir), None
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if before:
            delete_folder(spark, before)
        before = written
    return docs
