"""Prepare a document corpus for language-model training.

The stages run in order, each over all that the one before it kept: reject
poor texts, keep one document of each group of near duplicates, blank out
secrets, sample to a balanced mixture, and encode. A stage's result is stored
in the session's shared checkpoint folder before the next one reads it, so a
lost executor never repeats more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import encode_texts
from starmart.llm.jaccard import near_duplicates
from starmart.llm.mixing import mix, repeat_sampled
from starmart.llm.repetition import keep_good_texts
from starmart.llm.secrets import redact_secrets
from starmart.sources.storage import checkpoint_df, new_run_folder
from starmart.sources.tables import read_parquet

#: Marked documents that are sent to all tasks, of 9 bytes each; more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves, null texts among them."""
    return keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents that share an id are told apart by their texts, and rows equal in
    both count once. Null ids come after all others. A text without words, null
    included, has no duplicates but those with its id.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(key.alias("key"), F.struct(F.col("doc_id").isNull(), "doc_id", key.alias("key")).alias("by_id"))
    rows = rows.groupBy("key").agg(F.first("by_id").alias("by_id"), F.count("*").alias("copies"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    kept = groups.distinct().join(rows, "key").groupBy("component_id").agg(F.min("by_id").alias("first"))
    # What sets a document apart: another one stays for it, or it comes several times.
    marks = checkpoint_df(
        rows.join(kept.select(F.col("first.key").alias("kept")), F.col("key") == F.col("kept"), "left")
        .where("kept is null or copies > 1").select(F.col("key").alias("marked key"), F.col("kept").isNotNull().alias("stays once"))
    )
    if marks.count() <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    keyed = docs.withColumn("key of text", key)
    same = F.col("key of text") == F.col("marked key")
    single = keyed.join(marks, same, "left_anti")
    if not marks.where("`stays once`").isEmpty():
        several = keyed.join(marks.where("`stays once`"), same, "left_semi")
        single = single.unionByName(several.dropDuplicates(["key of text"]))
    return single.select(docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, keeping every document; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample as many tokens as there are, so that sources, languages and topics meet their targets.

    Documents of rare kinds come several times, with the same id. A null text has
    no tokens.
    """
    return repeat_sampled(mix(docs)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text and the text they decode to; a null text counts as empty."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", blank_out_secrets),
    ("source mixture", sample_mixture),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_parquet(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = read_parquet(spark, folder)
    return docs
