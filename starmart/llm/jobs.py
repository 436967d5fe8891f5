"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, sf_dir)``, reads whole tables and returns its full
result. Texts and ids come back as digests where only equality matters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chat import format_conversations
from starmart.llm.encoding import encode_texts
from starmart.llm.jaccard import near_duplicates
from starmart.llm.language import fold, identify_languages, learn_references
from starmart.llm.mixing import mix
from starmart.llm.nearest import top_matches
from starmart.llm.personal import find_personal_data
from starmart.llm.ranking import build_index, search
from starmart.llm.recurrent import score_documents
from starmart.llm.repeats import remove_repeats
from starmart.llm.repetition import quality_rules
from starmart.llm.secrets import secret_report
from starmart.llm.whitening import whiten
from starmart.sources.storage import new_run_folder
from starmart.sources.tables import read_parquet


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{sf_dir}/{name}.parquet")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out of the training."""
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    scores = score_documents(_table(spark, sf_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of the training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return identify_languages(docs, learn_references(docs.where(~held_out))).withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches for every twentieth vector, searched among all vectors."""
    return top_matches(_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    return find_personal_data(_table(spark, sf_dir, "documents"))


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation with its roles in legal order, rendered turn by turn."""
    return format_conversations(_table(spark, sf_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by component."""
    return near_duplicates(_table(spark, sf_dir, "documents"), size=3, percent=90)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and repetition of every document, and whether the quality rules keep it."""
    return quality_rules(_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_report(_table(spark, sf_dir, "documents"))


def mixture_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight in the balanced mixture, and how often the sample takes it."""
    return mix(_table(spark, sf_dir, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_weight").alias("weight"), F.col("mix_probability").alias("probability"),
        F.col("mix_sampled").alias("sampled"), F.col("mix_copies").alias("copies"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(_table(spark, sf_dir, "documents"), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier one holds."""
    return remove_repeats(_table(spark, sf_dir, "documents"), length=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, from a stored index of all documents."""
    folder = new_run_folder(spark, "ranking-index")
    build_index(_table(spark, sf_dir, "documents")).write.parquet(folder)
    return search(read_parquet(spark, folder), _table(spark, sf_dir, "benchmark"), k=50)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector on the four leading components of all distinct ones, at unit variance."""
    return whiten(_table(spark, sf_dir, "embeddings"), components=4)
