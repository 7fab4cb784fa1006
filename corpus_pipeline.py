"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.llm.decontamination import drop_contaminated
from ownershift.llm.documents import (
    read_corpus,
    read_documents,
    unnest_columns,
    nest_columns,
)
from ownershift.llm.language import filter_by_language_score, train_language_model
from ownershift.llm.packing import pack_documents
from ownershift.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, is_held_out
from ownershift.llm.simhash import drop_near_duplicates
from ownershift.llm.substrings import remove_repeated_windows
from ownershift.llm.tokens import get_tokenizer_path
from ownershift.sources.scratch import stage_with_cleanup


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labeled languages."""
    return filter_by_language_score(
        docs, train_language_model(docs.where(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word spans and recompute ``n_chars`` for the affected documents."""
    deduped_df = remove_repeated_windows(
        nest_columns(docs, F.col("doc_id"), F.col("text")), window=35
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unnest_columns(
        deduped_df.select(
            "row", F.struct("text", n_chars.alias("n_chars")).alias("result")
        )
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token IDs, into 4096-token sequences."""
    packed_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, stage_fn, spark, docs, sf_dir)
    return docs
