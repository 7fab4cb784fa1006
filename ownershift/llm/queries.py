"""The corpus operators with production settings, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.llm.decontamination import flag_contaminated
from ownershift.llm.documents import (
    read_corpus,
    read_documents,
    text_or_empty,
    split_words,
)
from ownershift.llm.language import identify_languages, train_language_model
from ownershift.llm.licenses import scan_licenses, train_license_model
from ownershift.llm.packing import pack_documents
from ownershift.llm.quality import evaluate_quality
from ownershift.llm.simhash import group_near_duplicates
from ownershift.llm.substrings import remove_repeated_windows
from ownershift.llm.suffix_array import remove_repeated_passages
from ownershift.llm.token_files import read_token_files, write_token_files
from ownershift.llm.tokens import get_tokenizer_path
from ownershift.sources.scratch import new_scratch_path, scratch_scope

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2


def is_held_out() -> Column:
    """Return whether a document is in the test split, the third held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets the limits for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(_read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated windows and return per-document word counts and a hash of the words kept."""
    text_digest = F.sha2(F.array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_windows(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and list the items, very short ones separately."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark, list_short=True)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence and its token checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping first occurrences, and report what was found and removed."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.withColumn("has_repeat", F.col("n_repeated") > 0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence named in each document, if any."""
    docs = _read_texts(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs)).drop("text")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    with scratch_scope():
        tokenizer_path = get_tokenizer_path(FILE_TOKENIZER)
        write_token_files(
            _read_texts(spark, data_dir), output_dir, tokenizer_path, FILE_END_ID
        )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
