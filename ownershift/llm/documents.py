"""Shared DataFrame helpers for corpus operators: readers, tokenization, keys and result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.distributed.sizes import input_bytes
from ownershift.session import scoped_settings
from ownershift.sources.scratch import stage
from ownershift.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# ASCII whitespace characters, the only word delimiters.
WHITE_SPACE = r"\x20\x09-\x0D"

DOC_KEY_COLUMNS = ["doc", "variant"]
_MIN_BYTES_PER_TASK = 2**20
_SMALL_CORPUS_BYTES = 2**27
_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a small table with too few files to avoid idle cores."""
    docs = read_corpus(spark, data_dir, "documents")
    size_bytes = input_bytes(docs)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    needs_repartition = (
        size_bytes <= _SMALL_CORPUS_BYTES and len(docs.inputFiles()) < num_partitions
    )
    return docs.repartition(num_partitions, "doc_id") if needs_repartition else docs


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def document_key() -> list[Column]:
    """Build ``DOC_KEY_COLUMNS``: non-null, ordered by id, and distinct for each text of an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("variant")]


def nest_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unnest_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and the optional ``result`` struct, which takes precedence."""
    columns = {
        name.lower(): F.col(struct)[name].alias(name)
        for struct in ("row", "result")
        if struct in df.columns
        for name in df.schema[struct].dataType.names
    }
    return df.select(*columns.values())


def add_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    return unnest_columns(nest_columns(docs, result.alias("result")))


def stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Stage ``df`` and have Spark delete its shuffle files as soon as staging completes."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)
