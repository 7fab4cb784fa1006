"""Remove repeated word spans from documents."""

from __future__ import annotations

import re
from itertools import compress
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ownershift.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    stage_with_shuffle_cleanup,
    unnest_columns,
    nest_columns,
)

_WORD_AND_GAP = re.compile(rb"\S+\s*")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_repeated": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)


def _remove_text_spans(
    text: bytes | None, spans: list[dict] | None, keep_first: bool
) -> dict[str, Any]:
    if not spans:
        empty_stats = {"n_repeated": 0, "n_removed": 0, "removed_spans": []}
        return {"text": text, "n_words": len((text or b"").split())} | empty_stats
    words = _WORD_AND_GAP.findall(text)
    is_repeated, is_removed = np.zeros((2, len(words)), bool)
    for span in spans:
        is_repeated[span["start"] : span["end"]] = True
        is_removed[span["start"] : span["end"]] |= not (keep_first and span["is_first"])
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    return {
        "text": (
            b"".join(compress(words, (~is_removed).tolist())) if boundaries else text
        ),
        "n_words": len(words),
        "n_repeated": int(is_repeated.sum()),
        "n_removed": int(is_removed.sum()),
        "removed_spans": list(zip(boundaries[::2], boundaries[1::2])),
    }


def remove_spans(docs: DataFrame, spans: DataFrame, keep_first: bool) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, optionally keeping first occurrences.

    Adds ``removed_spans`` and the input word counts ``n_words``, ``n_repeated`` and ``n_removed``.
    Words are removed along with their trailing whitespace. Texts with nothing to remove, including
    nulls, are unchanged.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans)
        return pa.array(
            (
                _remove_text_spans(text.as_py(), doc_spans.as_py(), keep_first)
                for text, doc_spans in pairs
            ),
            _RESULT_TYPE,
        )

    span = F.struct("start", "end", "is_first")
    # Stage the spans so both sides of the join are scans and Spark can split skewed partitions.
    spans_by_doc = stage_with_shuffle_cleanup(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_set(span).alias("spans"))
    )
    rows = nest_columns(docs, *document_key()).join(
        spans_by_doc, DOC_KEY_COLUMNS, "left"
    )
    rows = rows.select(
        "row",
        remove_spans_udf(F.col("row.text").cast("binary"), "spans").alias("result"),
    )
    return unnest_columns(rows).withColumn("text", F.col("text").cast("string"))
