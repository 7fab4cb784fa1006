"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to find candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownershift.distributed.graphs import connected_components
from ownershift.distributed.skew import lookup_join
from ownershift.errors import InvalidArgument
from ownershift.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from ownershift.llm.golay import (
    INDEX_BITS,
    MAX_HAMMING_DISTANCE,
    WORD_BITS,
    nearby_indices,
)
from ownershift.sources.scratch import stage

_BITS = 64
_SHINGLES_PER_VOTE = 2**16 - 1

# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). Only ASCII
    letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocking keys that combine each segment with each Golay index of the next segment.

    If two fingerprints differ in at most two bits, at least one of the three segments matches
    exactly and the next is within the Golay code's error tolerance.
    """
    for batch in batches:
        fingerprints = batch["bits"].to_numpy()
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        for segment_index, segment in enumerate(segments):
            golay_indices = nearby_indices(
                segments[(segment_index + 1) % len(segments)]
            )
            keys = (
                segment_index << WORD_BITS | segment[:, None]
            ) << INDEX_BITS | golay_indices
            rows, columns = np.nonzero(np.diff(keys, axis=1, prepend=-1))
            yield pa.record_batch(
                {"key": keys[rows, columns], "bits": fingerprints[rows]}
            )


def _hamming_distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _to_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), _BITS // 4, "0"))


def _pairs_via_midpoints(fingerprints: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting the near-duplicate fingerprints in oversized buckets.

    Near duplicates are within one bit of a common midpoint, and each midpoint has at most 65 such
    fingerprints. Each is paired only with the one nearest the midpoint, keeping the work linear.
    """
    flip_masks = F.array(
        F.lit(0), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(_BITS))
    )
    exploded = fingerprints.select(
        F.col("bits").alias("a"), F.explode(flip_masks).alias("flip")
    )
    midpoint = F.col("a").bitwiseXOR(F.col("flip"))
    nearest = F.first("a").over(
        Window.partitionBy(midpoint).orderBy(F.col("flip") != 0, "a")
    )
    return exploded.select("a", nearest.alias("b"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all distinct ``bits`` values within ``max_distance``.

    Fingerprints are self-joined on their blocking keys and filtered by Hamming distance. Buckets
    larger than ``max_bucket_size``, as produced by dense clusters of near duplicates, skip the join
    and are connected exactly via midpoints. The threshold affects only the plan, never the groups.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise InvalidArgument(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    blocking_keys = stage(
        fingerprints.select("bits").mapInArrow(
            _generate_blocking_keys, "key long, bits long"
        )
    )
    shared_keys = stage(blocking_keys.groupBy("key").count().where(F.col("count") > 1))
    candidates = stage(lookup_join(blocking_keys, shared_keys, "key", "inner"))
    is_oversized = F.col("count") > max_bucket_size
    small_buckets = candidates.where(~is_oversized).select("key", "bits")
    joined = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b"), "key")
        .where("a < b")
        .drop("key")
    )
    pairs = joined.union(
        _pairs_via_midpoints(candidates.where(is_oversized).select("bits").distinct())
    )
    return pairs.where(_hamming_distance("a", "b").between(1, max_distance))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, key, fingerprint (``bits``) and group representative (``leader``)."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("bits")
    fingerprints = stage(docs.select("doc_id", *document_key(), fingerprint_col))
    # Deduplicate identical fingerprints before comparing them.
    distinct = stage(
        fingerprints.groupBy("bits").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("own")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct, max_distance).select(
            _to_hex("a").alias("a"), _to_hex("b").alias("b")
        )
    )
    labelled = distinct.withColumn("node", _to_hex("bits")).join(
        components, "node", "left"
    )
    labelled = stage(
        labelled.select("bits", "own", F.coalesce("component", "node").alias("label"))
    )
    representatives = labelled.groupBy("label").agg(F.min("own").alias("leader"))
    representative_lookup = stage(
        lookup_join(labelled, representatives, "label").select("bits", "leader")
    )
    return lookup_join(fingerprints, representative_lookup, "bits")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, with null ids sorted last. Null
    and empty texts have fingerprint 0 and are grouped like any other. A fingerprint bit is 0 when
    its majority vote is tied.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        _to_hex("bits").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``group_near_duplicates``.

    Ties are broken by the smallest text hash, then by the remaining columns cast to a single
    string.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    representatives = stage(grouped.select("leader.doc", "leader.variant").distinct())
    # Partial aggregation deduplicates rows before the shuffle, which the join then reuses.
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    deduplicated = (
        nest_columns(docs, *document_key()).groupBy(DOC_KEY_COLUMNS).agg(first_row)
    )
    return unnest_columns(
        deduplicated.join(representatives, DOC_KEY_COLUMNS, "left_semi")
    )
