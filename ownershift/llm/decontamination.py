"""Detect documents that contain a benchmark item, or a long passage of one, by fuzzy matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.errors import InvalidArgument
from ownershift.llm.arrays import as_bytes, byte_lengths, split_by_size
from ownershift.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    unnest_columns,
    nest_columns,
)
from ownershift.llm.phrases import PhraseIndex
from ownershift.llm.qgrams import PassageIndex, normalize_text
from ownershift.sources.scratch import StagedUnion, stage

_MATCHES_SCHEMA = "doc long, variant long, item_id long, edits long, is_short boolean"
_BYTES_PER_SEARCH = 2**22


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination matching settings. Case and whitespace are always normalized.

    Any passage of an item with at least ``min_passage_chars`` characters can match, at any offset;
    shorter items are matched in full. A match allows up to ``edit_rate`` edits per character,
    capped so that at least one q-gram stays intact, which keeps the rate below ``1 / q``. At most
    ``passage_chars`` are aligned at once, since one half of a longer match is also within the
    rate. The minimum passage length is lowered to half of ``passage_chars`` if necessary.

    Items shorter than ``min_chars`` can match by chance, so they are matched exactly, on word
    boundaries, and reported separately. At most ``block_chars`` of the benchmark are broadcast at
    a time, and the corpus is scanned once per block.
    """

    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 32
    passage_chars: int = 200
    block_chars: int = 4_000_000
    min_passage_chars: int = 80

    @property
    def part_chars(self) -> tuple[int, int]:
        return min(self.min_passage_chars, self.passage_chars // 2), self.passage_chars

    def sections(self, text: str | None) -> list[str]:
        """Normalize an item, splitting oversized ones into sections that overlap by one passage."""
        text = normalize_text(text)
        if not text:
            return []
        size = max(self.block_chars, 2 * self.passage_chars)
        starts = range(
            0, max(len(text) - self.passage_chars, 1), size - self.passage_chars
        )
        return [text[start : start + size] for start in starts]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the benchmark as size-bounded blocks of ``(item_id, section)`` pairs."""
    items = benchmark.select("item_id", "text")
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    block, block_size = [], 0
    for item in items.repartition(
        total_chars // config.block_chars + 1
    ).toLocalIterator():
        for section in config.sections(item.text):
            if block and block_size + len(section) > config.block_chars:
                yield block
                block, block_size = [], 0
            block.append((item.item_id, section))
            block_size += len(section)
    if block:
        yield block


def _build_indexes(
    block: list[tuple[int | None, str]], config: ContaminationConfig
) -> Iterator[tuple[bool, pa.Array, PassageIndex | PhraseIndex]]:
    """Yield ``(is_short, item_ids, index)`` for a block's long and short items, where present."""
    for is_short in (False, True):
        if entries := [
            entry for entry in block if (len(entry[1]) < config.min_chars) == is_short
        ]:
            item_ids, sections = zip(*entries)
            if is_short:
                index = PhraseIndex(sections)
            else:
                index = PassageIndex(
                    sections, config.q, config.edit_rate, config.part_chars
                )
            yield is_short, pa.array(item_ids, pa.int64()), index


def _scan(
    texts: DataFrame, block: list[tuple[int | None, str]], config: ContaminationConfig
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = list(_build_indexes(broadcast_block.value, config))
        gap = max(index.gap for *_, index in indexes)
        for batch in batches:
            for rows in split_by_size(
                byte_lengths(batch["text"]) + gap, _BYTES_PER_SEARCH
            ):
                raw_texts, keys = (
                    as_bytes(batch["text"][rows]),
                    batch.select(DOC_KEY_COLUMNS)[rows],
                )
                normalized = [
                    normalize_text(text.decode(errors="replace")) for text in raw_texts
                ]
                for is_short, item_ids, index in indexes:
                    for row, section, edits in index.search(normalized):
                        hits = keys.take(row).append_column(
                            "item_id", item_ids.take(section)
                        )
                        hits = hits.append_column(
                            "edits", pa.array(edits.astype(np.int64))
                        )
                        yield hits.append_column(
                            "is_short", pa.repeat(is_short, len(row))
                        )

    return texts.mapInArrow(find_matches, _MATCHES_SCHEMA)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``item_ids``, ``min_edits`` and ``short_item_ids`` for each matched document key."""
    shortest_passage = min(config.min_chars, *config.part_chars)
    if not 1 <= config.q <= shortest_passage or config.edit_rate < 0:
        raise InvalidArgument(
            "every passage must hold a q-gram, and edit_rate cannot be negative"
        )
    texts = docs.select(*document_key(), "text")
    matches = StagedUnion(docs.sparkSession, StructType.fromDDL(_MATCHES_SCHEMA))
    for block in _iter_benchmark_blocks(benchmark, config):
        matches.add(_scan(texts, block, config))
    is_short = F.col("is_short")
    item_id = F.col("item_id")
    aggregations = (
        F.sort_array(F.collect_set(F.when(~is_short, item_id))).alias("item_ids"),
        F.min(F.when(~is_short, F.col("edits"))).alias("min_edits"),
        F.sort_array(F.collect_set(F.when(is_short, item_id))).alias("short_item_ids"),
    )
    return stage(matches.read().groupBy(*DOC_KEY_COLUMNS).agg(*aggregations))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    list_short: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``min_edits`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``min_edits`` is the edit distance to
    the closest item, or null for a clean document. It is measured over the whole item if that
    matches and has at most ``passage_chars``, and otherwise over its closest passage. Null and
    empty texts never match, on either side. An item with a null id counts as contamination but is
    omitted from ``item_ids``, and duplicate ids are listed once.

    Items shorter than ``min_chars`` do not count as contamination; set ``list_short`` to report
    them in ``short_item_ids``.
    """
    matches = _find_contamination(docs, benchmark, config)
    short_columns = (
        [F.coalesce("short_item_ids", F.array()).alias("short_item_ids")]
        if list_short
        else []
    )
    return (
        docs.select("doc_id", *document_key())
        .join(matches, DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.isnotnull("min_edits").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "min_edits",
            *short_columns,
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    drop_short: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated`` does not flag.

    If ``drop_short`` is set, also drop rows that contain an item shorter than ``min_chars``.
    """
    matches = _find_contamination(docs, benchmark, config)
    matches = matches if drop_short else matches.where(F.isnotnull("min_edits"))
    return unnest_columns(
        nest_columns(docs, *document_key()).join(
            matches.select(*DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "left_anti"
        )
    )
