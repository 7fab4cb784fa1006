"""Process all active requests in bulk, each with its own accounts, filter and batch size.

Requests are joined to their source accounts' assets, so the catalog is read once regardless of
the number of requests. Only the distinct filter strings are collected to the driver, because Spark
must compile them; they are fetched in bounded batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.arguments import QueueOptions
from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.ordering import (
    top_k_per_group,
    add_row_number,
    add_running_total,
)
from ownershift.distributed.sizes import is_small, stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.functions.folders import OwnershipTransfer
from ownershift.operators.filters import (
    find_referenced_columns,
    apply_per_row_filters,
    get_valid_filters,
)
from ownershift.operators.guards import check_duplicate_key, content_key
from ownershift.operators.manifest import get_changed_paths
from ownershift.operators.planning import plan_asset_files, plan_assets
from ownershift.operators.reconcile import size_totals, with_listing
from ownershift.operators.requests import (
    ACCOUNT_COLUMNS,
    CALL_ORDER,
    get_active_requests,
)
from ownershift.operators.selection import (
    filter_eligible,
    is_eligible,
    join_child_paths,
)
from ownershift.schemas import ASSET_PATH_COLUMNS, DUPLICATE_KEY
from ownershift.sources.scratch import StagedUnion, stage
from ownershift.sources.tables import create_small_df

FILTERS_PER_PASS = 2048
_USABLE_FILTER_SCHEMA = StructType().add("asset_filter", "string")

# Batches in the same size class are ranked together and limited to its bound before the shuffle.
_SIZE_CLASSES = (0, 16, 1000)

_MIGRATED_COLUMNS = ("id", "ownerId", "isExternal", *ASSET_PATH_COLUMNS)
_CONTENT_JOIN_KEYS = ("dest_id", "content")


@dataclass(frozen=True, eq=False)
class BulkRequests:
    """Active requests with a ``filter_valid`` flag, plus one staged filter table per pass."""

    rows: DataFrame
    filter_groups: Sequence[DataFrame]
    options: QueueOptions

    @classmethod
    def from_queue(
        cls,
        migration_request: DataFrame,
        app_user: DataFrame,
        asset: DataFrame,
        options: QueueOptions = QueueOptions(),
        filters_per_pass: int = FILTERS_PER_PASS,
    ) -> BulkRequests:
        """Load each source's active request and validate each distinct filter once."""
        check_duplicate_key(options.duplicate_key, asset.columns)
        active_requests = stage(get_active_requests(migration_request, app_user))
        distinct_filters = (
            active_requests.select("asset_filter").distinct().orderBy("asset_filter")
        )
        valid_filters = StagedUnion(asset.sparkSession, _USABLE_FILTER_SCHEMA)
        groups = []
        for batch in batched(
            (row[0] for row in distinct_filters.toLocalIterator()), filters_per_pass
        ):
            records = (
                {"asset_filter": text} for text in get_valid_filters(asset, batch)
            )
            batch_df = create_small_df(
                asset.sparkSession, records, _USABLE_FILTER_SCHEMA
            )
            groups.append(valid_filters.add(batch_df.coalesce(1)))
        flags = valid_filters.read().withColumn("filter_valid", F.lit(True))
        flagged = lookup_join(
            active_requests, flags, "asset_filter", spread_by=["request_id"]
        )
        return cls(
            flagged.select(*active_requests.columns, "filter_valid").fillna(False),
            groups,
            options,
        )

    def _texts_per_pass(self) -> Iterator[list[str]]:
        return ([row[0] for row in group.collect()] for group in self.filter_groups)

    def where(self, condition: Column) -> BulkRequests:
        return replace(self, rows=self.rows.where(condition))

    def columns_used(self, asset: DataFrame) -> list[str]:
        """Return the asset columns that a migration requires or a filter may reference."""
        referenced = (
            find_referenced_columns(asset.columns, *filters)
            for filters in self._texts_per_pass()
        )
        return list(
            dict.fromkeys(
                chain(_MIGRATED_COLUMNS, self.options.duplicate_key, *referenced)
            )
        )

    def rejected(self) -> DataFrame:
        """Return the invalid requests with their rejection ``cause``."""
        cause = F.when(~F.col("filter_valid"), "invalid_filter").when(
            F.col("batch_size") < 0, "invalid_batch"
        )
        return self.rows.withColumn("cause", cause).where(F.isnotnull("cause"))

    def matching(self, asset: DataFrame, *columns: Column | str) -> DataFrame:
        """Select asset and request ``columns`` for each asset matching its owner's request."""
        requests = self.rows.where("filter_valid").withColumn(
            "ownerId", F.col("src_id")
        )
        joined = lookup_join(asset, requests, "ownerId", "inner", spread_by=["id"])
        if len(self.filter_groups) == 1:
            return apply_per_row_filters(joined, next(self._texts_per_pass())).select(
                *columns
            )
        # Sort by filter before staging so each pass can skip most rows of the other passes.
        joined = stage(joined.orderBy("asset_filter", "id"))
        matches = StagedUnion(asset.sparkSession, joined.select(*columns).schema)
        for filters in self._texts_per_pass():
            matches.add(apply_per_row_filters(joined, filters).select(*columns))
        return matches.read()


def summarize_requests(requests: BulkRequests, asset: DataFrame) -> DataFrame:
    """Count matching and eligible assets per request; both are null for an invalid filter."""
    eligible = is_eligible(requests.options.media_root).alias("eligible")
    counts = (
        requests.matching(asset, "request_id", eligible)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("num_assets"),
            F.count_if("eligible").alias("eligible_assets"),
        )
    )
    totals = (
        F.when(F.col("filter_valid"), F.coalesce(name, F.lit(0))).alias(name)
        for name in ("num_assets", "eligible_assets")
    )
    with_counts = requests.rows.join(counts, "request_id", "left")
    return with_counts.select(
        "request_id", "src_user", "dest_user", "filter_valid", *totals
    )


def select_batch_ids(candidates: DataFrame) -> DataFrame:
    """Select each owner's ``batch_size`` lowest ids from staged ``(ownerId, id, batch_size)``."""
    batch_size = F.col("batch_size")
    window_keys = (["ownerId"], ["id"])
    ranked = add_row_number(
        candidates.where(batch_size > _SIZE_CLASSES[-1]), *window_keys
    )
    for low, high in pairwise(_SIZE_CLASSES):
        in_size_class = candidates.where(batch_size.between(low + 1, high))
        ranked = ranked.union(top_k_per_group(in_size_class, *window_keys, high))
    return ranked.where(F.col("position") <= batch_size).select("id")


def select_batches(
    requests: BulkRequests, asset: DataFrame, *columns: str
) -> DataFrame:
    """Select each request's next batch: one row per asset, with its request and accounts.

    Besides ``id`` and ``ownerId``, other asset or request columns are kept only if in ``columns``.
    """
    output_columns = dict.fromkeys(
        ("id", "ownerId", *columns, *CALL_ORDER, *ACCOUNT_COLUMNS)
    )
    nonempty_requests = requests.where(F.col("batch_size") > 0)
    eligible = filter_eligible(asset, requests.options.media_root)
    candidates = stage(
        nonempty_requests.matching(eligible, "ownerId", "id", "batch_size")
    )
    ids = (
        select_batch_ids(candidates)
        if is_small(asset)
        else stage(select_batch_ids(candidates))
    )
    selected = prefilter_by_keys(asset, ids).join(ids, "id", "left_semi")
    requests_by_owner = nonempty_requests.rows.withColumn("ownerId", F.col("src_id"))
    joined = lookup_join(
        selected,
        requests_by_owner,
        "ownerId",
        "inner",
        spread_by=["id"],
        like=candidates,
    )
    return joined.select(*output_columns)


def asset_ledger(
    selected: DataFrame, options: QueueOptions = QueueOptions()
) -> DataFrame:
    """Build asset ledger rows for the selected assets, tagged with ``request_id``."""
    return plan_assets(selected, OwnershipTransfer.per_row(options), "request_id")


def file_ledger(
    selected: DataFrame,
    asset_file: DataFrame,
    *extra_columns: str,
    options: QueueOptions = QueueOptions(),
) -> DataFrame:
    """Build file ledger rows for the selected assets' derived files, tagged with ``request_id``."""
    parents = selected.withColumnRenamed("id", "asset_id")
    children = join_child_paths(asset_file, parents, "request_id", *ACCOUNT_COLUMNS)
    return plan_asset_files(
        children, OwnershipTransfer.per_row(options), "request_id", *extra_columns
    )


def _find_content_conflicts(
    selected: DataFrame, asset: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find content that a destination already has or would receive from multiple requests.

    ``held`` counts its existing copies; ``first_arrival`` is the earliest request to transfer one.
    """
    owned_content = asset.select("ownerId", content_key(key)).toDF(*_CONTENT_JOIN_KEYS)
    existing = prefilter_by_keys(owned_content, selected.select(*_CONTENT_JOIN_KEYS))
    return (
        selected.select(*_CONTENT_JOIN_KEYS, F.struct(*CALL_ORDER).alias("arrival"))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*_CONTENT_JOIN_KEYS)
        .agg(
            F.count_if(F.isnull("arrival")).alias("held"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .where(
            "first_arrival IS NOT NULL AND (held > 0 OR first_arrival < last_arrival)"
        )
        .drop("last_arrival")
    )


def _is_conflict() -> Column:
    has_earlier_request = F.col("first_arrival") < F.struct(*CALL_ORDER)
    return F.coalesce((F.col("held") > 0) | has_earlier_request, F.lit(False))


def _join_conflicts(
    selected: DataFrame, asset: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keyed = selected.select("*", content_key(key))
    return lookup_join(
        keyed,
        _find_content_conflicts(keyed, asset, key),
        _CONTENT_JOIN_KEYS,
        how,
        spread_by=["id"],
    )


def drop_conflicts(
    selected: DataFrame, asset: DataFrame, key: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Drop assets whose content the destination already has or receives from an earlier request."""
    return (
        _join_conflicts(selected, asset, key, "left")
        .where(~_is_conflict())
        .select(selected.columns)
    )


def find_conflicting_assets(selected: DataFrame, asset: DataFrame) -> DataFrame:
    """Return conflicting assets with existing (``held``) and earlier ``incoming`` copy counts."""
    requested = selected.select("id", "dest_id", *DUPLICATE_KEY, *CALL_ORDER)
    candidates = stage_unless_small(
        _join_conflicts(requested, asset, DUPLICATE_KEY, "inner")
    )
    copies_per_request = candidates.groupBy(*_CONTENT_JOIN_KEYS, *CALL_ORDER).agg(
        F.count("*").alias("copies")
    )
    running_totals = add_running_total(
        copies_per_request, _CONTENT_JOIN_KEYS, CALL_ORDER, F.col("copies"), "so_far"
    )
    incoming = running_totals.selectExpr(
        "request_id", "content", "so_far - copies AS incoming"
    )
    conflicts = candidates.where(_is_conflict()).withColumnRenamed("id", "asset_id")
    with_counts = lookup_join(
        conflicts, incoming, ["request_id", "content"], spread_by=["asset_id"]
    )
    return with_counts.select("asset_id", "request_id", "dest_id", "held", "incoming")


def find_rejected_requests(
    selected: DataFrame, asset: DataFrame, key: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Return ``(request_id, clashes)`` for requests rejected entirely because of a conflict."""
    conflicts = _join_conflicts(selected, asset, key, "inner").where(_is_conflict())
    return conflicts.groupBy("request_id").agg(F.count("*").alias("clashes"))


def filter_accepted_assets(
    selected: DataFrame, rejected_requests: DataFrame
) -> DataFrame:
    """Keep the selected assets whose request was not rejected."""
    return lookup_join(
        selected, rejected_requests, "request_id", "left_anti", spread_by=["id"]
    )


def count_assets_by_owner(
    selected: DataFrame, asset: DataFrame, app_user: DataFrame
) -> DataFrame:
    """Count each owner's assets before and after the accepted transfers are applied."""
    is_accepted = F.isnull("clashes")
    outgoing = F.col("src_id"), F.when(is_accepted, "given").otherwise("refused")
    incoming = F.col("dest_id"), F.when(is_accepted, "received")
    transfers = (
        selected.groupBy("request_id", "src_id", "dest_id")
        .count()
        .join(find_rejected_requests(selected, asset), "request_id", "left")
        .select(
            F.stack(F.lit(2), *outgoing, *incoming).alias("owner_id", "entry"), "count"
        )
    )
    accounts = app_user.select("id", F.lit("before"), F.lit(0))
    existing_assets = asset.select("ownerId", F.lit("before"), F.lit(1))

    def sum_entries(entry_type: str) -> Column:
        amount = F.when(F.col("entry") == entry_type, F.col("count")).otherwise(0)
        return F.sum(amount).alias(f"assets_{entry_type}")

    return (
        transfers.union(accounts)
        .union(existing_assets)
        .groupBy("owner_id")
        .agg(*map(sum_entries, ("before", "given", "received", "refused")))
        .withColumn(
            "assets_after", F.expr("assets_before - assets_given + assets_received")
        )
    )


def summarize_move_volume(
    selected: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Aggregate the selected assets' moves, files and bytes by destination and kind."""
    assets = asset_ledger(selected).withColumnRenamed("new_owner_id", "dest_id")
    moves = get_changed_paths(
        assets, file_ledger(selected, asset_file, "dest_id"), "dest_id"
    )
    path_counts = stage_unless_small(
        moves.groupBy("dest_id", "kind", F.col("old_path").alias("path")).count()
    )
    with_sizes = with_listing(
        path_counts, prefilter_by_keys(media_file, path_counts.select("path"))
    )
    return with_sizes.groupBy("dest_id", "kind").agg(
        F.sum("count").alias("moves"), *size_totals()
    )
