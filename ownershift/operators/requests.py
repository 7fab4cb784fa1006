"""Process the migration request queue. Rows with the same ``request_id`` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.arguments import (
    DEFAULT_BATCH_SIZE,
    MATCH_ALL,
    OPERATIONS,
    PLAN,
    Migration,
)
from ownershift.distributed.graphs import resolve_chains
from ownershift.distributed.ordering import forward_fill
from ownershift.distributed.skew import lookup_join
from ownershift.operators.accounts import accounts_by_email

CALL_ORDER = ("requested_at", "request_id")
ACCOUNT_COLUMNS = ("src_id", "src_label", "dest_id", "dest_label")
_MIGRATION_KEY_COLUMNS = ("src_user", "dest_user", "asset_filter")


def normalize_requests(migration_request: DataFrame) -> DataFrame:
    """Deduplicate requests, trim and lowercase ``op``, and default a null filter or batch size."""
    return migration_request.distinct().withColumns(
        {
            "op": F.lower(F.trim("op")),
            "asset_filter": F.coalesce("asset_filter", F.lit(MATCH_ALL)),
            "batch_size": F.coalesce("batch_size", F.lit(DEFAULT_BATCH_SIZE)),
        }
    )


def _validation_status() -> Column:
    src = F.col("src_user")
    dest = F.col("dest_user")
    op = F.col("op")
    return (
        F.when(
            src.isNull() | (src == "") | dest.isNull() | (dest == ""), "missing_user"
        )
        .when(op.isNull() | ~op.isin(*OPERATIONS), "invalid_op")
        .when(F.col("src_id").isNull(), "unknown_source")
        .when(F.col("dest_id").isNull(), "unknown_destination")
        .when((op == PLAN) & (F.col("batch_size") < 0), "invalid_batch")
        .otherwise("ok")
    )


def validate_calls(migration_request: DataFrame, app_user: DataFrame) -> DataFrame:
    """Deduplicate calls, fill in defaults, resolve accounts and add a validation ``status``.

    The status is the first error that running the call would hit, or ``ok``. Filters are not
    validated here.
    """
    calls = normalize_requests(migration_request)
    accounts = accounts_by_email(app_user)
    for side in ("src", "dest"):
        email_column = f"{side}_user"
        account_lookup = accounts.toDF(email_column, f"{side}_id", f"{side}_label")
        calls = lookup_join(
            calls,
            account_lookup,
            email_column,
            spread_by=["request_id"],
            like=migration_request,
        )
    return calls.select(
        *migration_request.columns,
        *ACCOUNT_COLUMNS,
        _validation_status().alias("status"),
    )


def filter_accepted(calls: DataFrame) -> DataFrame:
    """Return the calls that passed validation."""
    return calls.where(F.col("status") == "ok")


def filter_handover_plans(calls: DataFrame) -> DataFrame:
    """Return the validated calls that plan a transfer between two different, known accounts."""
    return calls.where((F.col("op") == PLAN) & (F.col("src_id") != F.col("dest_id")))


def latest_call(*columns: str) -> Column:
    """Aggregate a group to a struct of its latest call's sort keys and ``columns``."""
    return F.max(F.struct(*CALL_ORDER, *columns))


def get_active_requests(migration_request: DataFrame, app_user: DataFrame) -> DataFrame:
    """Return each source account's active request: its latest plan call to another account."""
    plans = filter_handover_plans(validate_calls(migration_request, app_user))
    latest = latest_call("dest_user", "asset_filter", "batch_size", *ACCOUNT_COLUMNS)
    return (
        plans.groupBy("src_user")
        .agg(latest.alias("latest"))
        .select("src_user", "latest.*")
    )


def differs_from(saved: Column) -> Column:
    """Return whether a call would reset the ledgers, given a struct of saved arguments or null."""
    matches = F.lit(True)
    for name in _MIGRATION_KEY_COLUMNS:
        matches &= F.col(name).eqNullSafe(saved[name])
    return saved.isNull() | ~matches


def would_reset(saved: Migration | None) -> Column:
    """Return whether a validated call would run and reset the ``saved`` migration's ledgers."""
    is_accepted = F.col("status") == "ok"
    if saved is None:
        return is_accepted
    return is_accepted & differs_from(
        F.struct(*(F.lit(getattr(saved, n)).alias(n) for n in _MIGRATION_KEY_COLUMNS))
    )


def flag_ledger_resets(calls: DataFrame) -> DataFrame:
    """Replay the accepted calls against one shared state, and flag those that reset the ledgers.

    Only a plan saves its arguments, so each call is compared with the latest preceding plan.
    """
    arguments = ("request_id", *_MIGRATION_KEY_COLUMNS)
    accepted = filter_accepted(calls).select("requested_at", "op", *arguments)
    plan_arguments = F.when(F.col("op") == PLAN, F.struct(*arguments))
    return forward_fill(accepted, CALL_ORDER, plan_arguments, "saved").select(
        "request_id",
        "op",
        F.col("saved.request_id").alias("saved_request_id"),
        differs_from(F.col("saved")).alias("resets"),
    )


def resolve_transfer_chains(active_requests: DataFrame) -> DataFrame:
    """Resolve chains of active requests, returning one row per ``src_user``.

    ``final_user`` is the final owner of the source's assets after ``hops`` requests, or null if the
    chain reaches a cycle. ``wave`` orders the requests so that an account's outgoing transfer runs
    after all its incoming ones; it is null for requests in a cycle (``on_ring``).
    """
    chains = resolve_chains(
        active_requests.select("src_user", "dest_user").toDF("node", "target")
    )
    return chains.select(
        F.col("node").alias("src_user"),
        F.col("end").alias("final_user"),
        "hops",
        "on_ring",
        (F.col("height") + 1).alias("wave"),
    )
