"""Model the state of TTL stores over time: mutually exclusive lookup entries and shared sets.

A *request* is an attempt to write a lookup entry. It has `write_id`, `lookup_key`, `summary`,
`written_at` and `ttl_seconds`; a retried request is an exact duplicate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import clock
from clicksieve.functions.addresses import ip_from_lookup_key
from clicksieve.operators.first_wins import with_held_until
from clicksieve.operators.ordered import with_running_max
from clicksieve.operators.skew import join_back, get_latest_rows
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS


def filter_effective_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a TTL of at least one second and add `expires_at`."""
    expires_at = clock.add_interval("written_at", clock.SECOND, F.col("ttl_seconds"))
    return requests.filter(F.col("ttl_seconds") >= 1).withColumn(
        "expires_at", expires_at
    )


def write_order() -> Column:
    """Return the sort key for the order in which requests reach the store: time, then ID."""
    return F.struct("written_at", "write_id")


def resolve_first_writes(
    requests: DataFrame, existing_entries: DataFrame | None = None
) -> DataFrame:
    """Return the requests accepted as entries when a key's first write wins until it expires.

    `refused` counts the requests rejected because of each entry. `existing_entries` are already
    in the lookup and are not returned. They block only requests whose lifetime would overlap
    theirs, so older requests can be backfilled.
    """
    candidates = (
        filter_effective_requests(requests)
        .select("write_id", "summary", *_lifetime_columns())
        .distinct()
    )
    if existing_entries is not None:
        candidates = _filter_non_overlapping(
            candidates, existing_entries.select(*_lifetime_columns())
        )

    # Only the lowest write ID per key and timestamp can be accepted, so keep just that request.
    lowest_id_order = F.bitwise_not("write_id")
    request_count = F.count("*").alias("requests")
    first_requests = materialize(
        get_latest_rows(candidates, ["key", "at"], lowest_id_order, request_count),
        "instants",
    )
    refused_count = (F.sum("requests") - 1).alias("refused")
    entries = get_latest_rows(
        with_held_until(first_requests),
        ["key", "held_until"],
        -F.col("at"),
        refused_count,
    )
    return entries.select(
        "write_id",
        F.col("key").alias("lookup_key"),
        "summary",
        F.timestamp_micros("at").alias("written_at"),
        F.timestamp_micros("until").alias("expires_at"),
        "refused",
    )


def _lifetime_columns() -> list[Column]:
    return [
        F.col("lookup_key").alias("key"),
        F.unix_micros("written_at").alias("at"),
        F.unix_micros("expires_at").alias("until"),
    ]


def _filter_non_overlapping(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep requests whose lifetime does not overlap any entry with the same key."""
    timeline = requests.withColumn("time", F.col("until")).unionByName(
        entries.selectExpr("key", "at AS time", "until AS taken"),
        allowMissingColumns=True,
    )
    with_max_expiry = with_running_max(
        timeline, ["key"], "time", "taken", "taken_until", strict=True
    )
    return with_max_expiry.filter("at >= coalesce(taken_until, at)").select(
        *requests.columns
    )


def join_active_entries(
    entries: DataFrame, snapshot_times: DataFrame, step: timedelta = clock.HOUR
) -> DataFrame:
    """Join each entry to the snapshot times at which it is active.

    The `as_of` values in `snapshot_times` must be multiples of `step`. Each entry is exploded into
    the multiples within its lifetime, which turns the range join into an equi-join.
    """
    step_micros = clock.to_micros(step)
    earliest, latest = (
        snapshot_times.select(agg_func(F.unix_micros("as_of"))).scalar()
        for agg_func in (F.min, F.max)
    )
    first_step = -clock.floor_div(
        -F.greatest(F.unix_micros("written_at"), earliest), step_micros
    )
    last_step = clock.floor_div(
        F.least(F.unix_micros("expires_at") - 1, latest), step_micros
    )
    return (
        entries.withColumn(
            "steps", F.when(first_step <= last_step, F.sequence(first_step, last_step))
        )
        .withColumn("step", F.explode("steps"))
        .select(
            F.timestamp_micros(F.col("step") * step_micros).alias("as_of"),
            *entries.columns,
        )
        .join(snapshot_times, "as_of", "left_semi")
    )


def get_latest_by_address(
    requests: DataFrame, prefix: str | None = DEFAULTS.key_prefix
) -> DataFrame:
    """Return each address's latest request and `writes` count, across prefixed and unprefixed keys."""
    ip = F.coalesce(
        ip_from_lookup_key(F.col("lookup_key"), prefix), "lookup_key"
    ).alias("ip")
    deduplicated = (
        filter_effective_requests(requests)
        .select(ip, "write_id", "summary", "written_at", "expires_at")
        .distinct()
    )
    return get_latest_rows(
        deduplicated, ["ip"], write_order(), F.count("*").alias("writes")
    )


def compute_set_lifetimes(
    additions: DataFrame, ttl: timedelta = DEFAULTS.registry_ttl
) -> DataFrame:
    """Return the members per set lifetime, where a whole set expires `ttl` after its last addition.

    There are very few sets, so additions are never sorted per set. A set cannot expire between
    additions in one time slice of length `ttl`, so lifetimes are computed on one row per slice
    and joined back.
    """
    slice_keys = ["set_name", "slice"]
    members = materialize(
        additions.groupBy(
            "set_name",
            clock.intervals_since_epoch("written_at", ttl).alias("slice"),
            "member",
        ).agg(
            F.min("written_at").alias("first_added"),
            F.max("written_at").alias("last_added"),
            F.count("*").alias("additions"),
        ),
        "members",
    )
    set_window = Window.partitionBy("set_name").orderBy("slice")
    is_active = F.col("opened") < F.lag("expires_at").over(set_window)
    lifetime_start = F.when(is_active, None).otherwise(F.col("opened"))
    lifetimes = (
        members.groupBy(*slice_keys)
        .agg(
            F.min("first_added").alias("opened"),
            clock.add_interval(F.max("last_added"), ttl).alias("expires_at"),
            F.count("*").alias("members"),
        )
        .withColumn("revived", lifetime_start)
        .withColumn("alive_from", F.max("revived").over(set_window))
        .withColumn(
            "expires_at",
            F.max("expires_at").over(Window.partitionBy("set_name", "alive_from")),
        )
    )
    return (
        join_back(members, lifetimes, slice_keys, "members")
        .groupBy("set_name", "alive_from", "expires_at", "member")
        .agg(
            F.min("first_added").alias("first_added"),
            F.sum("additions").alias("additions"),
        )
    )
