"""DDL schemas for the standard tables and their shared column groups."""

EVENT = "unix_time timestamp, category_id bigint, ip string, type string"

# Aggregates per IP and window. The rules need only counts; accumulators are also mergeable.
COUNTS = "events bigint, clicks bigint, views bigint, categories bigint"
ACCUMULATOR = "events bigint, clicks bigint, views bigint, category_ids array<bigint>"

SCHEMAS = {
    # Decoded events, not yet validated. A redelivered record is an exact duplicate.
    "ad_events": f"record_id bigint, received_at timestamp, {EVENT}",
    # Additional events from senders that vary their IP formatting or spread traffic over many IPs.
    "evasion_events": f"record_id bigint, received_at timestamp, {EVENT}",
    # Raw records from the event topic.
    "topic_records": (
        "partition_id bigint, record_offset bigint, received_at timestamp, value binary"
    ),
    # Archived log files, with one event per line or one JSON array of events.
    "line_logs": "file_id bigint, received_at timestamp, content string",
    "array_logs": "file_id bigint, received_at timestamp, content string",
    # Partial aggregates per micro-batch, not yet merged.
    "partial_counts": f"batch_id bigint, ip string, bucket_start timestamp, {ACCUMULATOR}",
    # Version history of every window. The row with the highest `batch_id` is the current version.
    "window_registry": (
        f"batch_id bigint, ip string, window_start timestamp, window_end timestamp, {ACCUMULATOR}"
    ),
    # Write requests for lookup entries with a TTL, and additions to the two expiring sets.
    "lookup_writes": (
        "write_id bigint, lookup_key string, summary string, written_at timestamp, ttl_seconds int"
    ),
    "set_writes": "write_id bigint, set_name string, member string, written_at timestamp",
    # Analyst labels. Rows marked `holdout` are reserved for model evaluation.
    "ip_labels": "ip string, is_bot boolean, holdout boolean",
    # Rule threshold profiles, and requests to run a detector with one of them.
    "rule_profiles": "profile_id bigint, event_rate int, click_view_rate int, categories_rate int",
    "job_requests": "request_id bigint, args array<string>, profile_id bigint",
    # A generic activity log, with the category at key `k` of the JSON in `props`.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string",
}
