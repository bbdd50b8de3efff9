"""End-to-end detector runs over stored topic records and log files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve import dispatch, jobs
from clicksieve.functions import rules
from clicksieve.functions.categories import format_categories
from clicksieve.operators import wire
from clicksieve.operators.counts import (
    COUNT_COLUMNS,
    ADDITIVE_COLUMNS,
    with_category_count,
)
from clicksieve.plans import sql
from clicksieve.session import scratch_folder
from clicksieve.settings import DEFAULTS, DetectorSettings
from clicksieve.sinks.key_value import JournalWriter
from clicksieve.sinks.registry import Registry
from clicksieve.sources import logs
from clicksieve.sources.replay import Replay
from clicksieve.sources.tables import read_events, read_table, stream_table
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming.detectors import (
    BucketDetector,
    Detector,
    DetectorPaths,
    SlidingDetector,
    WallClockBucketDetector,
)
from clicksieve.streaming.job import await_all
from clicksieve.streaming.progress import ProgressLog


def _create_scratch_paths(spark: SparkSession) -> DetectorPaths:
    return DetectorPaths.under(scratch_folder(spark, "detector").path)


def _flag_registry_windows(registry: Registry, settings: DetectorSettings) -> DataFrame:
    """Read the registry's windows, add `flagged` and format the category IDs as a string."""
    return with_category_count(registry.read()).withColumns(
        {
            "flagged": rules.is_flagged(settings.limits),
            "category_ids": format_categories(),
        }
    )


def _stream_full_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def _replay_topic_daily(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.daily(read_table(spark, data_dir, "topic_records"), "received_at")


def sliding_detection_job(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run the sliding detector on the topic and return the resulting registry.

    This is the main end-to-end job: decode, quarantine, aggregate, apply rules and blocklist
    flagged IPs. For auditing, the registry has one row per IP and closed window, `flagged` or not.
    The topic's latest windows are still open and therefore not included.
    """
    detector = SlidingDetector(spark, _create_scratch_paths(spark), settings)
    detector.run(_stream_full_topic(spark, data_dir))
    return _flag_registry_windows(detector.registry, settings).select(
        "ip", "window_start", "window_end", *ADDITIVE_COLUMNS, "category_ids", "flagged"
    )


SLIDING_DETECTION_JOB_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.WINDOWS}
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + {sql.WINDOW}) AS window_end,
       events, clicks, views, category_ids, {sql.FLAGGED} AS flagged
FROM windows WHERE {sql.CLOSED}"""


def sliding_detection_lookup(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run the sliding detector on the topic and return the ad servers' blocklist lookup.

    Each flagged window produces an entry with the IP's key and a summary of its counts. Entries
    are written at the window end and expire after the TTL. Expired entries are included.
    """
    detector = SlidingDetector(spark, _create_scratch_paths(spark), settings)
    detector.run(_stream_full_topic(spark, data_dir))
    return detector.lookup.read().drop("write_id")


SLIDING_DETECTION_LOOKUP_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.WINDOWS}
SELECT 'bots_' || ip AS lookup_key, {sql.SUMMARY} AS summary,
       make_timestamp(w + {sql.WINDOW}) AS written_at, written_at + INTERVAL 10 SECOND AS expires_at
FROM windows WHERE {sql.CLOSED} AND {sql.FLAGGED}"""


def sliding_detection_restart(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Restart the sliding detector for each daily batch of the topic and return its registry.

    This runs the detector as a scheduled job. Open windows persist in the checkpoint, and each
    closed window is written once. An event arriving a day late counts only in windows still open.
    """
    detector = SlidingDetector(spark, _create_scratch_paths(spark), settings)
    for stream in _replay_topic_daily(spark, data_dir):
        detector.run(stream)
    windows = _flag_registry_windows(detector.registry, settings)
    return windows.select("ip", "window_start", *ADDITIVE_COLUMNS, "category_ids")


SLIDING_DETECTION_RESTART_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.WINDOWS},
fronts AS (
    SELECT {sql.floor("r", sql.DAY)} AS day,
           max(max(t)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM e GROUP BY day),
counted AS (
    SELECT ip, w, {sql.COUNTS} FROM placed JOIN fronts ON day = {sql.floor("r", sql.DAY)}
    WHERE front IS NULL OR w + {sql.WINDOW + sql.DELAY} > front GROUP BY ip, w)
SELECT ip, make_timestamp(w) AS window_start, events, clicks, views, category_ids
FROM counted WHERE {sql.CLOSED}"""


def tumbling_detection_restart(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Restart the bucket detector for each daily batch of the topic and return its closed totals.

    Open totals persist in the checkpoint, so restarts do not affect the result. Late events are
    never dropped: an event for a closed bucket opens a new total, distinguished by `last_received`.
    """
    detector = BucketDetector(spark, _create_scratch_paths(spark), settings)
    for stream in _replay_topic_daily(spark, data_dir):
        detector.run(stream)
    return detector.totals.read()


TUMBLING_DETECTION_RESTART_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.sessions_cte("ip, b", "r")}
SELECT ip, make_timestamp(b) AS bucket_start, make_timestamp(closed) AS last_received,
       events, clicks, views, categories
FROM sessions WHERE closed + {sql.WINDOW} <= (SELECT max(r) FROM e)"""


def tumbling_detection_job(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run the bucket detector on the topic and return every member added to its two sets.

    When an IP's bucket goes idle, its summary is added to the `logs` set, and also to `bots` if it
    violates a rule. Identical summaries are deduplicated.
    """
    detector = BucketDetector(spark, _create_scratch_paths(spark), settings)
    detector.run(_stream_full_topic(spark, data_dir))
    return detector.sets.members()


TUMBLING_DETECTION_JOB_SQL = f"""
WITH totals AS ({TUMBLING_DETECTION_RESTART_SQL})
SELECT 'logs' AS set_name, {sql.SUMMARY} AS member FROM totals
UNION SELECT 'bots', {sql.SUMMARY} FROM totals WHERE {sql.FLAGGED}"""


def stream_wall_clock_idle_close(
    spark: SparkSession,
    data_dir: str,
    settings: DetectorSettings = DEFAULTS,
    skip_silence: bool = True,
) -> DataFrame:
    """Return totals closed by wall-clock timeout on an idle topic, using one-second micro-batches.

    A detector driven by input timestamps would keep them open until traffic resumes. This one
    closes them after `settings.idle_gap`. No data follows the stored records, so `skip_silence`
    advances the clock by that gap; otherwise the gap elapses in real time.
    """
    detector = WallClockBucketDetector(spark, _create_scratch_paths(spark), settings)
    advance_clock = (
        partial(detector.clock.advance, settings.idle_gap) if skip_silence else None
    )
    detector.drain(_stream_full_topic(spark, data_dir), when_silent=advance_clock)
    totals = detector.totals.read().drop("last_received")
    return totals.withColumn("flagged", rules.is_flagged(settings.limits))


STREAM_WALL_CLOCK_IDLE_CLOSE_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.BUCKETS}
SELECT ip, make_timestamp(b) AS bucket_start, events, clicks, views, categories,
       {sql.FLAGGED} AS flagged
FROM buckets"""


def log_file_detection_job(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run the sliding detector on a watched folder of line logs, for deployments without a broker.

    The archived logs are first restored to that folder. The result summarises the registry per IP:
    the number of closed `windows`, the number flagged and the end of the latest flagged window.
    """
    log_dir = scratch_folder(spark, "line-logs").path
    logs.restore_line_logs(read_table(spark, data_dir, "line_logs"), log_dir)
    detector = SlidingDetector(
        spark, _create_scratch_paths(spark), settings, decode=wire.decode_lines
    )
    detector.run(logs.watch_lines(spark, log_dir))
    return (
        _flag_registry_windows(detector.registry, settings)
        .groupBy("ip")
        .agg(
            F.count("*").alias("windows"),
            F.count_if("flagged").alias("flagged_windows"),
            F.max(F.when(F.col("flagged"), F.col("window_end"))).alias(
                "last_flagged_end"
            ),
        )
    )


LOG_FILE_DETECTION_JOB_SQL = f"""
WITH {sql.LINE_EVENTS}, {sql.WINDOWS}
SELECT ip, count(*) AS windows, count(*) FILTER {sql.FLAGGED} AS flagged_windows,
       make_timestamp(max(w + {sql.WINDOW}) FILTER {sql.FLAGGED}) AS last_flagged_end
FROM windows WHERE {sql.CLOSED} GROUP BY ip"""


def array_log_backfill_job(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run batch detection on the archived array logs and return the resulting registry.

    This backfills the period before the live detector started. An archive is complete, so all its
    windows are written. Flagged windows also go to the lookup, and invalid input is quarantined.
    """
    log_dir = scratch_folder(spark, "array-files").path
    logs.restore_files(read_table(spark, data_dir, "array_logs"), log_dir)
    decoded = wire.decode_array_files(logs.read_files(spark, log_dir))
    registry = jobs.backfill(
        decoded, _create_scratch_paths(spark), "array_logs", settings
    )
    return _flag_registry_windows(registry, settings).select(
        "ip",
        "window_start",
        "window_date",
        *ADDITIVE_COLUMNS,
        "category_ids",
        "flagged",
    )


ARRAY_LOG_BACKFILL_JOB_SQL = f"""
WITH {sql.ARRAY_EVENTS}, {sql.WINDOWS}
SELECT ip, make_timestamp(w) AS window_start, window_start::DATE AS window_date,
       events, clicks, views, category_ids, {sql.FLAGGED} AS flagged
FROM windows"""


def quarantine_recovery(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Reprocess records quarantined for millisecond timestamps and return the changed windows.

    The initial load assumes that all producers send epoch seconds. Quarantined records are then
    decoded again with both units allowed, and the recovered events are merged into the registry.
    """
    paths = _create_scratch_paths(spark)
    records = read_table(spark, data_dir, "topic_records")
    jobs.backfill(wire.decode_records(records), paths, "topic_records", settings)
    changed_windows = with_category_count(
        jobs.recover_millisecond_times(spark, paths, settings)
    )
    flagged = rules.is_flagged(settings.limits).alias("flagged")
    return changed_windows.select("ip", "window_start", *COUNT_COLUMNS, flagged)


QUARANTINE_RECOVERY_SQL = f"""
WITH {sql.TOPIC_EVENTS},
either AS (
    SELECT *, type = 'click' AS click, sent > 9999999999 AS recovered,
           sent * if(recovered, 1000, {sql.SECOND}) AS t
    FROM typed WHERE sent BETWEEN 0 AND 9999999999999),
counted AS (
    SELECT ip, w, {sql.COUNTS}
    FROM (SELECT *, {sql.floor("t", sql.SLIDE)} - unnest([0, {sql.SLIDE}]) AS w FROM either)
    GROUP BY ip, w HAVING bool_or(recovered))
SELECT ip, make_timestamp(w) AS window_start, events, clicks, views, categories,
       {sql.FLAGGED} AS flagged
FROM counted"""


def _run_subscribed_detectors(
    spark: SparkSession,
    data_dir: str,
    settings: DetectorSettings,
    *kinds: type[Detector],
) -> list[Detector]:
    """Subscribe detectors to a topic after its first day and run them on each later daily batch."""
    records = read_table(spark, data_dir, "topic_records")
    replay = Replay.daily(records, "received_at", settings.topic_name)
    detectors = [
        detector_cls(spark, _create_scratch_paths(spark), settings)
        for detector_cls in kinds
    ]
    for _ in replay.batches():
        for detector in detectors:
            topic = FolderTopic(
                replay.path, bookmark=f"{detector.paths.checkpoint}/bookmark"
            )
            detector.run(topic.subscribe(spark))
    return detectors


_AFTER_THE_FIRST_DAY = f"""
    dated AS (SELECT *, {sql.floor("epoch_us(received_at)", sql.DAY)} AS day FROM topic_records),
    topic_records AS (SELECT * EXCLUDE (day) FROM dated WHERE day > (SELECT min(day) FROM dated))"""


def sliding_subscription_job(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Run the sliding detector from a live topic's latest offsets and return its registry.

    The topic is a folder that receives the stored records in daily batches. The detector
    subscribes after the first batch, skipping that backlog. Later batches arrive while it is
    stopped, and it resumes from its last position. With a broker, use `KafkaTopic` instead.
    """
    (detector,) = _run_subscribed_detectors(spark, data_dir, settings, SlidingDetector)
    return _flag_registry_windows(detector.registry, settings).select(
        "ip", "window_start", *COUNT_COLUMNS, "flagged"
    )


SLIDING_SUBSCRIPTION_JOB_SQL = f"""
WITH {_AFTER_THE_FIRST_DAY}
SELECT * EXCLUDE (category_ids), len(string_split(category_ids, ',')) AS categories,
       {sql.FLAGGED} AS flagged
FROM ({SLIDING_DETECTION_RESTART_SQL})"""


def live_topic_subscription(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return the closed aggregates per `detector` when both consume one live topic independently.

    They subscribe and resume as in `sliding_subscription_job`. `span_start` is the window start
    for `sstream` and the bucket start for `dstream`.
    """
    sliding_detector, bucket_detector = _run_subscribed_detectors(
        spark, data_dir, settings, SlidingDetector, BucketDetector
    )
    windows = with_category_count(sliding_detector.registry.read())
    totals = bucket_detector.totals.read().selectExpr(
        "'dstream'", "ip", "bucket_start", *COUNT_COLUMNS
    )
    select_exprs = (
        "'sstream' AS detector",
        "ip",
        "window_start AS span_start",
        *COUNT_COLUMNS,
    )
    return windows.selectExpr(*select_exprs).union(totals)


LIVE_TOPIC_SUBSCRIPTION_SQL = f"""
SELECT 'sstream' AS detector, ip, window_start AS span_start, events, clicks, views, categories
FROM ({SLIDING_SUBSCRIPTION_JOB_SQL})
UNION ALL
SELECT 'dstream', ip, bucket_start, events, clicks, views, categories
FROM (WITH {_AFTER_THE_FIRST_DAY} FROM ({TUMBLING_DETECTION_RESTART_SQL}))"""


def stream_progress_log(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Report the sliding detector's daily input and rejected rows, and closed and open windows.

    These metrics let monitoring detect a stalled feed, a producer sending malformed records or
    unbounded state growth. The query name defaults to `ad_watch` unless set in `settings`.
    """
    named_settings = replace(settings, query_name=settings.query_name or "ad_watch")
    detector = SlidingDetector(spark, _create_scratch_paths(spark), named_settings)
    log = ProgressLog(detector, scratch_folder(spark, "progress").path)
    for day, stream in _replay_topic_daily(spark, data_dir).dated():
        log.run(stream, day)
    return log.table.read()


STREAM_PROGRESS_LOG_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.WINDOWS},
days AS (
    SELECT day, input_rows, input_rows - coalesce(kept, 0) AS rejected_rows,
           max(latest) OVER (ORDER BY day) - {sql.DELAY} AS mark
    FROM (SELECT {sql.floor("epoch_us(received_at)", sql.DAY)} AS day, count(*) AS input_rows
          FROM topic_records GROUP BY day)
    LEFT JOIN (SELECT {sql.floor("r", sql.DAY)} AS day, count(*) AS kept, max(t) AS latest
               FROM e GROUP BY day) USING (day)),
marks AS (SELECT *, lag(mark) OVER (ORDER BY day) AS earlier FROM days),
opened AS (
    SELECT ip, w + {sql.WINDOW} AS ends, min(day) AS since
    FROM placed JOIN marks ON day = {sql.floor("r", sql.DAY)}
    WHERE (ends > earlier) IS NOT false GROUP BY ip, ends)
SELECT make_timestamp(day)::DATE AS delivery_date, 'ad_watch' AS query_name, input_rows,
       rejected_rows, make_timestamp(mark) AS watermark,
       count(*) FILTER (ends <= mark AND (ends > earlier) IS NOT false) AS closed_windows,
       count(*) FILTER (ends > mark) AS open_windows
FROM marks LEFT JOIN opened ON since <= day GROUP BY day, input_rows, rejected_rows, mark"""


def live_store_delivery(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Return every write the two detectors send to an external store, with its timestamp and TTL.

    Ad servers cannot query Parquet, so lookup entries and set members also go to a key-value store
    with a TTL. This query records the writes in a journal; use `RedisWriter` for a real store.
    """
    journal = scratch_folder(spark, "store-journal").create()
    writer_factory = partial(JournalWriter, journal.uri())
    records = _stream_full_topic(spark, data_dir)
    await_all(
        query
        for detector_cls in (SlidingDetector, BucketDetector)
        for query in detector_cls(
            spark, _create_scratch_paths(spark), settings, store=writer_factory
        ).start(records)
    )
    return JournalWriter.read(spark, journal.path)


LIVE_STORE_DELIVERY_SQL = f"""
SELECT 'put_if_absent' AS operation, lookup_key AS key, summary AS value, 10 AS ttl_seconds,
       written_at
FROM ({SLIDING_DETECTION_LOOKUP_SQL})
UNION ALL
SELECT 'add_to_set', unnest(if({sql.FLAGGED}, ['logs', 'bots'], ['logs'])), {sql.SUMMARY}, 10,
       last_received + INTERVAL 10 MINUTE
FROM ({TUMBLING_DETECTION_RESTART_SQL})"""


def run_job_by_name(
    spark: SparkSession, data_dir: str, settings: DetectorSettings = DEFAULTS
) -> DataFrame:
    """Validate each stored job request and run the requested detector on the stored events.

    A request consists of command-line arguments and a rule profile. Invalid requests are skipped,
    with the reason in `status`. Valid requests report their total and flagged window counts.
    """
    return dispatch.run_requests(
        read_table(spark, data_dir, "job_requests"),
        read_table(spark, data_dir, "rule_profiles"),
        read_events(spark, data_dir),
        settings,
    )


RUN_JOB_BY_NAME_SQL = rf"""
WITH {sql.EVENTS}, {sql.WINDOWS}, {sql.PROFILES},
checked AS (
    SELECT *, regexp_replace(lower(args[1]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS detector,
           CASE WHEN args IS NULL OR len(args) <> 1 THEN 'bad_count'
                WHEN detector IS NULL OR detector NOT IN ('dstream', 'sstream') THEN 'bad_name'
                WHEN event_rate IS NULL THEN 'bad_settings' ELSE 'ok' END AS status
    FROM job_requests LEFT JOIN profiles USING (profile_id))
SELECT request_id, status, if(status = 'ok', count(w), NULL) AS windows,
       if(status = 'ok', count(w) FILTER {sql.FLAGGED_BY_PROFILE}, NULL) AS flagged_windows
FROM checked LEFT JOIN windows ON status = 'ok' AND (detector = 'sstream' OR w % {sql.WINDOW} = 0)
GROUP BY request_id, status"""
