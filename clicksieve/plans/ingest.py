"""Event ingestion and export queries for log files, topic records and the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve import jobs
from clicksieve.operators import wire
from clicksieve.operators.counts import ADDITIVE_COLUMNS
from clicksieve.operators.events import EVENT_FIELDS, with_counters
from clicksieve.plans import sql
from clicksieve.session import COMPACT_WRITE_OPTIONS, materialize, scratch_folder
from clicksieve.sources import logs
from clicksieve.sources.replay import Replay
from clicksieve.sources.tables import read_events, read_table, stream_table
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming import archive, publish
from clicksieve.streaming.loading import ArrayFolderLoader

_POSITION = ("partition_id", "record_offset")


def read_line_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line-delimited logs into an events table so they are parsed only once.

    The archived logs are first restored to files. Invalid lines are quarantined with their raw
    text and rejection reason, without affecting the other lines in the file.
    """
    scratch_dir = scratch_folder(spark, "line-logs")
    logs_path = (scratch_dir / "files").path
    logs.restore_line_logs(read_table(spark, data_dir, "line_logs"), logs_path)
    decoded = wire.decode_lines(logs.read_lines(spark, logs_path))
    return jobs.load_events(decoded, (scratch_dir / "tables").path)["events"]


READ_LINE_LOGS_SQL = f"""
WITH {sql.LINE_EVENTS} SELECT make_timestamp(t) AS unix_time, category_id, ip, type FROM e"""


def read_array_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log files that each contain one JSON array into an events table.

    The archived logs are first restored to files. A malformed file is quarantined in full, so
    loading a repaired copy adds no duplicates. Otherwise, only invalid elements are quarantined.
    """
    logs_path = scratch_folder(spark, "array-files").path
    logs.restore_files(read_table(spark, data_dir, "array_logs"), logs_path)
    decoded = wire.decode_array_files(logs.read_files(spark, logs_path))
    return jobs.load_events(decoded, scratch_folder(spark, "array-logs").path)["events"]


READ_ARRAY_LOGS_SQL = f"""
WITH {sql.ARRAY_EVENTS} SELECT make_timestamp(t) AS unix_time, category_id, ip, type FROM e"""


def array_folder_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON array logs from a landing directory in daily batches and return the ledger.

    Producers may resend files, so files are deduplicated to avoid double counting. The ledger
    records each file's status (`loaded`, `broken` or `resent`) and row counts.
    """
    scratch_dir = scratch_folder(spark, "array-folder")
    logs_path = (scratch_dir / "files").path
    loader = ArrayFolderLoader(
        spark, (scratch_dir / "tables").path, (scratch_dir / "checkpoint").path
    )
    daily_replay = Replay.daily(
        read_table(spark, data_dir, "array_logs"), "received_at"
    )
    for _, batch in daily_replay.batches():
        logs.restore_files(batch, logs_path)
        loader.run(logs.watch_files(spark, logs_path))
    return loader.ledger.read().drop("received_at", "digest")


ARRAY_FOLDER_INGEST_JOB_SQL = f"""
WITH {sql.ARRAY_EVENTS},
files AS (
    SELECT file_id, {sql.json_or_null("content")} AS document,
           nullif(first(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id), file_id)
               AS copy_of,
           CASE WHEN copy_of IS NOT NULL THEN 'resent'
                WHEN json_type(document) = 'ARRAY' THEN 'loaded' ELSE 'broken' END AS status,
           if(status = 'loaded', json_array_length(document), 0)::BIGINT AS elements
    FROM array_logs WHERE content <> '')
SELECT files.file_id, status, copy_of, count(t) AS events, elements - count(t) AS rejected,
       make_timestamp(max(t)) AS last_time
FROM files LEFT JOIN e ON e.file_id = files.file_id AND status = 'loaded'
GROUP BY files.file_id, status, copy_of, elements"""


def publish_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every log line to a three-partition topic and read the records back.

    Each line is wrapped in an envelope unchanged, even if blank or malformed; validation is left
    to the consumer. `payload` is extracted from the envelope in the published `value`.
    """
    scratch_dir = scratch_folder(spark, "publish")
    topic = FolderTopic((scratch_dir / "topic").path)
    log_stream = stream_table(spark, data_dir, "line_logs")
    publish.publish_lines(log_stream, topic, (scratch_dir / "checkpoint").path)

    value = F.col("value").cast("string")
    payload = F.from_json(value, "payload string").payload.alias("payload")
    records = spark.read.schema(publish.PUBLISHED_SCHEMA).parquet(topic.path)
    return records.select(
        "file_id", "line_no", "partition_id", value.alias("value"), payload
    )


PUBLISHED_PAYLOADS_SQL = f"""
WITH {sql.LINES} SELECT file_id, line_no, line AS payload FROM lines"""


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid topic records into typed events with their partition and offset.

    `wire_form` identifies the encoding: a `bare` JSON object, a JSON-encoded `string`, or an
    `envelope` around either. See `wire_quarantine` for the rejected records.
    """
    decoded = wire.decode_records(read_table(spark, data_dir, "topic_records"))
    return wire.accepted(decoded).select(*_POSITION, "wire_form", *EVENT_FIELDS)


WIRE_DECODE_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT partition_id, record_offset,
       CASE WHEN enveloped THEN 'envelope' WHEN quoted THEN 'string' ELSE 'bare' END AS wire_form,
       make_timestamp(t) AS unix_time, category_id, ip, type
FROM e"""


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new `ad_events` table and return its contents.

    This is the source table for reports, repairs and models. `record_id` encodes the partition and
    offset, which distinguishes a redelivered record from a producer retry.
    """
    scratch_dir = scratch_folder(spark, "archive")
    records = stream_table(spark, data_dir, "topic_records")
    archive.archive_events(records, scratch_dir.path, (scratch_dir / "checkpoint").path)
    return read_table(spark, scratch_dir.path, "ad_events")


STREAM_EVENT_ARCHIVE_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT record_offset * {archive.DEFAULT_PARTITIONS} + partition_id AS record_id,
       make_timestamp(r) AS received_at, make_timestamp(t) AS unix_time, category_id, ip, type
FROM e"""


def wire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable topic records with their raw bytes and return the rejection reasons.

    The partition, offset and `reason` (see `operators.wire`) help identify a faulty producer. Its
    records can be reprocessed once the cause is understood.
    """
    records = read_table(spark, data_dir, "topic_records")
    candidates = wire.decode_records(records, skip_plain=True)
    quarantined = jobs.quarantine(
        candidates, scratch_folder(spark, "quarantine").path, "topic_records"
    )
    return quarantined.select(
        *_POSITION, "reason", F.length("value").cast("long").alias("value_bytes")
    )


WIRE_QUARANTINE_SQL = f"""
WITH {sql.TOPIC_EVENTS}
FROM (
    SELECT partition_id, record_offset,
           CASE WHEN value IS NULL THEN 'no_value'
                WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN list_count(event ->> ['$.unix_time', '$.category_id', '$.ip', '$.type']) < 4
                    THEN 'missing_field'
                WHEN sent IS NULL OR sent NOT BETWEEN 0 AND 9999999999 THEN 'bad_time'
                WHEN category_id IS NULL OR ip IS NULL OR type IS NULL THEN 'bad_field'
           END AS reason,
           octet_length(value) AS value_bytes
    FROM fields)
WHERE reason IS NOT NULL"""


def epoch_unit_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode event timestamps from a topic that mixes epoch seconds and milliseconds.

    Assuming one unit would lose events sent in the other, so values too large for seconds are
    parsed as milliseconds. The result has the detected `unit` and the timestamp in both units. To
    force a specific unit, pass it to `wire.decode_records`.
    """
    decoded = wire.decode_records(
        read_table(spark, data_dir, "topic_records"), unit="auto"
    )
    return wire.accepted(decoded).select(
        *_POSITION,
        "unit",
        "unix_time",
        F.unix_seconds("unix_time").alias("epoch_seconds"),
        F.unix_millis("unix_time").alias("epoch_millis"),
    )


EPOCH_UNIT_DECODE_SQL = f"""
WITH {sql.TOPIC_EVENTS},
scaled AS (
    SELECT *, if(sent <= 9999999999, 's', 'ms') AS unit, sent * if(unit = 's', 1000, 1) AS millis
    FROM typed WHERE sent BETWEEN 0 AND 9999999999999)
SELECT partition_id, record_offset, unit, make_timestamp(millis * 1000) AS unix_time,
       millis // 1000 AS epoch_seconds, millis AS epoch_millis
FROM scaled"""


def wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events as JSON Lines and return each line with its parsed fields.

    The export can be replayed into a detector, e.g. to backtest new thresholds. The wire format
    truncates timestamps to whole seconds. `wire.encode_event` also supports the string and
    envelope encodings. The files are gzipped because every line repeats the same keys.
    """
    lines = read_events(spark, data_dir).select(
        "record_id", wire.encode_event().alias("value")
    )
    lines = materialize(lines, "encoded", COMPACT_WRITE_OPTIONS)
    logs.write_lines(lines, scratch_folder(spark, "export").path)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in wire.WIRE_TYPES.items()
    )
    parsed = lines.select("*", F.inline(F.array(F.from_json("value", schema))))
    return parsed.withColumnRenamed("unix_time", "epoch_seconds")


WIRE_ENCODE_SQL = f"""
WITH {sql.EVENTS}
SELECT record_id,
       json_object('unix_time', seconds, 'category_id', category_id,
                   'ip', ip, 'type', type)::VARCHAR AS value,
       seconds AS epoch_seconds, category_id, ip, type
FROM (SELECT *, {sql.floor("t", sql.SECOND)} // {sql.SECOND} AS seconds FROM e)"""


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its summary string and the counters used in window aggregations.

    The detectors count each event once in `events` and once in either `clicks` or `views`. Any
    type other than the exact string `click` counts as a view.
    """
    counters = with_counters(read_events(spark, data_dir))
    return counters.select(
        "record_id", "unix_time", "ip", "category_id", *ADDITIVE_COLUMNS, "summary"
    )


EVENT_COUNTERS_SQL = f"""
WITH {sql.EVENTS}
SELECT record_id, make_timestamp(t) AS unix_time, ip, category_id, 1::BIGINT AS events,
       click::BIGINT AS clicks, 1 - clicks AS views,
       concat('ip: ', ip, ', unix_time: ',
              regexp_replace(strftime(unix_time, '%Y-%m-%d %H:%M:%S.%f'), '0{{1,5}}$', ''),
              ', event rate: 1, clicks: ', clicks, ', views: ', views,
              ', categories: ', category_id) AS summary
FROM e"""
