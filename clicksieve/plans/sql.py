"""Building blocks of the DuckDB statements beside the queries.

Times are epoch microseconds until they are returned. These names mean the same everywhere:

    e    the table of complete events, whichever source they come from
    t    an event's own time
    r    the time of its arrival
    w    the start of a sliding window
    b    the start of a ten-minute bucket
"""

from __future__ import annotations

from clicksieve.functions.addresses import HALFWIDTH_CHARS, FULLWIDTH_CHARS

SECOND = 1_000_000
MINUTE = 60 * SECOND
SLIDE = 5 * MINUTE
WINDOW = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
DELAY = 10 * SECOND


def floor(value: str, step: int | str) -> str:
    """`value` cut down to a multiple of `step`, also if it is negative."""
    return f"(({value}) - (({value}) % ({step}) + ({step})) % ({step}))"


def sum_or_zero(value: str, where: str = "true") -> str:
    """A sum that is a BIGINT, and 0 if there is nothing to add."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT"


def format_id_set(ids: str) -> str:
    """A list of ids as a set in comma-joined text."""
    return f"coalesce(array_to_string(list_sort(list_distinct({ids})), ','), '')"


BY_EVENT_RATE = "(events > 1000)"
BY_CLICK_VIEW = "(views = 0 OR clicks // nullif(views, 0) > 3)"
BY_CATEGORIES = "(categories > 5)"
FLAGGED = f"({BY_EVENT_RATE} OR {BY_CLICK_VIEW} OR {BY_CATEGORIES})"

FLAGGED_BY_PROFILE = """(events > event_rate OR views = 0
    OR clicks // nullif(views, 0) > click_view_rate OR categories > categories_rate)"""

SUMMARY = """concat('ip: ', ip, ', event rate: ', events, ', clicks: ', clicks,
    ', views: ', views, ', categories: ', categories)"""

COUNTS = f"""count(*) AS events, count(*) FILTER (click) AS clicks,
    count(*) FILTER (NOT click) AS views, count(DISTINCT category_id) AS categories,
    {format_id_set("list(category_id)")} AS category_ids"""

CANONICAL_IP = rf"""regexp_replace(
    translate(trim(split_part(ip, ',', 1), E' \t\r\n"'),
              '{FULLWIDTH_CHARS}ABCDEF', '{HALFWIDTH_CHARS}abcdef'),
    '^(?:([0-9.]+)|\[([0-9a-f:.]+)\]):[0-9]+$', '\1\2')"""


def select_complete_events(table: str) -> str:
    """The complete rows of a table of events."""
    return f"""
    SELECT record_id, epoch_us(received_at) AS r, epoch_us(unix_time) AS t, category_id, ip, type,
           type = 'click' AS click
    FROM {table}
    WHERE unix_time IS NOT NULL AND category_id IS NOT NULL
        AND ip IS NOT NULL AND type IS NOT NULL"""


EVENTS = f"e AS ({select_complete_events('ad_events')})"
TIMELY_EVENTS = (
    f"e AS (FROM ({select_complete_events('ad_events')}) WHERE abs(r - t) <= {HOUR})"
)

# `placed` has each event once per window that holds it, and `windows` their counts.
WINDOWS = f"""
    placed AS (
        SELECT *, unnest([{floor("t", SLIDE)}, {floor("t", SLIDE)} - {SLIDE}]) AS w FROM e),
    windows AS (SELECT ip, w, {COUNTS} FROM placed GROUP BY ip, w)"""

# Whether a stream of all the events closes a window.
CLOSED = f"w + {WINDOW + DELAY} <= (SELECT max(t) FROM e)"

BUCKETS = (
    f"buckets AS (SELECT ip, {floor('t', WINDOW)} AS b, {COUNTS} FROM e GROUP BY ip, b)"
)

PROFILES = """profiles AS (FROM rule_profiles
    WHERE event_rate IS NOT NULL AND click_view_rate IS NOT NULL AND categories_rate IS NOT NULL)"""


def sessions_cte(keys: str, time: str) -> str:
    """`sessions`: the counts of each run of events that are at most ten minutes apart."""
    return f"""
    paused AS (
        SELECT *, {time} - lag({time}) OVER (PARTITION BY {keys} ORDER BY {time})
                  > {WINDOW} AS pause
        FROM (SELECT *, {floor("t", WINDOW)} AS b FROM e)),
    sessions AS (
        SELECT {keys}, min({time}) AS opened, max({time}) AS closed, {COUNTS}
        FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY {keys} ORDER BY {time}) AS run
              FROM paused)
        GROUP BY {keys}, run)"""


def json_or_null(text: str) -> str:
    """`text` as JSON; null if it is none."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def json_integer(document: str, field: str) -> str:
    """A field if it is written as an integer that fits 64 bits; null otherwise."""
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{field}' AS BIGINT) END"""


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(event, '$.{field}') = 'VARCHAR' THEN event ->> '$.{field}' END"


# From JSON in `raw.event` to `fields` as found, the well `typed` ones, and the events in range.
_DECODED = f"""
    fields AS (
        SELECT *, {json_integer("event", "unix_time")} AS sent,
               {json_integer("event", "category_id")} AS category_id,
               {_json_string("ip")} AS ip, {_json_string("type")} AS type
        FROM raw),
    typed AS (FROM fields WHERE category_id IS NOT NULL AND ip IS NOT NULL AND type IS NOT NULL),
    e AS (
        SELECT *, sent * {SECOND} AS t, epoch_us(received_at) AS r, type = 'click' AS click
        FROM typed WHERE sent BETWEEN 0 AND 9999999999)"""

_UNQUOTED = json_or_null("content ->> '$'")

TOPIC_EVENTS = f"""
    parsed AS MATERIALIZED (
        SELECT *, {json_or_null("text")} AS record
        FROM (SELECT *, try(decode(value)) AS text FROM topic_records)),
    unwrapped AS (
        SELECT *, json_type(record, '$.payload') <> 'NULL' AS enveloped,
               CASE WHEN enveloped THEN record -> '$.payload' ELSE record END AS content
        FROM parsed),
    raw AS MATERIALIZED (
        SELECT *, json_type(content) = 'VARCHAR' AS quoted,
               CASE WHEN quoted THEN {_UNQUOTED} ELSE content END AS event
        FROM unwrapped),
    {_DECODED}"""

LINES = r"""
    pieces AS (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS texts FROM line_logs),
    lines AS (
        FROM (SELECT file_id, received_at, len(texts) AS last_no,
                     generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line FROM pieces)
        WHERE line_no < last_no OR line <> '')"""

LINE_EVENTS = f"""{LINES},
    raw AS MATERIALIZED (SELECT * EXCLUDE (line), {json_or_null("line")} AS event FROM lines),
    {_DECODED}"""

ARRAY_EVENTS = f"""
    raw AS MATERIALIZED (
        SELECT file_id, received_at,
               unnest(json_extract({json_or_null("content")}, '$[*]')) AS event
        FROM array_logs),
    {_DECODED}"""

REQUESTS = f"""
    requests AS (
        SELECT DISTINCT write_id, lookup_key, summary, ttl_seconds, epoch_us(written_at) AS written,
               epoch_us(written_at) + ttl_seconds::BIGINT * {SECOND} AS expires
        FROM lookup_writes WHERE ttl_seconds >= 1)"""

# `entries`: the accepted requests, found by taking each key's in turn. Needs WITH RECURSIVE.
ENTRIES = f"""{REQUESTS},
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY written, write_id) AS turn
        FROM requests),
    replayed AS (
        SELECT lookup_key, turn, write_id AS holder, expires FROM queue WHERE turn = 1
        UNION ALL
        SELECT q.lookup_key, q.turn, if(q.written >= p.expires, q.write_id, p.holder),
               if(q.written >= p.expires, q.expires, p.expires)
        FROM replayed p JOIN queue q ON q.lookup_key = p.lookup_key AND q.turn = p.turn + 1),
    entries AS (
        FROM requests
        JOIN (SELECT holder AS write_id, count(*) - 1 AS refused FROM replayed GROUP BY holder)
        USING (write_id))"""
