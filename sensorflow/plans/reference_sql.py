"""Reference SQL of the batch queries, for checking them on DuckDB.

Each constant is one DuckDB query over views named after the tables
(``temperature_records``, ``co2_records``, ``wire_records``,
``consumer_offsets``, ``topic_routes``). They state the results plainly: a
global window over each partition, a cross join with the ten window slots,
regular expressions for the payload grammars. They are checks, not the
implementation; the Spark queries are built to scale instead.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------------

# Valid 32-bit integer payloads of distinct CO2 records.
_CO2_READINGS = r"""
co2 AS (SELECT DISTINCT * FROM co2_records),
co2_valid AS (
  SELECT topic, "partition", "offset", "timestamp", "key", reading FROM (
    SELECT *, CASE WHEN regexp_full_match("value", '[+-]?[0-9]+')
                   THEN TRY_CAST(TRY_CAST("value" AS HUGEINT) AS INTEGER) END AS reading
    FROM co2) WHERE reading IS NOT NULL
),
co2_states AS (
  SELECT *, CASE WHEN reading >= 700 THEN 'yes' ELSE 'no' END AS state FROM co2_valid
)"""

# Java-grammar decimal payloads: trim chars <= U+0020, then decimal (with
# optional f/F/d/D suffix), hex float, or signed NaN / Infinity.
_DOUBLE_CASE = r"""CASE
      WHEN regexp_full_match(s, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
      WHEN regexp_full_match(s, '-Infinity') THEN CAST('-Infinity' AS DOUBLE)
      WHEN regexp_full_match(s, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE)
      WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
        THEN CAST(regexp_replace(s, '[fFdD]$', '') AS DOUBLE)
      WHEN regexp_full_match(s, '[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?')
        THEN (CASE WHEN s LIKE '-%' THEN -1.0 ELSE 1.0 END)
             * CAST(TRY_CAST('0x' || regexp_extract(s, '0[xX]([0-9a-fA-F]*)', 1)
                             || regexp_extract(s, '\.([0-9a-fA-F]*)', 1) AS UBIGINT) AS DOUBLE)
             * pow(2.0, CAST(regexp_extract(s, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                        - 4 * length(regexp_extract(s, '\.([0-9a-fA-F]*)', 1)))
    END"""

_TEMP_READINGS = (
    r"""
temp AS (SELECT DISTINCT * FROM temperature_records),
temp_trim AS (
  SELECT *, regexp_extract("value", '(?s)^[\x00-\x20]*(.*?)[\x00-\x20]*$', 1) AS s FROM temp
),
temp_valid AS (
  SELECT topic, "partition", "offset", "timestamp", "key", reading FROM (
    SELECT *, """
    + _DOUBLE_CASE
    + r""" AS reading FROM temp_trim) WHERE reading IS NOT NULL
)"""
)

# Every valid reading in each of its ten 5-minute windows on the 30 s grid.
_WINDOWS = r"""
windowed AS (
  SELECT v.*, coalesce(v."key", v.topic) AS gkey,
         v."timestamp" - to_microseconds(epoch_us(v."timestamp") % 30000000 + r.k * 30000000) AS window_start
  FROM temp_valid v CROSS JOIN range(10) AS r(k)
),
windows AS (SELECT *, window_start + INTERVAL 5 MINUTE AS window_end FROM windowed)"""

# Stream time per partition in offset order, then the lateness mark.
_CLOCKED = r"""
clocked AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM temp_valid
),
marked AS (
  SELECT c.*, coalesce(c."key", c.topic) AS gkey,
         c."timestamp" - to_microseconds(epoch_us(c."timestamp") % 30000000 + r.k * 30000000) AS window_start,
         c."timestamp" - to_microseconds(epoch_us(c."timestamp") % 30000000 + r.k * 30000000)
           + INTERVAL 5 MINUTE AS window_end
  FROM clocked c CROSS JOIN range(10) AS r(k)
),
marked_kept AS (SELECT *, window_end > stream_time AS kept FROM marked)"""

_TOTALS = r"""
totals AS (
  SELECT gkey AS "key", window_start, window_end, sum(reading) AS total, count(*) AS n
  FROM windows GROUP BY ALL
)"""

_ROLLING = r"""
rolling AS (
  SELECT gkey AS "key", window_start, window_end, count(*) AS n, sum(reading) / count(*) AS average
  FROM marked_kept WHERE kept GROUP BY ALL HAVING count(*) >= 20
)"""

# Java Double.toString layout from DuckDB's shortest digits.
_PAYLOAD = r"""
payload_parts AS (
  SELECT *, CAST(abs(average) AS VARCHAR) AS r FROM averages
),
payload_digits AS (
  SELECT *,
    split_part(split_part(r, 'e', 1), '.', 1) AS ip,
    split_part(split_part(r, 'e', 1), '.', 2) AS fp,
    CASE WHEN r LIKE '%e%' THEN CAST(split_part(r, 'e', 2) AS INTEGER) ELSE 0 END AS ex
  FROM payload_parts
),
payload_sci AS (
  SELECT *,
    rtrim(ltrim(ip || fp, '0'), '0') AS d,
    CAST(length(ip) - 1 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) + ex AS INTEGER) AS sci
  FROM payload_digits
),
payloads AS (
  SELECT * EXCLUDE (r, ip, fp, ex, d, sci), CASE
    WHEN isnan(average) THEN 'NaN'
    WHEN average = CAST('Infinity' AS DOUBLE) THEN 'Infinity'
    WHEN average = CAST('-Infinity' AS DOUBLE) THEN '-Infinity'
    WHEN average = 0 THEN '0.0'
    ELSE (CASE WHEN average < 0 THEN '-' ELSE '' END) || CASE
      WHEN abs(average) >= 0.001 AND abs(average) < 10000000 THEN
        CASE WHEN sci >= 0
          THEN rpad(substr(d, 1, sci + 1), sci + 1, '0') || '.' || coalesce(nullif(substr(d, sci + 2), ''), '0')
          ELSE '0.' || repeat('0', -sci - 1) || d END
      ELSE substr(d, 1, 1) || '.' || coalesce(nullif(substr(d, 2), ''), '0') || 'E' || CAST(sci AS VARCHAR)
    END
  END AS payload FROM payload_sci
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


# --- record cleaning ------------------------------------------------------------

DEFAULT_KEY_SQL = """
SELECT DISTINCT topic, "partition", "offset", coalesce("key", topic) AS "key" FROM temperature_records
"""

INT_READINGS_SQL = _with(_CO2_READINGS) + """
SELECT "partition", "offset", "timestamp", "key", reading FROM co2_valid
"""

DOUBLE_READINGS_SQL = _with(_TEMP_READINGS) + """
SELECT "partition", "offset", "timestamp", "key", reading FROM temp_valid
"""

REJECTED_READINGS_SQL = (
    _with(_CO2_READINGS, _TEMP_READINGS)
    + """
SELECT topic, "partition", "offset", "key", "value" FROM co2
WHERE NOT EXISTS (SELECT 1 FROM co2_valid v WHERE v.topic = co2.topic AND v."partition" = co2."partition"
                  AND v."offset" = co2."offset")
UNION ALL
SELECT topic, "partition", "offset", "key", "value" FROM temp
WHERE NOT EXISTS (SELECT 1 FROM temp_valid v WHERE v.topic = temp.topic AND v."partition" = temp."partition"
                  AND v."offset" = temp."offset")
"""
)

# --- CO2 alerts ------------------------------------------------------------------

THRESHOLD_STATE_SQL = _with(_CO2_READINGS) + """
SELECT "partition", "offset", reading, state FROM co2_states
"""

_CO2_LAGGED = r"""
lagged AS (
  SELECT *, lag(state) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous_state
  FROM co2_states
)"""

CO2_ALERTS_SQL = _with(_CO2_READINGS, _CO2_LAGGED) + """
SELECT "partition", "offset", reading, state FROM lagged
WHERE previous_state IS NULL OR previous_state <> state
"""

STATE_TRANSITIONS_SQL = _with(_CO2_READINGS, _CO2_LAGGED) + """
SELECT "partition", "offset", reading, state, previous_state FROM lagged
WHERE previous_state IS NOT NULL AND previous_state <> state
"""

INITIAL_STATE_SQL = _with(_CO2_READINGS, _CO2_LAGGED) + """
SELECT "partition", "offset", reading, state FROM lagged WHERE previous_state IS NULL
"""

ALERT_STATE_SNAPSHOT_SQL = _with(_CO2_READINGS, _CO2_LAGGED) + """
, last_reading AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS rn FROM co2_states
), alert_counts AS (
  SELECT topic, "partition", count(*) AS alerts FROM lagged
  WHERE previous_state IS NULL OR previous_state <> state GROUP BY ALL
)
SELECT l."partition", l."offset", l.reading, l.state, a.alerts
FROM last_reading l JOIN alert_counts a USING (topic, "partition") WHERE l.rn = 1
"""

CO2_ALERTS_PER_SENSOR_SQL = _with(_CO2_READINGS) + """
, lagged AS (
  SELECT *, lag(state) OVER (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset") AS previous_state
  FROM co2_states
)
SELECT "key", "partition", "offset", reading, state FROM lagged
WHERE previous_state IS NULL OR previous_state <> state
"""

CO2_ALERTS_TIME_ORDERED_SQL = _with(_CO2_READINGS) + """
, lagged AS (
  SELECT *, lag(state) OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS previous_state
  FROM co2_states
)
SELECT "partition", "offset", reading, state FROM lagged
WHERE previous_state IS NULL OR previous_state <> state
"""

_POSITIONS = r"""
latest AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1
),
landed AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM (
    SELECT topic, "partition", "offset" FROM temperature_records
    UNION ALL SELECT topic, "partition", "offset" FROM co2_records
    UNION ALL SELECT topic, "partition", "offset" FROM wire_records) GROUP BY ALL
),
parts AS (
  SELECT DISTINCT topic, "partition" FROM (
    SELECT topic, "partition" FROM consumer_offsets UNION ALL SELECT topic, "partition" FROM landed)
),
positions AS (
  SELECT g.group_id, p.topic, p."partition",
         coalesce(l.committed_offset, f.first_offset) AS start_offset,
         l.committed_offset IS NOT NULL AS committed
  FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets) g
  JOIN parts p ON p.topic = g.topic
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = p.topic AND l."partition" = p."partition"
  LEFT JOIN landed f ON f.topic = p.topic AND f."partition" = p."partition"
)"""

RESUME_POSITIONS_SQL = _with(_POSITIONS) + """
SELECT group_id, topic, "partition", start_offset, committed FROM positions
"""

TOPIC_SCAN_RESUME_SQL = _with(_POSITIONS) + """
SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", r."key", r."value"
FROM (SELECT * FROM temperature_records UNION ALL SELECT * FROM co2_records) r
JOIN positions p ON p.group_id = 'temp-rolling' AND p.topic = r.topic AND p."partition" = r."partition"
WHERE r."offset" >= p.start_offset
"""

CO2_ALERTS_RESUMED_SQL = (
    _with(_POSITIONS)
    + """
, co2_records_resumed AS (
  SELECT r.* FROM co2_records r
  JOIN positions p ON p.group_id = 'co2-alerting' AND p.topic = r.topic AND p."partition" = r."partition"
  WHERE r.topic = 'co2-ppm' AND r."offset" >= p.start_offset
),"""
    + _CO2_READINGS.replace("FROM co2_records", "FROM co2_records_resumed").strip("\n")
    + ","
    + _CO2_LAGGED.strip("\n")
    + """
SELECT "partition", "offset", reading, state FROM lagged
WHERE previous_state IS NULL OR previous_state <> state
"""
)

CO2_ALERTS_RAW_SQL = (
    """WITH co2_text AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", NULL AS "key",
         CASE WHEN "value" IS NOT NULL AND NOT regexp_matches(CAST("value" AS VARCHAR), '\\\\')
              THEN CAST("value" AS VARCHAR) END AS "value"
  FROM wire_records WHERE topic = 'lab.co2'
),"""
    + _CO2_READINGS.replace("FROM co2_records", "FROM co2_text").strip("\n")
    + ","
    + _CO2_LAGGED.strip("\n")
    + """
SELECT "partition", "offset", reading, state FROM lagged
WHERE previous_state IS NULL OR previous_state <> state
"""
)

LAB_ALERT_MESSAGES_SQL = CO2_ALERTS_RAW_SQL.replace(
    """SELECT "partition", "offset", reading, state FROM lagged""",
    """SELECT (SELECT producer_topic FROM topic_routes WHERE route = 'lab_co2') AS topic,
       CAST(NULL AS BLOB) AS "key", state AS "value" FROM lagged""",
)

MESSAGE_SINK_SQL = _with(_CO2_READINGS, _CO2_LAGGED) + """
SELECT (SELECT producer_topic FROM topic_routes WHERE route = 'co2') AS topic,
       CAST(NULL AS BLOB) AS "key", state AS "value"
FROM lagged WHERE previous_state IS NULL OR previous_state <> state
"""

# --- rolling temperature ------------------------------------------------------------

HOPPING_WINDOWS_SQL = _with(_TEMP_READINGS, _WINDOWS) + """
SELECT "partition", "offset", window_start, window_end FROM windows
"""

WINDOW_SUM_COUNT_SQL = _with(_TEMP_READINGS, _WINDOWS, _TOTALS) + """
SELECT "key", window_start, window_end, total, n FROM totals
"""

GATED_AVERAGE_SQL = _with(_TEMP_READINGS, _WINDOWS, _TOTALS) + """
SELECT "key", window_start, window_end, n, CASE WHEN n >= 20 THEN total / n END AS average FROM totals
"""

QUALIFIED_WINDOWS_SQL = _with(_TEMP_READINGS, _WINDOWS, _TOTALS) + """
SELECT "key", window_start, window_end, n, total / n AS average FROM totals WHERE n >= 20
"""

AVERAGE_PAYLOAD_SQL = (
    _with(
        _TEMP_READINGS,
        _WINDOWS,
        _TOTALS,
        """
averages AS (SELECT "key", window_start, window_end, total / n AS average FROM totals WHERE n >= 20)""",
        _PAYLOAD,
    )
    + """
SELECT "key", window_start, window_end, average, payload FROM payloads
"""
)

WINDOW_REPORT_SQL = _with(_TEMP_READINGS, _WINDOWS, _TOTALS) + """
SELECT "key", window_start, window_end,
       strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS start_label,
       strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS end_label,
       total / n AS average
FROM totals WHERE n >= 20
"""

STREAM_TIME_SNAPSHOT_SQL = _with(_TEMP_READINGS) + """
SELECT "partition", max("timestamp") AS stream_time, max("offset") AS "offset" FROM temp_valid GROUP BY ALL
"""

DROP_LATE_SQL = _with(_TEMP_READINGS, _CLOCKED) + """
SELECT "partition", "offset", window_start, window_end, stream_time, kept FROM marked_kept
"""

LATE_READING_REPORT_SQL = _with(_TEMP_READINGS, _CLOCKED) + """
SELECT gkey AS "key", window_start, window_end,
       count(*) FILTER (WHERE kept) AS counted, count(*) FILTER (WHERE NOT kept) AS dropped
FROM marked_kept GROUP BY ALL
"""

ROLLING_TEMPERATURE_SQL = _with(_TEMP_READINGS, _CLOCKED, _ROLLING) + """
SELECT "key", window_start, window_end, n, average FROM rolling
"""

AVERAGE_UPDATES_SQL = _with(_TEMP_READINGS, _CLOCKED) + """
, running AS (
  SELECT gkey AS "key", window_start, window_end, "partition", "offset",
         count(*) OVER w AS n, sum(reading) OVER w AS total
  FROM marked_kept WHERE kept
  WINDOW w AS (PARTITION BY gkey, window_start ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "key", window_start, window_end, n, "partition", "offset", total / n AS average
FROM running WHERE n >= 20
"""

WINDOWED_SINK_SQL = (
    _with(
        _TEMP_READINGS,
        _CLOCKED,
        _ROLLING,
        """
averages AS (SELECT * FROM rolling)""",
        _PAYLOAD,
    )
    + """
SELECT (SELECT producer_topic FROM topic_routes WHERE route = 'temperature') AS topic,
       encode("key") || unhex(lpad(hex(epoch_us(window_end) // 1000), 16, '0'))
                     || unhex(lpad(hex(epoch_us(window_start) // 1000), 16, '0')) AS "key",
       payload AS "value"
FROM payloads
"""
)

# --- operations ---------------------------------------------------------------------

CO2_EPISODES_SQL = _with(_CO2_READINGS) + """
, numbered AS (
  SELECT *, row_number() OVER ordered - row_number() OVER (PARTITION BY "key", state ORDER BY "timestamp", "partition", "offset") AS run,
         lead("timestamp") OVER ordered AS next_time
  FROM co2_states WINDOW ordered AS (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset")
)
SELECT "key", arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", min("timestamp") AS started,
       list(next_time ORDER BY "timestamp", "partition", "offset")[-1] AS ended, count(*) AS readings, max(reading) AS peak
FROM numbered WHERE state = 'yes' GROUP BY "key", run
"""

SENSOR_HEALTH_SQL = _with(_CO2_READINGS, _TEMP_READINGS) + """
, landed AS (
  SELECT coalesce(r."key", r.topic) AS "key", r.* EXCLUDE ("key"), v.reading
  FROM (SELECT * FROM co2 UNION ALL SELECT * FROM temp) r
  LEFT JOIN (SELECT topic, "partition", "offset", CAST(reading AS DOUBLE) AS reading FROM co2_valid
             UNION ALL SELECT topic, "partition", "offset", reading FROM temp_valid) v USING (topic, "partition", "offset")
), valid AS (
  SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER ordered) AS gap,
         row_number() OVER (PARTITION BY topic, "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS back
  FROM landed WHERE reading IS NOT NULL
  WINDOW ordered AS (PARTITION BY topic, "key" ORDER BY "timestamp", "partition", "offset")
), latest AS (
  SELECT topic, "key", max("timestamp") AS last_seen, max(reading) FILTER (back = 1) AS last_reading,
         max(gap) // 1000 AS longest_gap_ms
  FROM valid GROUP BY ALL
)
SELECT topic, "key", count(*) AS records, count(*) - count(reading) AS rejected,
       any_value(last_seen) AS last_seen, any_value(last_reading) AS last_reading, any_value(longest_gap_ms) AS longest_gap_ms
FROM landed LEFT JOIN latest USING (topic, "key") GROUP BY topic, "key"
"""

CONSUMER_LAG_SQL = _with(_POSITIONS) + """
, records AS (
  SELECT topic, "partition", "offset", "timestamp" FROM temperature_records
  UNION SELECT topic, "partition", "offset", "timestamp" FROM co2_records
  UNION SELECT topic, "partition", "offset", "timestamp" FROM wire_records
)
SELECT group_id, topic, "partition", start_offset, max("offset") + 1 AS end_offset,
       count(*) FILTER ("offset" >= start_offset) AS unread,
       min("timestamp") FILTER ("offset" >= start_offset) AS oldest_unread
FROM positions LEFT JOIN records USING (topic, "partition") GROUP BY ALL
"""

# --- series of single sensors ----------------------------------------------------------

SENSOR_PERCENTILES_SQL = _with(_TEMP_READINGS, _CLOCKED) + """
, placed AS (
  SELECT gkey AS "key", window_start, window_end, reading,
         row_number() OVER (PARTITION BY gkey, window_start ORDER BY reading) AS place,
         count(*) OVER (PARTITION BY gkey, window_start) AS n
  FROM marked_kept WHERE kept
)
SELECT "key", window_start, window_end, n, max(reading) FILTER (place = (n + 1) // 2) AS median,
       max(reading) FILTER (place = (19 * n + 19) // 20) AS p95
FROM placed WHERE n >= 20 GROUP BY ALL
"""

_FINITE = """
finite AS (SELECT * EXCLUDE ("key"), coalesce("key", topic) AS "key" FROM temp_valid WHERE isfinite(reading))"""

SENSOR_CHANGEPOINTS_SQL = _with(_TEMP_READINGS, _FINITE) + """
, off AS (
  SELECT *, reading - avg(reading) OVER (PARTITION BY "key") AS d, avg(reading) OVER (PARTITION BY "key") AS mean,
         count(*) OVER (PARTITION BY "key") AS n, var_pop(reading) OVER (PARTITION BY "key") AS var
  FROM finite
), sums AS (
  SELECT *, row_number() OVER ordered - 1 AS before, sum(d) OVER ordered - d AS total
  FROM off WHERE n >= 40 AND var > 0 WINDOW ordered AS (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset")
), shares AS (
  SELECT *, total * total / before / (n - before) / var AS share FROM sums WHERE before >= 20 AND n - before >= 20
), tied AS (
  SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset") AS nth
  FROM (SELECT *, max(share) OVER (PARTITION BY "key") AS best FROM shares) WHERE share > best - 1e-9
)
SELECT "key", "partition", "offset", "timestamp" AS changed, before AS readings_before, mean + total / before AS mean_before,
       n - before AS readings_after, mean - total / (n - before) AS mean_after, share AS explained
FROM tied WHERE nth = 1
"""

EVEN_SERIES_SQL = _with(_TEMP_READINGS, _FINITE) + """
, points AS (SELECT "key", epoch_us("timestamp") AS t1, max(reading) AS v1 FROM finite GROUP BY ALL),
lines AS (
  SELECT *, lag(t1) OVER ordered AS t0, lag(v1) OVER ordered AS v0
  FROM points WINDOW ordered AS (PARTITION BY "key" ORDER BY t1)
), parts AS (
  SELECT *, greatest(t0, s) AS a, least(t1, s + 30000000) AS b
  FROM (SELECT *, unnest(range(t0 - t0 % 30000000, t1, 30000000)) AS s FROM lines WHERE t1 - t0 <= 300000000)
), valued AS (
  SELECT *, v0 + (v1 - v0) * (a - t0) / (t1 - t0) AS va, v0 + (v1 - v0) * (b - t0) / (t1 - t0) AS vb FROM parts
)
SELECT "key", make_timestamp(s) AS start, max(va) FILTER (a = s) AS "value", sum((va + vb) / 2 * (b - a)) / 30000000 AS mean
FROM valued GROUP BY "key", s HAVING sum(b - a) = 30000000
"""

AVERAGE_CORRECTIONS_SQL = _with(_TEMP_READINGS, _WINDOWS, _TOTALS, _CLOCKED, _ROLLING) + """
SELECT t."key", t.window_start, t.window_end, r.n AS published_n, r.average AS published_average, t.n, t.total / t.n AS average
FROM totals t LEFT JOIN rolling r ON r."key" = t."key" AND r.window_start = t.window_start
WHERE t.n >= 20 AND (r.n IS NULL OR r.n < t.n)
"""

_BOTH = """
both_feeds AS (
  SELECT topic, "partition", "offset", "timestamp", "key", reading, 'temperature' AS kind FROM temp_valid WHERE isfinite(reading)
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", CAST(reading AS DOUBLE), 'co2' FROM co2_valid
)"""

BUILDING_CLIMATE_SQL = _with(_CO2_READINGS, _TEMP_READINGS, _BOTH) + r"""
, named AS (
  SELECT *, epoch_us("timestamp") // 3600000000 AS h,
         regexp_extract("key", '(?i)^ *bld([0-9]{2})-fl([0-9]{2})-rm([0-9]{3})-(temp|co2) *$', ['b', 'f', 'r']) AS place
  FROM both_feeds
), placed AS (
  SELECT *, TRY_CAST(place.b AS INTEGER) AS b, TRY_CAST(place.f AS INTEGER) AS f, TRY_CAST(place.r AS INTEGER) AS r FROM named
), levels AS (
  SELECT h, NULL AS b, NULL AS f, NULL AS r, kind, reading FROM placed
  UNION ALL SELECT h, b, NULL, NULL, kind, reading FROM placed WHERE b IS NOT NULL
  UNION ALL SELECT h, b, f, NULL, kind, reading FROM placed WHERE b IS NOT NULL
  UNION ALL SELECT h, b, f, r, kind, reading FROM placed WHERE b IS NOT NULL
)
SELECT make_timestamp(h * 3600000000) AS "hour", b AS building, f AS floor, r AS room,
       avg(reading) FILTER (kind = 'temperature') AS temperature, avg(reading) FILTER (kind = 'co2') AS co2,
       avg(CAST(reading >= 700 AS INTEGER)) FILTER (kind = 'co2') AS high
FROM levels GROUP BY h, b, f, r
"""

SEASONAL_OUTLIERS_SQL = _with(_CO2_READINGS, _TEMP_READINGS, _BOTH) + """
, timed AS (SELECT * EXCLUDE ("key"), coalesce("key", topic) AS "key", epoch_us("timestamp") // 3600000000 % 24 AS h FROM both_feeds),
middles AS (SELECT *, median(reading) OVER g AS middle, count(*) OVER g AS n FROM timed WINDOW g AS (PARTITION BY topic, "key", h)),
spreads AS (SELECT *, median(abs(reading - middle)) OVER (PARTITION BY topic, "key", h) AS deviation FROM middles),
scored AS (SELECT *, 0.6745::DOUBLE * (reading - middle) / deviation AS score FROM spreads WHERE n >= 20 AND deviation > 0)
SELECT topic, "partition", "offset", "timestamp", "key", reading, middle AS median, score FROM scored WHERE abs(score) > 3.5
"""

# Query name -> reference SQL.
BY_QUERY = {
    "average_corrections": AVERAGE_CORRECTIONS_SQL,
    "building_climate": BUILDING_CLIMATE_SQL,
    "seasonal_outliers": SEASONAL_OUTLIERS_SQL,
    "sensor_percentiles": SENSOR_PERCENTILES_SQL,
    "sensor_changepoints": SENSOR_CHANGEPOINTS_SQL,
    "even_series": EVEN_SERIES_SQL,
    "co2_episodes": CO2_EPISODES_SQL,
    "sensor_health": SENSOR_HEALTH_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "default_key": DEFAULT_KEY_SQL,
    "int_readings": INT_READINGS_SQL,
    "double_readings": DOUBLE_READINGS_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "threshold_state": THRESHOLD_STATE_SQL,
    "co2_alerts": CO2_ALERTS_SQL,
    "state_transitions": STATE_TRANSITIONS_SQL,
    "initial_state": INITIAL_STATE_SQL,
    "alert_state_snapshot": ALERT_STATE_SNAPSHOT_SQL,
    "co2_alerts_per_sensor": CO2_ALERTS_PER_SENSOR_SQL,
    "co2_alerts_time_ordered": CO2_ALERTS_TIME_ORDERED_SQL,
    "resume_positions": RESUME_POSITIONS_SQL,
    "topic_scan_resume": TOPIC_SCAN_RESUME_SQL,
    "co2_alerts_resumed": CO2_ALERTS_RESUMED_SQL,
    "co2_alerts_raw": CO2_ALERTS_RAW_SQL,
    "message_sink": MESSAGE_SINK_SQL,
    "lab_alert_messages": LAB_ALERT_MESSAGES_SQL,
    "hopping_windows": HOPPING_WINDOWS_SQL,
    "window_sum_count": WINDOW_SUM_COUNT_SQL,
    "gated_average": GATED_AVERAGE_SQL,
    "qualified_windows": QUALIFIED_WINDOWS_SQL,
    "average_payload": AVERAGE_PAYLOAD_SQL,
    "window_report": WINDOW_REPORT_SQL,
    "stream_time_snapshot": STREAM_TIME_SNAPSHOT_SQL,
    "drop_late": DROP_LATE_SQL,
    "late_reading_report": LATE_READING_REPORT_SQL,
    "rolling_temperature": ROLLING_TEMPERATURE_SQL,
    "average_updates": AVERAGE_UPDATES_SQL,
    "windowed_sink": WINDOWED_SINK_SQL,
}

DROP_LATE_KEPT_SQL = _with(_TEMP_READINGS, _CLOCKED) + """
SELECT "partition", "offset", window_start, window_end FROM marked_kept WHERE kept
"""
