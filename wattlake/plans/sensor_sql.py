"""Reference SQL for the sensor jobs, written for DuckDB over the input tables.

An independent statement of what the Spark jobs compute, using plain windows
over whole sensors. Tests run it on small tables and compare results. Each
constant is one complete query; they share the common table expressions in
``_SENSOR_PIPELINE``.
"""

from __future__ import annotations

from wattlake.plans.term_sql import POINT_WRITE_STEPS

# Common steps: records, parsing, readings, late tagging, counting, meter
# differences and daily rules.
_SENSOR_PIPELINE = r"""
WITH records AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS arrival,
         any_value(key) AS key, any_value(value) AS value, count(*) AS copies
  FROM sensor_messages GROUP BY topic, "partition", "offset"
),
fields AS (
  SELECT *,
    trim(split_part(value, '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS f1,
    trim(split_part(value, '|', 2), ' ' || chr(9) || chr(13) || chr(10)) AS f2,
    strpos(value, '|') > 0 AS has_pipe
  FROM records
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(f1, '%Y-%m-%d %H:%M') END AS ts,
    CASE WHEN regexp_full_match(f2, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(f2 AS DECIMAL(18,2)) END AS reading
  FROM fields
),
verdicts AS (
  SELECT *,
    CASE WHEN key IS NULL OR regexp_full_match(key, '\s*') THEN 'missing_site'
         WHEN value IS NULL OR ts IS NULL THEN 'bad_timestamp'
         WHEN NOT has_pipe THEN 'missing_value'
         WHEN reading IS NULL THEN 'bad_value' END AS reason
  FROM parsed
),
readings AS (
  SELECT key AS site, topic AS sensor, "partition", "offset", ts, CAST(ts AS DATE) AS day,
         reading AS value, arrival
  FROM verdicts WHERE reason IS NULL OR reason = 'bad_value'
),
typed AS (
  SELECT r.*, c.kind, c.daily_rule, c.grace_seconds, c.late_after_seconds, c.balance, c.sign
  FROM readings r JOIN sensor_catalog c ON regexp_replace(r.sensor, '[0-9]+$', '') = c.kind
),
tagged AS (
  SELECT *,
    COALESCE(late_after_seconds IS NOT NULL
             AND epoch(lag(ts) OVER (PARTITION BY site, sensor ORDER BY "partition", "offset"))
                 - epoch(ts) > late_after_seconds, false) AS is_late
  FROM typed
),
entries AS (
  SELECT *,
    max(ts) OVER (PARTITION BY site, sensor ORDER BY "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM tagged WHERE NOT is_late
),
counted AS (
  SELECT *,
    NOT (epoch(CAST(day + 1 AS TIMESTAMP)) + __GRACE__ <= epoch(stream_time)) AS counted
  FROM entries
),
deltas AS (
  SELECT *,
    CASE WHEN value IS NULL THEN CAST(0 AS DECIMAL(38,2))
         ELSE value - COALESCE(last_value(value IGNORE NULLS) OVER (
                PARTITION BY site, sensor ORDER BY "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS delta
  FROM counted WHERE counted AND daily_rule = 'meter_delta'
),
sums AS (
  SELECT site, sensor, day, sum(COALESCE(value, 0)) AS value, count(*) AS readings
  FROM counted WHERE counted AND daily_rule = 'sum' GROUP BY site, sensor, day
),
means AS (
  SELECT site, sensor, day, CAST(sum(value) AS DOUBLE) / count(value) AS value,
         count(value) AS readings
  FROM counted WHERE counted AND daily_rule = 'mean' GROUP BY site, sensor, day
),
motion AS (
  SELECT site, sensor, day, count(*) FILTER (WHERE value = 1) AS value
  FROM counted WHERE counted AND daily_rule = 'motion_count' GROUP BY site, sensor, day
),
meter_use AS (
  SELECT site, sensor, day, delta AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY site, sensor, day
                                 ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM deltas) WHERE rn = 1
),
daily_values AS (
  SELECT site, sensor, day, 'sum' AS rule, CAST(value AS DOUBLE) AS value FROM sums
  UNION ALL SELECT site, sensor, day, 'mean', value FROM means
  UNION ALL SELECT site, sensor, day, 'motion_count', CAST(value AS DOUBLE) FROM motion
  UNION ALL SELECT site, sensor, day, 'meter_delta', CAST(value AS DOUBLE) FROM meter_use
),
meter_use_summed AS (
  SELECT site, sensor, day, sum(delta) AS value FROM deltas GROUP BY site, sensor, day
),
terms AS (
  SELECT t.site, c.balance, t.day, t.sensor, c.sign * t.value AS amount
  FROM (SELECT site, sensor, day, value FROM sums
        UNION ALL SELECT site, sensor, day, value FROM __METER_USE__) t
  JOIN sensor_catalog c ON regexp_replace(t.sensor, '[0-9]+$', '') = c.kind
  WHERE c.balance IS NOT NULL
),
clocks AS (
  SELECT site, sensor, max(ts) AS stream_time, max(__GRACE__) AS grace
  FROM entries GROUP BY site, sensor
),
closed_values AS (
  SELECT d.* FROM daily_values d JOIN clocks k USING (site, sensor)
  WHERE epoch(CAST(d.day + 1 AS TIMESTAMP)) + k.grace <= epoch(k.stream_time)
)
"""


def _sensor_query(
    select: str, *, grace: str = "grace_seconds", meter_use: str = "meter_use"
) -> str:
    pipeline = _SENSOR_PIPELINE.replace("__GRACE__", grace).replace("__METER_USE__", meter_use)
    return pipeline + select


SENSOR_READINGS_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, value FROM readings'
)

MALFORMED_MESSAGES_SQL = _sensor_query(
    'SELECT topic, "partition", "offset", key, value, reason FROM verdicts WHERE reason IS NOT NULL'
)

LATE_TAGGED_WATER_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, value, is_late '
    "FROM tagged WHERE late_after_seconds IS NOT NULL"
)

COUNTED_READINGS_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, value, counted FROM counted'
)

METER_DELTAS_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, value, delta FROM deltas'
)

DAILY_SUMS_SQL = _sensor_query("SELECT * FROM sums")

DAILY_MEANS_SQL = _sensor_query("SELECT * FROM means")

DAILY_MOTION_COUNTS_SQL = _sensor_query("SELECT * FROM motion")

DAILY_METER_USE_SQL = _sensor_query("SELECT * FROM meter_use")

DAILY_SENSOR_VALUES_SQL = _sensor_query("SELECT * FROM daily_values")

CLOSED_DAILY_VALUES_SQL = _sensor_query("SELECT * FROM closed_values")

SIGNED_TERMS_SQL = _sensor_query("SELECT * FROM terms")

SITE_BALANCES_SQL = _sensor_query(
    "SELECT site, balance, day, sum(amount) AS residual, count(*) AS terms "
    "FROM terms GROUP BY site, balance, day"
)

ENERGY_BALANCE_SQL = _sensor_query(
    "SELECT site, day, sum(amount) AS residual FROM terms "
    "WHERE balance = 'energy' GROUP BY site, day"
)

WATER_BALANCE_SQL = _sensor_query(
    "SELECT site, day, sum(amount) AS residual FROM terms "
    "WHERE balance = 'water' GROUP BY site, day"
)

CLOSED_DAY_BALANCES_SQL = _sensor_query(
    "SELECT t.site, t.balance, t.day, sum(t.amount) AS residual, count(*) AS terms "
    "FROM terms t JOIN closed_values c USING (site, sensor, day) "
    "GROUP BY t.site, t.balance, t.day"
)

READINGS_WITH_ARRIVAL_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, value, arrival FROM readings'
)

COERCED_READINGS_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, '
    "COALESCE(value, CAST(0 AS DECIMAL(18,2))) AS value, value IS NULL AS coerced FROM readings"
)

SHIFTED_EVENT_TIMES_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, epoch_ms(ts) + 7200000 AS event_ms, '
    "ts + INTERVAL 2 HOUR AS event_time FROM readings"
)

ACCEPTED_WATER_READINGS_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, day, value '
    "FROM tagged WHERE late_after_seconds IS NOT NULL AND NOT is_late"
)

LATE_WATER_READINGS_SQL = _sensor_query(
    "SELECT site, sensor || '_LATE' AS series, \"partition\", \"offset\", ts, day, value "
    "FROM tagged WHERE late_after_seconds IS NOT NULL AND is_late"
)

METER_RESETS_SQL = _sensor_query(
    'SELECT site, sensor, "partition", "offset", ts, value, value - delta AS previous_value, '
    "delta FROM deltas WHERE delta < 0"
)

DAILY_LAST_VALUES_SQL = _sensor_query(
    "SELECT site, sensor, day, COALESCE(value, 0) AS value FROM ("
    "  SELECT *, row_number() OVER (PARTITION BY site, sensor, day"
    '    ORDER BY "partition" DESC, "offset" DESC) AS rn'
    "  FROM counted WHERE counted AND daily_rule = 'mean') WHERE rn = 1"
)

DAILY_MOTION_AS_CODED_SQL = _sensor_query(
    "SELECT site, sensor, day, CAST(value AS BIGINT) + 1 AS value FROM ("
    "  SELECT *, row_number() OVER (PARTITION BY site, sensor, day"
    '    ORDER BY "partition" DESC, "offset" DESC) AS rn'
    "  FROM counted WHERE counted AND daily_rule = 'motion_count' AND value IS NOT NULL)"
    " WHERE rn = 1"
)

DAILY_METER_USE_SUMMED_SQL = _sensor_query("SELECT * FROM meter_use_summed")

SITE_DAILY_BALANCE_BREAKDOWN_SQL = _sensor_query(
    "SELECT t.site, t.balance, t.day,"
    " sum(t.amount) FILTER (WHERE c.sign > 0) AS main_use,"
    " -COALESCE(sum(t.amount) FILTER (WHERE c.sign < 0), 0) AS sub_total,"
    " count(*) FILTER (WHERE c.sign < 0) AS sub_meters,"
    " sum(t.amount) AS residual "
    "FROM terms t JOIN sensor_catalog c ON regexp_replace(t.sensor, '[0-9]+$', '') = c.kind "
    "GROUP BY t.site, t.balance, t.day"
)

WATER_BALANCE_THREE_DAY_GRACE_SQL = _sensor_query(
    "SELECT site, day, sum(amount) AS residual FROM terms "
    "WHERE balance = 'water' GROUP BY site, day",
    grace="COALESCE(late_after_seconds, grace_seconds)",
)

ENERGY_BALANCE_SUMMED_METERS_SQL = _sensor_query(
    "SELECT site, day, sum(amount) AS residual FROM terms "
    "WHERE balance = 'energy' GROUP BY site, day",
    meter_use="meter_use_summed",
)

STREAM_DAILY_NO_GRACE_SQL = _sensor_query(
    "SELECT v.* FROM closed_values v JOIN clocks k USING (site, sensor) WHERE k.grace = 0"
)

STREAM_DAILY_WITH_GRACE_SQL = _sensor_query(
    "SELECT v.* FROM closed_values v JOIN clocks k USING (site, sensor) WHERE k.grace > 0"
)

ENERGY_BALANCE_STREAM_SQL = _sensor_query(
    "SELECT t.site, t.day, sum(t.amount) AS residual "
    "FROM terms t JOIN closed_values c USING (site, sensor, day) "
    "WHERE t.balance = 'energy' GROUP BY t.site, t.day"
)

WATER_BALANCE_STREAM_SQL = _sensor_query(
    "SELECT t.site, t.day, sum(t.amount) AS residual "
    "FROM terms t JOIN closed_values c USING (site, sensor, day) "
    "WHERE t.balance = 'water' GROUP BY t.site, t.day"
)

# Points: raw readings (late ones as their own series), daily values and
# residuals, each named by the catalogue prefix plus instance digits.
_POINTS = r"""
, measured AS (
  SELECT t.*, c.measurement_prefix || regexp_extract(t.sensor, '([0-9]*)$', 1) AS measurement
  FROM tagged t JOIN sensor_catalog c ON t.kind = c.kind
),
all_points AS (
  SELECT CASE WHEN is_late THEN measurement || '_LATE' ELSE measurement END AS measurement,
         'raw' AS location, site, epoch_ms(ts) AS time_ms, CAST(value AS DOUBLE) AS value,
         "offset" AS seq
  FROM measured WHERE value IS NOT NULL
  UNION ALL
  SELECT c.measurement_prefix || regexp_extract(d.sensor, '([0-9]*)$', 1), 'aggregated', d.site,
         epoch_ms(CAST(d.day AS TIMESTAMP)), d.value, NULL
  FROM daily_values d JOIN sensor_catalog c ON regexp_replace(d.sensor, '[0-9]+$', '') = c.kind
  WHERE d.value IS NOT NULL
  UNION ALL
  SELECT m.measurement_prefix || '_REST', 'aggregated', r.site,
         epoch_ms(CAST(r.day AS TIMESTAMP)), CAST(r.residual AS DOUBLE), NULL
  FROM (SELECT site, balance, day, sum(amount) AS residual FROM terms
        GROUP BY site, balance, day) r
  JOIN sensor_catalog m ON m.balance = r.balance AND m.sign > 0
)
"""

ALL_SERIES_POINTS_SQL = _sensor_query(_POINTS + "SELECT * FROM all_points")

LATEST_EXPORTED_POINTS_SQL = _sensor_query(
    _POINTS
    + "SELECT measurement, location, site, time_ms,"
    " COALESCE(arg_max(value, seq), max(value)) AS value, count(*) AS writes "
    "FROM all_points GROUP BY measurement, location, site, time_ms"
)

_LINE = (
    "measurement || ',location=' || location || ',site=' || site || ' value=' ||"
    " CAST(ROUND(CAST(value AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) || ' ' || time_ms"
)

EXPORT_RAW_POINTS_SQL = _sensor_query(
    _POINTS + f"SELECT {_LINE} AS line FROM all_points WHERE location = 'raw'"
)

EXPORT_DAILY_POINTS_SQL = _sensor_query(
    _POINTS + f"SELECT {_LINE} AS line FROM all_points WHERE location = 'aggregated'"
)

PUBLISH_DAILY_TERMS_SQL = _sensor_query(
    "SELECT m.kind || 'Rest' AS topic, t.site AS key,"
    " strftime(t.day, '%Y-%m-%d') || ' 00:00|' || CAST(t.amount AS DECIMAL(38,2)) AS value,"
    " t.sensor "
    "FROM terms t JOIN sensor_catalog m ON m.balance = t.balance AND m.sign > 0"
)

SENSOR_DATA_QUALITY_DAILY_SQL = _sensor_query(
    r""", per_day AS (
  SELECT topic, "partition", key, value, CAST(arrival AS DATE) AS arrival_day,
         count(*) AS n, min("offset") AS first_offset
  FROM records GROUP BY ALL
),
first_day AS (
  SELECT topic, "partition", key, value, arg_min(arrival_day, first_offset) AS first_day
  FROM per_day GROUP BY ALL
),
retries AS (
  SELECT p.key AS site, p.topic AS sensor, p.arrival_day,
         sum(p.n - CASE WHEN p.arrival_day = f.first_day THEN 1 ELSE 0 END) AS retries
  FROM per_day p JOIN first_day f
    ON p.topic = f.topic AND p."partition" = f."partition"
   AND p.key IS NOT DISTINCT FROM f.key AND p.value IS NOT DISTINCT FROM f.value
  GROUP BY ALL
),
counts AS (
  SELECT key AS site, topic AS sensor, CAST(arrival AS DATE) AS arrival_day,
         count(*) AS records, sum(copies - 1) AS replays,
         count(*) FILTER (WHERE reason IS NULL OR reason = 'bad_value') AS readings,
         count(*) FILTER (WHERE reason = 'bad_value') AS null_values,
         count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'bad_value') AS rejected
  FROM verdicts GROUP BY ALL
),
outcomes AS (
  SELECT t.site, t.sensor, CAST(t.arrival AS DATE) AS arrival_day,
         count(*) FILTER (WHERE t.is_late) AS late,
         count(*) FILTER (WHERE c.counted = false) AS dropped
  FROM tagged t LEFT JOIN counted c USING (site, sensor, "partition", "offset")
  GROUP BY ALL
)
SELECT c.site, c.sensor, c.arrival_day, c.records, c.replays, COALESCE(r.retries, 0) AS retries,
       c.readings, c.null_values, c.rejected, COALESCE(o.late, 0) AS late,
       COALESCE(o.dropped, 0) AS dropped
FROM counts c
LEFT JOIN retries r ON c.site IS NOT DISTINCT FROM r.site AND c.sensor = r.sensor
                   AND c.arrival_day = r.arrival_day
LEFT JOIN outcomes o ON c.site IS NOT DISTINCT FROM o.site AND c.sensor = o.sensor
                    AND c.arrival_day = o.arrival_day
"""
)

DUPLICATE_DELIVERIES_SQL = _sensor_query(
    'SELECT topic, "partition", key, value, count(*) AS copies, min("offset") AS first_offset,'
    ' max("offset") AS last_offset FROM records GROUP BY topic, "partition", key, value'
    " HAVING count(*) >= 2"
)

REPLAYED_RECORDS_SQL = _sensor_query(
    'SELECT topic, "partition", "offset", key, value, copies FROM records WHERE copies > 1'
)

READING_GAPS_SQL = _sensor_query(
    r""", times AS (
  SELECT DISTINCT r.site, r.sensor, r.ts, c.cadence_minutes
  FROM readings r JOIN sensor_catalog c ON regexp_replace(r.sensor, '[0-9]+$', '') = c.kind
),
pairs AS (
  SELECT site, sensor, lag(ts) OVER (PARTITION BY site, sensor ORDER BY ts) AS gap_after,
         ts AS gap_before, cadence_minutes
  FROM times
)
SELECT site, sensor, gap_after, gap_before,
       CAST(floor((epoch(gap_before) - epoch(gap_after)) / 60 / cadence_minutes) - 1 AS BIGINT)
         AS missing_slots
FROM pairs
WHERE gap_after IS NOT NULL
  AND floor((epoch(gap_before) - epoch(gap_after)) / 60 / cadence_minutes) - 1 >= 1
"""
)

SENSOR_ARRIVAL_LAG_SQL = _sensor_query(
    "SELECT site, sensor, count(*) AS readings,"
    " min((epoch_us(arrival) - epoch_us(ts)) / 1e6) AS min_lag_s,"
    " max((epoch_us(arrival) - epoch_us(ts)) / 1e6) AS max_lag_s,"
    " count(*) FILTER (WHERE (epoch_us(arrival) - epoch_us(ts)) / 1e6 > 3600) AS over_hour "
    "FROM readings GROUP BY site, sensor"
)

SENSOR_INVENTORY_SQL = _sensor_query(
    "SELECT r.site, r.sensor, any_value(c.kind) AS kind, count(*) AS readings,"
    " min(r.ts) AS first_ts, max(r.ts) AS last_ts,"
    " min(r.arrival) AS first_arrival, max(r.arrival) AS last_arrival "
    "FROM readings r LEFT JOIN sensor_catalog c"
    " ON regexp_replace(r.sensor, '[0-9]+$', '') = c.kind GROUP BY r.site, r.sensor"
)

ALL_SERIES_STREAM_SQL = _sensor_query(
    _POINTS
    + r""", raw AS (
  SELECT measurement, location, site, time_ms, arg_max(value, seq) AS value
  FROM all_points WHERE location = 'raw' GROUP BY measurement, location, site, time_ms
),
closed_daily AS (
  SELECT c.measurement_prefix || regexp_extract(v.sensor, '([0-9]*)$', 1) AS measurement,
         'aggregated' AS location, v.site, epoch_ms(CAST(v.day AS TIMESTAMP)) AS time_ms, v.value
  FROM closed_values v JOIN sensor_catalog c ON regexp_replace(v.sensor, '[0-9]+$', '') = c.kind
  WHERE v.value IS NOT NULL
),
closed_residual AS (
  SELECT m.measurement_prefix || '_REST' AS measurement, 'aggregated' AS location, r.site,
         epoch_ms(CAST(r.day AS TIMESTAMP)) AS time_ms, CAST(r.residual AS DOUBLE) AS value
  FROM (SELECT t.site, t.balance, t.day, sum(t.amount) AS residual
        FROM terms t JOIN closed_values c USING (site, sensor, day)
        GROUP BY t.site, t.balance, t.day) r
  JOIN sensor_catalog m ON m.balance = r.balance AND m.sign > 0
)
SELECT * FROM raw UNION ALL SELECT * FROM closed_daily UNION ALL SELECT * FROM closed_residual
"""
)

OUT_OF_RANGE_VALUES_SQL = _sensor_query(
    "SELECT r.site, r.sensor, r.day, 'reading' AS checked, r.\"partition\", r.\"offset\","
    " CAST(r.value AS DOUBLE) AS value, c.value_min, c.value_max "
    "FROM readings r JOIN sensor_catalog c ON regexp_replace(r.sensor, '[0-9]+$', '') = c.kind "
    "WHERE c.daily_rule <> 'meter_delta' AND r.value IS NOT NULL"
    " AND (r.value < c.value_min OR r.value > c.value_max) "
    "UNION ALL "
    "SELECT m.site, m.sensor, m.day, 'daily_use', NULL, NULL, CAST(m.value AS DOUBLE),"
    " c.value_min, c.value_max "
    "FROM meter_use m JOIN sensor_catalog c ON regexp_replace(m.sensor, '[0-9]+$', '') = c.kind "
    "WHERE m.value < c.value_min OR m.value > c.value_max"
)

# One value per site, sensor and time: the one that arrived last.
_STORED_READINGS = """, last_values AS (
  SELECT site, sensor, ts, any_value(day) AS day, any_value(kind) AS kind,
         arg_max(value, ("partition", "offset")) AS value
  FROM typed WHERE value IS NOT NULL GROUP BY site, sensor, ts
), stored_readings AS (
  SELECT l.*, c.quantity, c.daily_rule, c.balance, c.sign
  FROM last_values l JOIN sensor_catalog c USING (kind)
)"""

STORE_RECONCILIATION_SQL = _sensor_query(
    POINT_WRITE_STEPS.replace("WITH shaped", ", shaped").replace("FROM point_writes", "FROM store_writes")
    + """, received AS (
  SELECT * FROM writes WHERE reason IS NULL AND location = 'raw'
), stored AS (
  SELECT measurement, site, time_ms, arg_max(value, write_id) AS stored
  FROM received GROUP BY measurement, site, time_ms
), expected AS (
  SELECT c.measurement_prefix || regexp_extract(t.sensor, '[0-9]*$') AS measurement, t.site,
         epoch_ms(t.ts) AS time_ms,
         CAST(arg_max(t.value, (t."partition", t."offset")) AS DOUBLE) AS expected
  FROM typed t JOIN sensor_catalog c USING (kind)
  WHERE t.value IS NOT NULL AND t.site IN (SELECT site FROM received WHERE site IS NOT NULL)
  GROUP BY 1, 2, 3
)
SELECT measurement, site, time_ms,
       CASE WHEN stored IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'
            ELSE 'different' END AS status, expected, stored
FROM expected FULL JOIN stored USING (measurement, site, time_ms)
WHERE stored IS DISTINCT FROM expected"""
)

RESTATED_BALANCES_SQL = _sensor_query(
    _STORED_READINGS
    + """, levels AS (
  SELECT site, balance, sensor, day, arg_max(value, ts) AS level
  FROM stored_readings WHERE sign > 0 GROUP BY site, balance, sensor, day
), restated_terms AS (
  SELECT site, balance, day, -value AS amount FROM stored_readings WHERE sign < 0
  UNION ALL
  SELECT site, balance, day, level - lag(level) OVER (PARTITION BY site, sensor ORDER BY day) FROM levels
), restated AS (
  SELECT site, balance, day, sum(amount) AS restated
  FROM restated_terms WHERE amount IS NOT NULL GROUP BY site, balance, day
), published AS (
  SELECT site, balance, day, sum(amount) AS published FROM terms GROUP BY site, balance, day
)
SELECT site, balance, day, published, restated, restated - published AS change
FROM published FULL JOIN restated USING (site, balance, day)"""
)

UNACCOUNTED_WATER_EPISODES_SQL = _sensor_query(
    """, lost AS (
  SELECT site, day, sum(amount) AS residual FROM terms WHERE balance = 'water'
  GROUP BY site, day HAVING sum(amount) > 0
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY site ORDER BY day) AS INTEGER) AS run FROM lost
)
SELECT site, min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(residual) AS unaccounted
FROM numbered GROUP BY site, run"""
)

SITE_HOURLY_OVERVIEW_SQL = _sensor_query(
    _STORED_READINGS
    + """
SELECT site, date_trunc('hour', ts) AS hour,
  avg(CAST(value AS DOUBLE)) FILTER (WHERE quantity = 'temperature') AS temperature,
  sum(value) FILTER (WHERE quantity = 'energy') AS energy,
  sum(value) FILTER (WHERE quantity = 'water') AS water,
  CASE WHEN bool_or(quantity = 'motion')
       THEN count(*) FILTER (WHERE quantity = 'motion' AND value = 1) END AS detections
FROM stored_readings WHERE daily_rule <> 'meter_delta' GROUP BY 1, 2"""
)

REGULAR_READINGS_SQL = _sensor_query(
    """, slots AS (
  SELECT t.site, t.sensor, c.cadence_minutes AS cadence,
    date_trunc('day', t.ts) + to_minutes(CAST(
      (hour(t.ts) * 60 + minute(t.ts)) // c.cadence_minutes * c.cadence_minutes AS INTEGER)) AS slot,
    CAST(arg_max(t.value, (t."partition", t."offset")) AS DOUBLE) AS value
  FROM typed t JOIN sensor_catalog c USING (kind)
  WHERE t.value IS NOT NULL AND c.daily_rule IN ('mean', 'sum') GROUP BY 1, 2, 3, 4
), neighbours AS (
  SELECT *, lead(slot) OVER after AS next_slot, lead(value) OVER after AS next_value
  FROM slots WINDOW after AS (PARTITION BY site, sensor ORDER BY slot)
), gaps AS (
  SELECT *, date_diff('minute', slot, next_slot) // cadence AS steps FROM neighbours
), missing AS (
  SELECT *, unnest(range(1, steps)) AS i FROM gaps WHERE steps BETWEEN 2 AND 5
)
SELECT site, sensor, slot, value, false AS filled FROM slots
UNION ALL
SELECT site, sensor, slot + to_minutes(CAST(i * cadence AS INTEGER)),
  value + (next_value - value) * i / steps, true FROM missing"""
)

COOLING_RESPONSE_SQL = _sensor_query(
    _STORED_READINGS
    + """, hours AS (
  SELECT site, avg(CAST(value AS DOUBLE)) FILTER (WHERE kind = 'TH') AS x,
    CAST(sum(value) FILTER (WHERE kind = 'HVAC') AS DOUBLE) AS y
  FROM stored_readings GROUP BY site, date_trunc('hour', ts)
)
SELECT site, count(*) AS hours, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM hours WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY site HAVING count(*) >= 24 AND round(max(x) - min(x), 9) >= 1"""
)
