"""Reference SQL for the term and point-store jobs, written for DuckDB."""

from __future__ import annotations

_TERMS = r"""
WITH records AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
  FROM term_messages WHERE topic IN ('EtotRest', 'WtotRest')
  GROUP BY topic, "partition", "offset"
),
fields AS (
  SELECT *,
    trim(split_part(value, '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS f1,
    CASE WHEN strpos(value, '|') > 0
         THEN trim(split_part(value, '|', 2), ' ' || chr(9) || chr(13) || chr(10)) END AS f2
  FROM records
),
numbers AS (
  SELECT *, CASE WHEN starts_with(f2, '--') THEN substr(f2, 3) ELSE f2 END AS number
  FROM fields
),
parsed AS (
  SELECT key AS site,
    CASE topic WHEN 'EtotRest' THEN 'energy' WHEN 'WtotRest' THEN 'water' END AS balance,
    "partition", "offset",
    CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(f1, '%Y-%m-%d %H:%M') AS DATE) END AS day,
    CASE WHEN regexp_full_match(number, '-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?')
          AND NOT isinf(TRY_CAST(number AS DOUBLE))
         THEN TRY_CAST(number AS DOUBLE) END AS amount
  FROM numbers
),
terms AS (
  SELECT *, CASE WHEN day IS NULL THEN 'bad_day' WHEN amount IS NULL THEN 'bad_amount' END
    AS reason
  FROM parsed
)
"""

PARSED_TERMS_SQL = _TERMS + "SELECT * FROM terms"

TERM_RESIDUALS_SQL = _TERMS + (
    "SELECT site, balance, day, sum(amount) AS residual, count(*) AS terms "
    "FROM terms WHERE reason IS NULL GROUP BY site, balance, day"
)

RUNNING_RESIDUALS_SQL = _TERMS + (
    'SELECT site, balance, day, "partition", "offset", amount,'
    " sum(amount) OVER (PARTITION BY site, balance, day ORDER BY \"partition\", \"offset\""
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running "
    "FROM terms WHERE reason IS NULL"
)

POINT_WRITE_STEPS = r"""
WITH shaped AS (
  SELECT write_id, line,
    regexp_extract(line, '^([^,= ]+)((?:,[^,= ]+=[^,= ]+)+) value=(-?[0-9]+(?:\.[0-9]+)?(?:[eE]-?[0-9]+)?) ([0-9]+)$',
                   ['measurement', 'tags', 'number', 'millis']) AS p
  FROM point_writes
),
checked AS (
  SELECT write_id, p.measurement AS measurement, p.tags AS tags,
    TRY_CAST(p.number AS DOUBLE) AS value, TRY_CAST(p.millis AS BIGINT) AS time_ms,
    p.measurement <> ''
      AND regexp_full_match(p.tags, '(,(location|site)=[^,= ]+){1,2}')
      AND (length(p.tags) - length(replace(p.tags, ',location=', ''))) / 10 = 1
      AND (length(p.tags) - length(replace(p.tags, ',site=', ''))) / 6 <= 1
      AND TRY_CAST(p.millis AS BIGINT) IS NOT NULL
      AND NOT isinf(TRY_CAST(p.number AS DOUBLE)) AS ok
  FROM shaped
),
writes AS (
  SELECT write_id,
    CASE WHEN ok THEN measurement END AS measurement,
    CASE WHEN ok THEN regexp_extract(tags, ',location=([^,= ]+)', 1) END AS location,
    CASE WHEN ok THEN NULLIF(regexp_extract(tags, ',site=([^,= ]+)', 1), '') END AS site,
    CASE WHEN ok THEN time_ms END AS time_ms,
    CASE WHEN ok THEN value END AS value,
    CASE WHEN ok THEN NULL ELSE 'broken' END AS reason
  FROM checked
)
"""

PARSED_POINT_WRITES_SQL = POINT_WRITE_STEPS + "SELECT * FROM writes"

STORE_LATEST_POINTS_SQL = POINT_WRITE_STEPS + (
    "SELECT measurement, location, site, time_ms, arg_max(value, write_id) AS value,"
    " max(write_id) AS last_write_id, count(*) AS writes "
    "FROM writes WHERE reason IS NULL GROUP BY measurement, location, site, time_ms"
)

POINT_OVERWRITES_SQL = POINT_WRITE_STEPS + (
    "SELECT measurement, location, site, time_ms, count(*) AS writes,"
    " count(DISTINCT value) AS distinct_values, arg_min(value, write_id) AS first_value,"
    " arg_max(value, write_id) AS last_value "
    "FROM writes WHERE reason IS NULL GROUP BY measurement, location, site, time_ms"
    " HAVING count(DISTINCT value) >= 2"
)

RESIDUAL_PARTIAL_UPDATES_SQL = _TERMS + (
    'SELECT site, balance, day, "partition", "offset", amount,'
    " sum(amount) OVER (PARTITION BY site, balance, day ORDER BY \"partition\", \"offset\""
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS residual "
    "FROM terms WHERE reason IS NULL"
)
