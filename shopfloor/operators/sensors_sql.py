"""Reference SQL for the sensor queries, over a view named ``sensor_lines``."""

READINGS = r"""
SELECT source_file, line_no,
       string_split(line, ',')[1] AS sensor_id,
       string_split(line, ',')[2] AS reading_date,
       TRY_CAST(trim(string_split(line, ',')[3], E' \t\n\r\f\x0B') AS DOUBLE) AS temp
FROM sensor_lines
WHERE line_no > 2
  AND len(string_split(line, ',')) >= 3
  AND regexp_matches(trim(string_split(line, ',')[3], E' \t\n\r\f\x0B'),
                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
"""

READ_SENSOR_LOG_SQL = f"""
SELECT * FROM ({READINGS}) WHERE isfinite(temp)
"""

MAX_TEMPERATURE_SQL = f"""
SELECT MAX(temp) AS max_temp FROM ({READ_SENSOR_LOG_SQL})
"""

MAX_TEMPERATURE_BY_SENSOR_SQL = f"""
SELECT sensor_id, MAX(temp) AS max_temp FROM ({READ_SENSOR_LOG_SQL}) GROUP BY sensor_id
"""

HOT_READING_COUNTS_SQL = f"""
SELECT sensor_id, CAST(COUNT(*) AS BIGINT) AS reading_count
FROM ({READ_SENSOR_LOG_SQL}) WHERE temp > 50 GROUP BY sensor_id
"""

SENSOR_LOG_REPORT_SQL = f"""
SELECT sensor_id, MAX(temp) AS max_temp,
       CAST(COUNT(*) FILTER (WHERE temp > 50) AS BIGINT) AS hot_readings
FROM ({READ_SENSOR_LOG_SQL}) GROUP BY sensor_id
"""

HOT_SPELLS_SQL = f"""
WITH days AS (
  SELECT sensor_id, try_cast(replace(reading_date, '/', '-') AS DATE) AS day, count(*) AS n, max(temp) AS top
  FROM ({READ_SENSOR_LOG_SQL}) WHERE temp > 50
    AND regexp_full_match(reading_date, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}')
  GROUP BY ALL),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY sensor_id ORDER BY day)::INT AS run FROM days WHERE day IS NOT NULL)
SELECT sensor_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       sum(n)::BIGINT AS hot_readings, max(top) AS max_temp
FROM runs GROUP BY sensor_id, run
"""
