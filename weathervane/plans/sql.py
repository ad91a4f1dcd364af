"""Reference SQL (DuckDB dialect) that states what the decode rules select.

These fragments are the building blocks of each job's reference query: they
restate the validity rules of readings, alerts and station feed records in
plain SQL over the archived topics, registered as views under their topic
names. Tests run a job and its reference query over the same tables and
compare the results.
"""

# Readings: every record with its decoded fields and the first rule it breaks.
CLASSIFIED_READINGS = r"""
readings_parsed AS (
    SELECT log_partition, log_offset, key, value, ts,
           CASE WHEN json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{')
                THEN value::JSON END AS j
    FROM standard_weather
),
readings_typed AS (
    SELECT *,
           json_type(j, '$.station') AS station_t,
           json_type(j, '$.location') AS location_t,
           json_type(j, '$.temperature') AS temp_t,
           json_extract_string(j, '$.station') AS station,
           json_extract_string(j, '$.location') AS location,
           replace(json_extract_string(j, '$.temperature'), ',', '.') AS temp_text
    FROM readings_parsed
),
readings_valued AS (
    SELECT *,
           CASE
             WHEN temp_t = 'VARCHAR'
                  AND regexp_matches(temp_text, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
               THEN TRY_CAST(regexp_replace(temp_text, '^\s+|\s+$', '', 'g') AS DOUBLE)
             WHEN temp_t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
               THEN json_extract(j, '$.temperature')::DOUBLE
           END AS temperature
    FROM readings_typed
),
readings_classified AS (
    SELECT log_partition, log_offset, key, value, ts, key AS station_id, station, location, temperature,
           CASE
             WHEN value IS NULL THEN 'null_value'
             WHEN j IS NULL THEN 'malformed_json'
             WHEN station_t IS DISTINCT FROM 'VARCHAR' OR location_t IS DISTINCT FROM 'VARCHAR'
                  OR coalesce(temp_t NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), true)
               THEN 'missing_field'
             WHEN temperature IS NULL OR NOT isfinite(temperature) THEN 'bad_temperature'
           END AS reason
    FROM readings_valued
),
valid_readings AS (
    SELECT log_partition, log_offset, ts, station_id, station, location, temperature
    FROM readings_classified WHERE reason IS NULL
)
"""

# Alerts: every record with its decoded fields and the first rule it breaks.
CLASSIFIED_ALERTS = r"""
alerts_parsed AS (
    SELECT log_partition, log_offset, key, value, ts,
           CASE WHEN json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{')
                THEN value::JSON END AS j
    FROM weather_alerts
),
alerts_typed AS (
    SELECT *,
           json_type(j, '$.station') AS station_t,
           json_type(j, '$.location') AS location_t,
           json_type(j, '$.type') AS type_t,
           json_type(j, '$.date') AS date_t,
           json_extract_string(j, '$.station') AS station,
           json_extract_string(j, '$.location') AS location,
           json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.date') AS date_text
    FROM alerts_parsed
),
alerts_dated AS (
    SELECT *,
           CASE WHEN regexp_matches(date_text,
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$')
                THEN TRY_CAST(regexp_replace(
                         CASE WHEN length(date_text) = 16 THEN date_text || ':00' ELSE date_text END,
                         '(\.[0-9]{6})[0-9]+$', '\1') AS TIMESTAMP)
           END AS alert_date
    FROM alerts_typed
),
alerts_classified AS (
    SELECT log_partition, log_offset, key, value, ts, key AS station_id, station, location, type, alert_date,
           CASE
             WHEN value IS NULL THEN 'null_value'
             WHEN j IS NULL THEN 'malformed_json'
             WHEN station_t IS DISTINCT FROM 'VARCHAR' OR location_t IS DISTINCT FROM 'VARCHAR'
                  OR type_t IS DISTINCT FROM 'VARCHAR' OR date_t IS DISTINCT FROM 'VARCHAR'
               THEN 'missing_field'
             WHEN alert_date IS NULL THEN 'bad_date'
           END AS reason
    FROM alerts_dated
),
valid_alerts AS (
    SELECT log_partition, log_offset, ts, station_id, station, location, type, alert_date
    FROM alerts_classified WHERE reason IS NULL
)
"""

# Station feed: every record with the payload's fields and the first rule it breaks.
CLASSIFIED_STATION_FEED = r"""
feed_parsed AS (
    SELECT log_partition, log_offset, key, value, ts,
           CASE WHEN json_valid(value) AND regexp_matches(value, '^[ \t\r\n]*\{')
                THEN value::JSON END AS j
    FROM station_feed
),
feed_classified AS (
    SELECT log_partition, log_offset, key, value, ts,
           json_extract_string(j, '$.payload.id') AS station_id,
           json_extract_string(j, '$.payload.name') AS station,
           json_extract_string(j, '$.payload.location') AS location,
           CASE
             WHEN value IS NULL THEN 'null_value'
             WHEN j IS NULL THEN 'malformed_json'
             WHEN json_type(j, '$.payload') IS DISTINCT FROM 'OBJECT'
                  OR coalesce(json_type(j, '$.payload.id')
                              NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), true)
               THEN 'missing_id'
           END AS reason
    FROM feed_parsed
)
"""

# Band pairs of valid alerts and readings, with the default recency moment.
BAND_PAIRS = r"""
pairs AS (
    SELECT a.log_partition AS alert_log_partition, a.log_offset AS alert_log_offset,
           r.log_partition AS reading_log_partition, r.log_offset AS reading_log_offset,
           r.station_id, a.ts AS alert_ts, r.ts AS reading_ts,
           r.station, r.location, r.temperature, a.type, a.alert_date,
           a.type = 'red' AS is_red,
           a.alert_date > TIMESTAMP '2026-03-15 00:00:00' - INTERVAL 2 HOUR AS is_recent
    FROM valid_alerts a
    JOIN valid_readings r
      ON a.station_id = r.station_id
     AND abs(epoch_us(a.ts) - epoch_us(r.ts)) <= 10000000
)
"""


def with_ctes(*fragments: str, query: str) -> str:
    """A WITH query over the given CTE fragments."""
    return "WITH " + ",\n".join(f.strip() for f in fragments) + "\n" + query
