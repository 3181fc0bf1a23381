"""DuckDB SQL that states what the jobs return, used to check them.

Each constant is one query over views named ``weather_records``,
``snapshot_files`` and ``city_zones``.  Shared steps are written once as
common table expressions and composed into the per-job constants.

Rounded means use integer arithmetic so they equal the exact decimal means
the jobs compute: with ``S`` the sum of values in millionths and ``n`` their
count, the mean to two decimals is ``sign(S) * ((2|S| + n*10^4) // (2n*10^4)) / 100``.
"""

from __future__ import annotations


def rounded_mean_sql(expr: str) -> str:
    """Exact mean of ``expr`` (NaN and NULL skipped) rounded half away from zero."""
    units = f"CASE WHEN isnan(({expr})::DOUBLE) THEN NULL ELSE CAST(round(({expr})::DOUBLE * 1000000) AS HUGEINT) END"
    s = f"sum({units})"
    n = f"count({units})"
    return (f"(CASE WHEN {n} > 0 THEN (sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)))::DOUBLE / 100 END)")


def rounded_value_sql(expr: str) -> str:
    """One value rounded half away from zero to two decimals, exactly."""
    units = f"CAST(round(({expr})::DOUBLE * 1000000) AS HUGEINT)"
    return f"((sign({units}) * ((2 * abs({units}) + 10000) // 20000))::DOUBLE / 100)"


KEY_TEXT = "replace(strftime(timezone('UTC', \"timestamp\"), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
READING_KEY = f"md5(city || '|' || {KEY_TEXT})"
ZONE = ("CASE WHEN city IN ('Brisbane', 'Sydney', 'Melbourne', 'Perth', 'Adelaide') "
        "THEN 'Australia/' || city ELSE 'Australia/Sydney' END")
LOCAL_TIME = f"timezone({ZONE}, \"timestamp\")"
REPORTING_DAY = f"CAST({LOCAL_TIME} - INTERVAL 6 HOUR AS DATE)"
UTC_HOUR = "date_trunc('hour', timezone('UTC', \"timestamp\"))"

FLAG = """CASE
    WHEN temperature < -50 OR temperature > 60 THEN 'invalid'
    WHEN humidity < 0 OR humidity > 100 THEN 'invalid'
    WHEN wind_speed < 0 THEN 'invalid'
    WHEN temperature < -20 OR temperature > 50 THEN 'suspect'
    ELSE 'valid' END"""
NOTE = """CASE
    WHEN temperature < -50 OR temperature > 60 THEN 'Temperature out of physical range'
    WHEN humidity < 0 OR humidity > 100 THEN 'Humidity out of range'
    WHEN wind_speed < 0 THEN 'Negative wind speed'
    WHEN temperature < -20 OR temperature > 50 THEN 'Temperature suspect for Australian conditions'
    END"""

RAW = "city, country, temperature, feels_like, humidity, description, wind_speed, wind_direction, pressure, visibility, weather_category, \"timestamp\""

CURRENT_FILES_CTE = """current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM snapshot_files) WHERE rn = 1
)"""

CURRENT_ROWS_CTE = CURRENT_FILES_CTE + """,
current_rows AS (
  SELECT r.* FROM weather_records r WHERE r.file_id IN (SELECT file_id FROM current_files)
)"""

BRONZE_HISTORY_CTE = CURRENT_ROWS_CTE + f""",
keyed AS (
  SELECT {READING_KEY} AS surrogate_key, {RAW}, 'weather_api_sql' AS source_system, snapshot_date
  FROM current_rows
),
bronze AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(snapshot_date) OVER (PARTITION BY surrogate_key) AS latest FROM keyed)
  WHERE surrogate_key IS NULL OR snapshot_date = latest
)"""

SILVER_CTE = BRONZE_HISTORY_CTE + f""",
flagged AS (
  SELECT *, {FLAG} AS data_quality_flag, {NOTE} AS data_quality_notes, {UTC_HOUR} AS hour_start FROM bronze
),
silver AS (
  SELECT * EXCLUDE (rn, hour_start) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city, hour_start
      ORDER BY "timestamp", temperature NULLS LAST, feels_like NULLS LAST, humidity NULLS LAST,
               wind_speed NULLS LAST, pressure NULLS LAST, surrogate_key NULLS LAST, country NULLS LAST,
               description NULLS LAST, wind_direction NULLS LAST, visibility NULLS LAST,
               weather_category NULLS LAST) AS rn
    FROM flagged)
  WHERE rn = 1
)"""

GOLD_CTE = SILVER_CTE + f""",
valid_days AS (
  SELECT *, {REPORTING_DAY} AS reporting_day FROM silver WHERE data_quality_flag = 'valid'
),
gold AS (
  SELECT md5(city || '|' || strftime(reporting_day, '%Y-%m-%d')) AS surrogate_key,
         city, country, reporting_day,
         {rounded_mean_sql('temperature')} AS avg_temperature,
         max(temperature) AS max_temperature,
         min(temperature) AS min_temperature,
         {rounded_mean_sql('feels_like')} AS avg_feels_like,
         {rounded_mean_sql('humidity')} AS avg_humidity,
         {rounded_mean_sql('wind_speed')} AS avg_wind_speed,
         {rounded_mean_sql('pressure')} AS avg_pressure,
         CAST(count(*) AS BIGINT) AS total_readings,
         CAST(count_if(data_quality_flag = 'valid') AS BIGINT) AS valid_readings
  FROM valid_days GROUP BY city, country, reporting_day
)"""

BI_CTE = GOLD_CTE + f""",
bi AS (
  SELECT *,
    {rounded_value_sql('max_temperature - min_temperature')} AS temperature_range,
    CASE WHEN avg_temperature < 10 THEN 'cold' WHEN avg_temperature < 20 THEN 'mild'
         WHEN avg_temperature < 28 THEN 'warm' ELSE 'hot' END AS temperature_band,
    CASE WHEN avg_humidity < 30 THEN 'dry' WHEN avg_humidity < 60 THEN 'comfortable'
         WHEN avg_humidity < 80 THEN 'humid' ELSE 'very_humid' END AS humidity_band,
    CAST(date_diff('day', reporting_day, DATE '2025-02-15') AS INTEGER) AS data_freshness_days
  FROM gold
)"""

BRONZE_HISTORY_SQL = "WITH " + BRONZE_HISTORY_CTE + "\nSELECT * EXCLUDE (snapshot_date) FROM bronze"

SILVER_SQL = "WITH " + SILVER_CTE + "\nSELECT * EXCLUDE (snapshot_date) FROM silver"

GOLD_DAILY_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM gold"

REPAIRED_READINGS_CTE = """alike AS (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS name, min(city) AS city FROM city_zones GROUP BY name
), named AS (
  SELECT r.* REPLACE (CASE WHEN r.city IN (SELECT city FROM city_zones) THEN r.city ELSE coalesce(a.city, r.city) END AS city)
  FROM weather_records r LEFT JOIN alike a ON lower(regexp_replace(r.city, '^\\s+|\\s+$', '', 'g')) = a.name
), repaired AS (
  SELECT n.* REPLACE (CASE WHEN z.city IS NULL THEN n.country ELSE z.country END AS country)
  FROM named n LEFT JOIN city_zones z ON n.city = z.city
)"""

REPAIRED_GOLD_SQL = "WITH " + REPAIRED_READINGS_CTE + ", " + GOLD_CTE.replace("FROM weather_records r", "FROM repaired r") + "\nSELECT * FROM gold"

BI_DAILY_SQL = "WITH " + BI_CTE + "\nSELECT * FROM bi"

CITY_SUMMARY_SQL = "WITH " + GOLD_CTE + f"""
SELECT city, country,
       {rounded_mean_sql('avg_temperature')} AS overall_avg_temp,
       max(max_temperature) AS period_max_temp,
       min(min_temperature) AS period_min_temp,
       {rounded_mean_sql('avg_humidity')} AS overall_avg_humidity,
       {rounded_mean_sql('avg_wind_speed')} AS overall_avg_wind,
       CAST(sum(total_readings) AS BIGINT) AS total_readings,
       min(reporting_day) AS period_start,
       max(reporting_day) AS period_end,
       CAST(count(*) AS BIGINT) AS days_of_data,
       'city_summary' AS report_type
FROM gold GROUP BY city, country"""


def _weekly_sql(year_expr: str) -> str:
    return "WITH " + GOLD_CTE + f"""
SELECT city, country,
       {year_expr} || '-W' || lpad(CAST(weekofyear(reporting_day) AS VARCHAR), 2, '0') AS year_week,
       {rounded_mean_sql('avg_temperature')} AS weekly_avg_temp,
       max(max_temperature) AS weekly_max_temp,
       min(min_temperature) AS weekly_min_temp,
       {rounded_mean_sql('avg_humidity')} AS weekly_avg_humidity,
       CAST(sum(total_readings) AS BIGINT) AS weekly_readings,
       CAST(count(*) AS BIGINT) AS days_in_week,
       'weekly_rollup' AS report_type
FROM gold GROUP BY ALL"""


WEEKLY_ROLLUP_SQL = _weekly_sql("CAST(year(reporting_day) AS VARCHAR)")

WEEKLY_ROLLUP_ISO_SQL = _weekly_sql("CAST(isoyear(reporting_day) AS VARCHAR)")


# Jobs over every delivered reading row.

READING_KEYS_SQL = f"""SELECT id, city, "timestamp", {READING_KEY} AS surrogate_key FROM weather_records"""

DAY_KEYS_SQL = f"""
SELECT city, reporting_day, md5(city || '|' || strftime(reporting_day, '%Y-%m-%d')) AS day_key,
       CAST(count(*) AS BIGINT) AS readings
FROM (SELECT city, {REPORTING_DAY} AS reporting_day FROM weather_records
      WHERE city IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY city, reporting_day"""

READING_FLAGS_SQL = f"""
SELECT id, city, "timestamp", temperature, humidity, wind_speed,
       {FLAG} AS data_quality_flag, {NOTE} AS data_quality_notes
FROM weather_records"""

FIRST_READING_PER_HOUR_SQL = f"""
SELECT city, hour_start, "timestamp", id, temperature, humidity, wind_speed, readings_in_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY city, hour_start ORDER BY "timestamp", temperature NULLS LAST,
           feels_like NULLS LAST, humidity NULLS LAST, wind_speed NULLS LAST, pressure NULLS LAST,
           id NULLS LAST) AS rn,
         CAST(count(*) OVER (PARTITION BY city, hour_start) AS BIGINT) AS readings_in_hour
  FROM (SELECT *, {UTC_HOUR} AS hour_start FROM weather_records))
WHERE rn = 1"""

LOCAL_REPORTING_DAY_SQL = f"""
SELECT id, city, "timestamp", {ZONE} AS time_zone, {LOCAL_TIME} AS local_time, {REPORTING_DAY} AS reporting_day
FROM weather_records WHERE "timestamp" IS NOT NULL"""

REPORTING_DAY_BY_ZONE_TABLE_SQL = """
SELECT city, time_zone, CAST(timezone(time_zone, "timestamp") - INTERVAL 6 HOUR AS DATE) AS reporting_day,
       CAST(count(*) AS BIGINT) AS readings
FROM (SELECT r.city, r."timestamp", coalesce(z.time_zone, 'Australia/Sydney') AS time_zone
      FROM weather_records r LEFT JOIN city_zones z ON r.city = z.city
      WHERE r.city IS NOT NULL AND r."timestamp" IS NOT NULL)
GROUP BY ALL"""

HOURLY_COVERAGE_GAPS_SQL = f"""
WITH hours AS (
  SELECT DISTINCT city, {UTC_HOUR} AS h FROM weather_records WHERE city IS NOT NULL AND "timestamp" IS NOT NULL
), steps AS (
  SELECT city, h, date_diff('hour', lag(h) OVER (PARTITION BY city ORDER BY h), h) - 1 AS missing FROM hours
)
SELECT city, min(h) AS first_hour, max(h) AS last_hour, CAST(count(*) AS BIGINT) AS hours_with_data,
       CAST(date_diff('hour', min(h), max(h)) + 1 - count(*) AS BIGINT) AS missing_hours,
       CAST(coalesce(max(missing), 0) AS BIGINT) AS longest_gap_hours
FROM steps GROUP BY city"""

READING_CADENCE_SQL = """
WITH inst AS (
  SELECT city, "timestamp" AS ts, count(*) AS n FROM weather_records
  WHERE city IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY city, "timestamp"
), gaps AS (
  SELECT city, n, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY city ORDER BY ts))) / 1e6 AS gap FROM inst
)
SELECT city, CAST(sum(n) AS BIGINT) AS readings, CAST(count(*) AS BIGINT) AS distinct_instants,
       min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds, avg(gap) AS mean_gap_seconds
FROM gaps GROUP BY city"""

UNMAPPED_CITY_SQL = """
WITH cities AS (
  SELECT city, CAST(count(*) AS BIGINT) AS readings, min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM weather_records WHERE city IS NOT NULL GROUP BY city
), suggestions AS (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS norm, min(city) AS suggested_city
  FROM city_zones GROUP BY norm
)
SELECT c.city, c.readings, c.first_seen, c.last_seen, s.suggested_city
FROM cities c LEFT JOIN suggestions s ON lower(regexp_replace(c.city, '^\\s+|\\s+$', '', 'g')) = s.norm
WHERE c.city NOT IN (SELECT city FROM city_zones)"""

# Audits of the delivered files.

RECONCILE_FILE_ROW_COUNTS_SQL = """
SELECT f.file_id, f.snapshot_date, f.file_path, f.row_count AS claimed_rows,
       CAST(coalesce(c.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN f.row_count IS NULL THEN 'unknown' WHEN f.row_count = coalesce(c.n, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM snapshot_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM weather_records GROUP BY file_id) c
  ON f.file_id = c.file_id"""

DETECT_MISSING_SNAPSHOTS_SQL = """
WITH delivered AS (SELECT DISTINCT CAST(snapshot_date AS DATE) AS d FROM snapshot_files),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM delivered),
missing AS (
  SELECT c.d, (SELECT min(x.d) FROM delivered x WHERE x.d > c.d) AS nxt FROM cal c
  WHERE c.d NOT IN (SELECT d FROM delivered)
)
SELECT strftime(d, '%Y-%m-%d') AS snapshot_date, strftime(nxt, '%Y-%m-%d') AS next_delivered_date,
       CAST(count(*) OVER (PARTITION BY nxt) AS INTEGER) AS days_missing_in_run
FROM missing"""

ROWS_PER_SOURCE_FILE_SQL = "WITH " + CURRENT_FILES_CTE + """
SELECT c.file_id, f.file_path, f.snapshot_date, CAST(c.n AS BIGINT) AS "rows",
       CASE WHEN f.file_id IS NULL THEN NULL ELSE f.file_id IN (SELECT file_id FROM current_files) END AS is_current
FROM (SELECT file_id, count(*) AS n FROM weather_records GROUP BY file_id) c
LEFT JOIN snapshot_files f ON c.file_id = f.file_id"""

RESOLVE_REDELIVERED_SNAPSHOTS_SQL = "WITH " + CURRENT_FILES_CTE + """,
sized AS (
  SELECT f.file_id, f.snapshot_date, f.file_id IN (SELECT file_id FROM current_files) AS cur,
         coalesce((SELECT count(*) FROM weather_records r WHERE r.file_id = f.file_id), 0) AS n
  FROM snapshot_files f
),
verdict AS (
  SELECT s.snapshot_date, bool_and(
    (SELECT count(*) FROM (
      (SELECT id, city, country, temperature, feels_like, humidity, description, wind_speed, wind_direction,
              pressure, visibility, weather_category, "timestamp" FROM weather_records WHERE file_id = s.file_id
       EXCEPT ALL
       SELECT id, city, country, temperature, feels_like, humidity, description, wind_speed, wind_direction,
              pressure, visibility, weather_category, "timestamp" FROM weather_records WHERE file_id = c.file_id)
      UNION ALL
      (SELECT id, city, country, temperature, feels_like, humidity, description, wind_speed, wind_direction,
              pressure, visibility, weather_category, "timestamp" FROM weather_records WHERE file_id = c.file_id
       EXCEPT ALL
       SELECT id, city, country, temperature, feels_like, humidity, description, wind_speed, wind_direction,
              pressure, visibility, weather_category, "timestamp" FROM weather_records WHERE file_id = s.file_id))) = 0
  ) AS identical
  FROM sized s JOIN current_files c ON s.snapshot_date = c.snapshot_date
  WHERE NOT s.cur GROUP BY s.snapshot_date
)
SELECT s.snapshot_date, max(CASE WHEN cur THEN file_id END) AS current_file_id,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(CASE WHEN cur THEN n ELSE 0 END) AS BIGINT) AS current_rows,
       CAST(sum(CASE WHEN cur THEN 0 ELSE n END) AS BIGINT) AS superseded_rows,
       coalesce(any_value(v.identical), true) AS identical
FROM sized s LEFT JOIN verdict v ON s.snapshot_date = v.snapshot_date
GROUP BY s.snapshot_date"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count_if(lateness > 0) AS BIGINT) AS late_rows,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days,
       CAST(count_if("timestamp" IS NULL) AS BIGINT) AS null_timestamp_rows
FROM (SELECT *, date_diff('day', CAST(timezone('UTC', "timestamp") AS DATE), CAST(snapshot_date AS DATE)) - 1
             AS lateness FROM current_rows)
GROUP BY snapshot_date"""

AMBIGUOUS_KEY_CHECK_SQL = "WITH " + CURRENT_ROWS_CTE + f"""
SELECT snapshot_date, surrogate_key, min(city) AS city, min("timestamp") AS "timestamp",
       CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT {{'c': country, 't': temperature, 'f': feels_like, 'h': humidity, 'd': description,
             'w': wind_speed, 'wd': wind_direction, 'p': pressure, 'v': visibility, 'wc': weather_category}})
            AS BIGINT) AS versions,
       count(DISTINCT {{'c': country, 't': temperature, 'f': feels_like, 'h': humidity, 'd': description,
             'w': wind_speed, 'wd': wind_direction, 'p': pressure, 'v': visibility, 'wc': weather_category}}) = 1
            AS identical
FROM (SELECT *, {READING_KEY} AS surrogate_key FROM current_rows)
WHERE surrogate_key IS NOT NULL
GROUP BY snapshot_date, surrogate_key HAVING count(*) > 1"""

_VALUE_COLUMNS = ["country", "temperature", "feels_like", "humidity", "description", "wind_speed",
                  "wind_direction", "pressure", "visibility", "weather_category"]

READING_CHANGE_LOG_SQL = "WITH " + CURRENT_ROWS_CTE + f""",
keyed AS (SELECT *, {READING_KEY} AS surrogate_key FROM current_rows),
dup AS (SELECT DISTINCT surrogate_key FROM keyed WHERE surrogate_key IS NOT NULL
         GROUP BY surrogate_key, snapshot_date HAVING count(*) > 1),
versions AS (
  SELECT * FROM keyed WHERE surrogate_key IS NOT NULL AND surrogate_key NOT IN (SELECT surrogate_key FROM dup)
),
chained AS (
  SELECT *, lag(snapshot_date) OVER w AS from_snapshot,
""" + ",\n".join(f"         lag({c}) OVER w AS prev_{c}" for c in _VALUE_COLUMNS) + """
  FROM versions WINDOW w AS (PARTITION BY surrogate_key ORDER BY snapshot_date)
),
diffed AS (
  SELECT *, list_sort(list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS NOT DISTINCT FROM prev_{c} THEN NULL ELSE '{c}' END" for c in _VALUE_COLUMNS) + """],
    lambda x: x IS NOT NULL)) AS changed_columns
  FROM chained WHERE from_snapshot IS NOT NULL
)
SELECT surrogate_key, city, "timestamp", from_snapshot, snapshot_date AS to_snapshot, changed_columns,
       prev_temperature AS old_temperature, temperature AS new_temperature
FROM diffed WHERE len(changed_columns) > 0"""

UPSERT_CHANGE_SUMMARY_SQL = "WITH " + CURRENT_FILES_CTE + f""",
t AS (SELECT {READING_KEY} AS k, {RAW} FROM weather_records
      WHERE file_id = (SELECT file_id FROM current_files WHERE snapshot_date = '2024-04-07')),
s AS (SELECT {READING_KEY} AS k, {RAW} FROM weather_records
      WHERE file_id = (SELECT file_id FROM current_files WHERE snapshot_date = '2024-04-12')),
outcomes AS (
  SELECT CASE
    WHEN s.k IS NULL OR NOT EXISTS (SELECT 1 FROM t WHERE t.k = s.k) THEN 'inserted'
    WHEN EXISTS (SELECT 1 FROM t WHERE t.k = s.k AND NOT (""" + " AND ".join(
    f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in ["city"] + _VALUE_COLUMNS + ['"timestamp"']) + """)) THEN 'updated'
    ELSE 'unchanged' END AS outcome FROM s
  UNION ALL
  SELECT 'untouched' FROM t WHERE t.k IS NULL OR t.k NOT IN (SELECT k FROM s WHERE k IS NOT NULL)
)
SELECT outcome, CAST(count(*) AS BIGINT) AS "rows" FROM outcomes GROUP BY outcome"""

# Jobs over silver readings.

_SILVER_PLACED = "SELECT * FROM silver WHERE data_quality_flag = 'valid' AND city IS NOT NULL AND \"timestamp\" IS NOT NULL"

DAILY_VALID_SHARE_SQL = "WITH " + SILVER_CTE + f"""
SELECT city, country, {REPORTING_DAY} AS reporting_day, CAST(count(*) AS BIGINT) AS total_readings,
       CAST(count_if(data_quality_flag = 'valid') AS BIGINT) AS valid_readings,
       CAST(count_if(data_quality_flag = 'suspect') AS BIGINT) AS suspect_readings,
       CAST(count_if(data_quality_flag = 'invalid') AS BIGINT) AS invalid_readings,
       count_if(data_quality_flag = 'valid') / count(*) AS valid_share
FROM silver GROUP BY ALL"""

DIURNAL_PROFILE_SQL = "WITH " + SILVER_CTE + f"""
SELECT city, CAST(hour({LOCAL_TIME}) AS INTEGER) AS local_hour, CAST(count(*) AS BIGINT) AS readings,
       {rounded_mean_sql('temperature')} AS avg_temperature
FROM ({_SILVER_PLACED}) GROUP BY ALL"""

WIND_ROSE_SQL = "WITH " + SILVER_CTE + """,
winds AS (
  SELECT city,
         ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((((wind_direction + 22.5) % 360) + 360) % 360 / 45) AS INTEGER) + 1] AS sector,
         CASE WHEN wind_speed < 0.5 THEN 'calm' WHEN wind_speed < 5 THEN 'light'
              WHEN wind_speed < 10 THEN 'moderate' ELSE 'strong' END AS speed_class
  FROM silver
  WHERE data_quality_flag = 'valid' AND city IS NOT NULL AND wind_direction IS NOT NULL
    AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
)
SELECT city, sector, speed_class, CAST(count(*) AS BIGINT) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM winds GROUP BY city, sector, speed_class"""

CONDITION_FREQUENCY_SQL = "WITH " + BRONZE_HISTORY_CTE + """
SELECT weather_category,
       lower(regexp_replace(regexp_replace(description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS description_norm,
       CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT city) AS BIGINT) AS cities
FROM bronze GROUP BY ALL"""

EXTREME_READING_RECORDS_SQL = "WITH " + SILVER_CTE + f""",
temps AS ({_SILVER_PLACED} AND temperature IS NOT NULL AND NOT isnan(temperature)),
ranked AS (
  SELECT city, 'max' AS kind, temperature, "timestamp", surrogate_key,
         row_number() OVER (PARTITION BY city ORDER BY temperature DESC, "timestamp", surrogate_key) AS rn
  FROM temps
  UNION ALL
  SELECT city, 'min' AS kind, temperature, "timestamp", surrogate_key,
         row_number() OVER (PARTITION BY city ORDER BY temperature, "timestamp", surrogate_key) AS rn
  FROM temps
)
SELECT city, kind, temperature, "timestamp", surrogate_key FROM ranked WHERE rn = 1"""

QUALITY_TREND_MONTHLY_SQL = "WITH " + SILVER_CTE + """
SELECT city, strftime(timezone('UTC', "timestamp"), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS readings,
       CAST(count_if(data_quality_flag = 'valid') AS BIGINT) AS valid,
       CAST(count_if(data_quality_flag = 'suspect') AS BIGINT) AS suspect,
       CAST(count_if(data_quality_flag = 'invalid') AS BIGINT) AS invalid,
       count_if(data_quality_flag = 'invalid') / count(*) AS invalid_share
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def day_hours_sql(day: str, zone: str) -> str:
    """Elapsed hours from 06:00 local on ``day`` to 06:00 local the next day."""
    start = f"timezone({zone}, CAST({day} AS TIMESTAMP) + INTERVAL 6 HOUR)"
    end = f"timezone({zone}, CAST({day} AS TIMESTAMP) + INTERVAL 30 HOUR)"
    return f"CAST(date_diff('hour', {start}, {end}) AS INTEGER)"


REPORTING_DAY_COMPLETENESS_SQL = "WITH " + SILVER_CTE + f""",
days AS (
  SELECT city, {ZONE} AS zone, {REPORTING_DAY} AS reporting_day,
         CAST(count(DISTINCT {UTC_HOUR}) AS BIGINT) AS hours_with_valid
  FROM ({_SILVER_PLACED}) GROUP BY ALL
)
SELECT city, reporting_day, {day_hours_sql('reporting_day', 'zone')} AS day_hours, hours_with_valid,
       hours_with_valid / {day_hours_sql('reporting_day', 'zone')} AS completeness
FROM days"""

# Jobs over gold rows.

_DATED_GOLD = "(SELECT * FROM gold WHERE reporting_day IS NOT NULL)"
_HOT_DAYS = "(SELECT * FROM gold WHERE city IS NOT NULL AND reporting_day IS NOT NULL AND max_temperature IS NOT NULL)"

MONTHLY_CITY_CLIMATE_SQL = "WITH " + GOLD_CTE + f"""
SELECT city, country, strftime(reporting_day, '%Y-%m') AS month,
       {rounded_mean_sql('avg_temperature')} AS monthly_avg_temp,
       max(max_temperature) AS monthly_max_temp, min(min_temperature) AS monthly_min_temp,
       {rounded_mean_sql('avg_humidity')} AS monthly_avg_humidity,
       CAST(count(*) AS BIGINT) AS days_of_data, CAST(sum(total_readings) AS BIGINT) AS readings
FROM {_DATED_GOLD} GROUP BY ALL"""

HOTTEST_DAYS_PER_CITY_SQL = "WITH " + GOLD_CTE + f"""
SELECT city, CAST(rnk AS INTEGER) AS rank, country, reporting_day, max_temperature, avg_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY max_temperature DESC, reporting_day,
                                country NULLS LAST) AS rnk
  FROM {_HOT_DAYS}) WHERE rnk <= 5"""

HOTTEST_DAYS_NATIONWIDE_SQL = "WITH " + GOLD_CTE + f"""
SELECT CAST(rnk AS INTEGER) AS rank, city, country, reporting_day, max_temperature FROM (
  SELECT *, row_number() OVER (ORDER BY max_temperature DESC, city COLLATE C, reporting_day,
                                country NULLS LAST) AS rnk
  FROM {_HOT_DAYS}) WHERE rnk <= 20"""

HEATWAVE_STREAKS_SQL = "WITH " + GOLD_CTE + f""",
hot AS (
  SELECT *, reporting_day - CAST(row_number() OVER (PARTITION BY city, country ORDER BY reporting_day) AS INTEGER)
         AS island
  FROM {_DATED_GOLD} WHERE max_temperature >= 35
)
SELECT city, country, min(reporting_day) AS streak_start, max(reporting_day) AS streak_end,
       CAST(count(*) AS INTEGER) AS days, max(max_temperature) AS peak_temperature
FROM hot GROUP BY city, country, island HAVING count(*) >= 3"""

DAY_OVER_DAY_CHANGE_SQL = "WITH " + GOLD_CTE + f"""
SELECT city, country, reporting_day, avg_temperature, prev_day AS previous_day,
       CAST(date_diff('day', prev_day, reporting_day) AS INTEGER) AS gap_days,
       {rounded_value_sql('avg_temperature - prev_temp')} AS delta_avg_temperature
FROM (SELECT *, lag(reporting_day) OVER w AS prev_day, lag(avg_temperature) OVER w AS prev_temp
      FROM {_DATED_GOLD} WINDOW w AS (PARTITION BY city, country ORDER BY reporting_day))"""

ROLLING_7DAY_MEAN_SQL = "WITH " + GOLD_CTE + f""",
pairs AS (
  SELECT a.city, a.country, a.reporting_day, b.avg_temperature
  FROM {_DATED_GOLD} a JOIN {_DATED_GOLD} b
    ON a.city IS NOT DISTINCT FROM b.city AND a.country IS NOT DISTINCT FROM b.country
   AND b.reporting_day BETWEEN a.reporting_day - 6 AND a.reporting_day
)
SELECT city, country, reporting_day, CAST(count(*) AS BIGINT) AS days_in_window,
       {rounded_mean_sql('avg_temperature')} AS rolling_avg_temp
FROM pairs GROUP BY ALL"""

_BAND_PAIRS = [f"{t}_{h}" for t in ("cold", "mild", "warm", "hot")
               for h in ("dry", "comfortable", "humid", "very_humid")]

BAND_MATRIX_PIVOT_SQL = "WITH " + BI_CTE + """
SELECT city, """ + ", ".join(
    f"CAST(count_if(temperature_band || '_' || humidity_band = '{p}') AS BIGINT) AS {p}" for p in _BAND_PAIRS) + """,
       CAST(count(*) AS BIGINT) AS total_days
FROM bi GROUP BY city"""

BAND_COUNTS_ROLLUP_SQL = "WITH " + BI_CTE + """
SELECT CASE grouping(month, temperature_band) WHEN 0 THEN 'band' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, temperature_band, CAST(count(*) AS BIGINT) AS days
FROM (SELECT strftime(reporting_day, '%Y-%m') AS month, temperature_band FROM bi)
GROUP BY ROLLUP (month, temperature_band)"""

STATE_DAILY_STATS_SQL = "WITH " + GOLD_CTE + f"""
SELECT coalesce(z.state, 'unknown') AS state, g.reporting_day, CAST(count(DISTINCT g.city) AS BIGINT) AS cities,
       {rounded_mean_sql('g.avg_temperature')} AS state_avg_temp, max(g.max_temperature) AS state_max_temp,
       CAST(sum(g.total_readings) AS BIGINT) AS readings
FROM {_DATED_GOLD} g LEFT JOIN city_zones z ON g.city = z.city GROUP BY ALL"""

GOLD_KEY_COLLISIONS_SQL = "WITH " + GOLD_CTE + """
SELECT surrogate_key, min(city) AS city, min(reporting_day) AS reporting_day,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
       bool_or(country IS NULL) AS has_null_country, CAST(count(*) AS BIGINT) AS "rows",
       CAST(sum(total_readings) AS BIGINT) AS readings
FROM gold WHERE surrogate_key IS NOT NULL GROUP BY surrogate_key HAVING count(*) > 1"""

CITY_FRESHNESS_SQL = "WITH " + GOLD_CTE + f"""
SELECT city, country, max(reporting_day) AS last_reporting_day,
       CAST(date_diff('day', max(reporting_day), DATE '2025-02-15') AS INTEGER) AS data_freshness_days,
       date_diff('day', max(reporting_day), DATE '2025-02-15') > 2 AS stale
FROM {_DATED_GOLD} GROUP BY city, country"""

DST_TRANSITION_DAYS_SQL = "WITH " + GOLD_CTE + f"""
SELECT city, country, reporting_day, day_hours, total_readings, total_readings / day_hours AS readings_per_hour
FROM (SELECT *, {day_hours_sql('reporting_day', ZONE)} AS day_hours
      FROM gold WHERE city IS NOT NULL AND reporting_day IS NOT NULL)
WHERE day_hours <> 24"""

# Jobs that publish tables.

LAND_SNAPSHOT_SQL = "WITH " + CURRENT_FILES_CTE + """
SELECT r.id, r.city, r.country, r.temperature, r.feels_like, r.humidity, r.description, r.wind_speed,
       r.wind_direction, r.pressure, r.visibility, r.weather_category, r."timestamp",
       f.file_path AS source_file, '2024-07-15' AS run_date, 'loaded' AS load_status
FROM weather_records r JOIN current_files f ON r.file_id = f.file_id
WHERE f.snapshot_date = '2024-07-15'"""

LOAD_BRONZE_UPSERT_SQL = "WITH " + CURRENT_FILES_CTE + f""",
t AS (SELECT {READING_KEY} AS surrogate_key, {RAW}, 'weather_api_sql' AS source_system FROM weather_records
      WHERE file_id = (SELECT file_id FROM current_files WHERE snapshot_date = '2024-04-07')),
s AS (SELECT {READING_KEY} AS surrogate_key, {RAW}, 'weather_api_sql' AS source_system FROM weather_records
      WHERE file_id = (SELECT file_id FROM current_files WHERE snapshot_date = '2024-04-12'))
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE surrogate_key IS NULL
   OR surrogate_key NOT IN (SELECT surrogate_key FROM s WHERE surrogate_key IS NOT NULL)"""

FLAGGED_READINGS_SQL = "WITH " + BRONZE_HISTORY_CTE + f"""
SELECT surrogate_key, city, "timestamp", temperature, humidity, wind_speed, flag AS data_quality_flag,
       note AS data_quality_notes
FROM (SELECT *, {FLAG} AS flag, {NOTE} AS note FROM bronze) WHERE flag <> 'valid'"""

NULL_KEY_READINGS_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT id, city, "timestamp", snapshot_date, file_id,
       CASE WHEN city IS NULL AND "timestamp" IS NULL THEN 'null_city_and_timestamp'
            WHEN city IS NULL THEN 'null_city' ELSE 'null_timestamp' END AS reason
FROM current_rows WHERE city IS NULL OR "timestamp" IS NULL"""

EXPORT_GOLD_PARTITIONED_SQL = "WITH " + GOLD_CTE + """
SELECT CAST(year(reporting_day) AS INTEGER) AS year, CAST(month(reporting_day) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT city) AS BIGINT) AS cities
FROM gold GROUP BY ALL"""

LAYER_ROW_AUDIT_SQL = "WITH " + GOLD_CTE + """,
summary AS (SELECT city, country, sum(total_readings) AS readings FROM gold GROUP BY city, country),
weekly AS (
  SELECT city, country, CAST(year(reporting_day) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(reporting_day) AS VARCHAR), 2, '0') AS wk,
         sum(total_readings) AS readings
  FROM gold GROUP BY ALL
)
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS "rows", CAST(NULL AS BIGINT) AS readings FROM bronze
UNION ALL SELECT 'silver', count(*), NULL FROM silver
UNION ALL SELECT 'gold', count(*), sum(total_readings) FROM gold
UNION ALL SELECT 'bi', count(*), sum(total_readings) FROM gold
UNION ALL SELECT 'city_summary', count(*), sum(readings) FROM summary
UNION ALL SELECT 'weekly_rollup', count(*), sum(readings) FROM weekly"""

# Streaming jobs, stated over the whole delivered table.

STREAM_LAND_FILES_SQL = """
SELECT r.id, r.city, r.country, r.temperature, r.feels_like, r.humidity, r.description, r.wind_speed,
       r.wind_direction, r.pressure, r.visibility, r.weather_category, r."timestamp",
       f.file_path AS source_file, r.snapshot_date AS run_date, 'loaded' AS load_status
FROM weather_records r LEFT JOIN snapshot_files f ON r.file_id = f.file_id"""

STREAM_LATE_ROW_ALERTS_SQL = """
SELECT r.id, r.city, r."timestamp", r.file_id, f.landed_at,
       CAST(floor((epoch_us(f.landed_at) - epoch_us(r."timestamp")) / 3600000000) AS BIGINT) AS delay_hours
FROM weather_records r JOIN snapshot_files f ON r.file_id = f.file_id
WHERE r."timestamp" IS NOT NULL AND epoch_us(f.landed_at) - epoch_us(r."timestamp") > 48 * 3600000000"""

STREAM_CITY_HOUR_COUNTS_SQL = f"""
SELECT city, timezone('UTC', h) AS window_start, timezone('UTC', h + INTERVAL 1 HOUR) AS window_end,
       CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS avg_temperature
FROM (SELECT *, {UTC_HOUR} AS h FROM weather_records WHERE city IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY city, h"""


def _renamed_chain(prefix: str, rows: str) -> str:
    """The bronze-to-gold CTE chain reading ``rows`` instead of the current
    rows, with every CTE name prefixed."""
    import re

    chain = GOLD_CTE[len(CURRENT_ROWS_CTE):]
    for name in ("keyed", "bronze", "flagged", "silver", "valid_days", "gold"):
        chain = re.sub(rf"\b{name} AS \(", f"{prefix}{name} AS (", chain)
        chain = re.sub(rf"FROM {name}\b", f"FROM {prefix}{name}", chain)
    return chain.replace("FROM current_rows", f"FROM {rows}")


LATE_READING_IMPACT_SQL = "WITH " + GOLD_CTE + """,
on_time_rows AS (
  SELECT * FROM current_rows
  WHERE "timestamp" IS NOT NULL
    AND CAST(snapshot_date AS DATE) <= CAST(timezone('UTC', "timestamp") AS DATE) + 1
)""" + _renamed_chain("on_time_", "on_time_rows") + """
SELECT f.city, f.country, f.reporting_day, f.total_readings AS full_readings,
       CAST(coalesce(o.total_readings, 0) AS BIGINT) AS on_time_readings,
       f.avg_temperature AS full_avg_temp, o.avg_temperature AS on_time_avg_temp
FROM gold f LEFT JOIN on_time_gold o
  ON f.city IS NOT DISTINCT FROM o.city AND f.country IS NOT DISTINCT FROM o.country
 AND f.reporting_day IS NOT DISTINCT FROM o.reporting_day
WHERE o.total_readings IS NULL OR f.total_readings <> o.total_readings
   OR f.avg_temperature IS DISTINCT FROM o.avg_temperature"""

# Jobs added beside the published ones.

FILE_QUALITY_SCORECARD_SQL = "WITH " + CURRENT_FILES_CTE + f"""
SELECT c.file_id, f.snapshot_date,
       CASE WHEN f.file_id IS NULL THEN NULL ELSE f.file_id IN (SELECT file_id FROM current_files) END AS is_current,
       c."rows", c.unkeyed_rows, c.missing_temperature, c.missing_humidity, c.missing_wind_speed,
       c.invalid_rows, c.suspect_rows, c.invalid_rows / c."rows" AS invalid_share
FROM (
  SELECT file_id, CAST(count(*) AS BIGINT) AS "rows",
         CAST(count_if(city IS NULL OR "timestamp" IS NULL) AS BIGINT) AS unkeyed_rows,
         CAST(count_if(temperature IS NULL OR isnan(temperature)) AS BIGINT) AS missing_temperature,
         CAST(count_if(humidity IS NULL) AS BIGINT) AS missing_humidity,
         CAST(count_if(wind_speed IS NULL OR isnan(wind_speed)) AS BIGINT) AS missing_wind_speed,
         CAST(count_if(({FLAG}) = 'invalid') AS BIGINT) AS invalid_rows,
         CAST(count_if(({FLAG}) = 'suspect') AS BIGINT) AS suspect_rows
  FROM weather_records GROUP BY file_id) c
LEFT JOIN snapshot_files f ON c.file_id = f.file_id"""

PRESSURE_TENDENCY_SQL = "WITH " + SILVER_CTE + f""",
hourly AS (
  SELECT city, timezone('UTC', {UTC_HOUR}) AS hour_start, pressure
  FROM ({_SILVER_PLACED}) WHERE pressure IS NOT NULL
)
SELECT a.city, a.hour_start, a.pressure, b.pressure AS pressure_before, a.pressure - b.pressure AS change_hpa,
       CASE WHEN a.pressure - b.pressure > 1 THEN 'rising' WHEN a.pressure - b.pressure < -1 THEN 'falling'
            ELSE 'steady' END AS tendency
FROM hourly a JOIN hourly b ON a.city = b.city AND a.hour_start = b.hour_start + INTERVAL 3 HOUR"""

FEELS_LIKE_OFFSET_MONTHLY_SQL = "WITH " + SILVER_CTE + f"""
SELECT city, strftime(timezone('UTC', "timestamp"), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS readings,
       {rounded_mean_sql('CAST(feels_like AS DECIMAL(20,6)) - CAST(temperature AS DECIMAL(20,6))')} AS avg_offset,
       {rounded_mean_sql('temperature')} AS avg_temperature,
       {rounded_mean_sql('feels_like')} AS avg_feels_like
FROM ({_SILVER_PLACED}) WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  AND feels_like IS NOT NULL AND NOT isnan(feels_like)
GROUP BY ALL"""

def _distance(a: str, b: str) -> str:
    """Distance of two places along a straight line, on a sphere of radius 1."""
    axes = ("cos(radians({0}.latitude)) * cos(radians({0}.longitude))",
            "cos(radians({0}.latitude)) * sin(radians({0}.longitude))", "sin(radians({0}.latitude))")
    return "round(sqrt(" + " + ".join(f"pow({x.format(a)} - {x.format(b)}, 2)" for x in axes) + "), 12)"


NEIGHBOUR_STATION_CHECK_SQL = "WITH " + SILVER_CTE + f""",
daily AS (
  SELECT city, {REPORTING_DAY} AS reporting_day, {rounded_mean_sql('temperature')} AS avg_temperature
  FROM ({_SILVER_PLACED}) WHERE temperature IS NOT NULL AND NOT isnan(temperature)
    AND city IN (SELECT city FROM city_zones)
  GROUP BY ALL
),
departures AS (
  SELECT d.*, {rounded_value_sql('avg_temperature - usual')} AS departure
  FROM daily d JOIN (SELECT city, {rounded_mean_sql('avg_temperature')} AS usual FROM daily GROUP BY city) u USING (city)
),
places AS (SELECT * FROM city_zones WHERE city IN (SELECT city FROM daily)),
neighbours AS (
  SELECT a.city, b.city AS neighbour FROM places a JOIN places b ON a.city <> b.city
  QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY {_distance('a', 'b')}, b.city) <= 5
),
around AS (
  SELECT n.city, d.reporting_day, count(*) AS neighbours, {rounded_mean_sql('departure')} AS neighbour_departure
  FROM neighbours n JOIN departures d ON d.city = n.neighbour GROUP BY ALL
)
SELECT d.city, d.reporting_day, d.avg_temperature, d.departure,
       CAST(coalesce(a.neighbours, 0) AS BIGINT) AS neighbours, a.neighbour_departure,
       {rounded_value_sql('departure - neighbour_departure')} AS excess
FROM departures d LEFT JOIN around a ON a.city = d.city AND a.reporting_day = d.reporting_day"""


def _latest_of(table: str, new: str, same: str) -> str:
    """Rows of ``new``, and those of ``table`` whose key it does not hold."""
    return f"""
  SELECT {same} FROM {new}
  UNION ALL
  SELECT {same} FROM {table} WHERE surrogate_key IS NOT NULL
    AND surrogate_key NOT IN (SELECT surrogate_key FROM {new} WHERE surrogate_key IS NOT NULL)"""


def backfill_sql(run_date: str) -> str:
    """BI rows after ``run_date`` was merged into tables built from all other run dates.

    ``late_`` tables are the rebuild without the date; ``merged_`` ones are
    decided anew over bronze with the date's file merged last."""
    order = ("temperature", "feels_like", "humidity", "wind_speed", "pressure", "country", "description",
             "wind_direction", "visibility", "weather_category")
    ranked = ", ".join(f"{c} NULLS LAST" for c in order)
    merged = _renamed_chain("merged_", "unused")
    hours, days = merged.index("merged_flagged AS ("), merged.index("merged_valid_days AS (")
    decided = merged[hours:days].replace("merged_silver AS (", "decided AS (")
    recomputed = merged[days:].replace("merged_gold AS (", "recomputed AS (")
    columns = f"surrogate_key, {RAW}, data_quality_flag"
    return "".join((
        "WITH ", CURRENT_ROWS_CTE, f""",
other_rows AS (SELECT * FROM current_rows WHERE snapshot_date <> '{run_date}')""",
        _renamed_chain("late_", "other_rows"), f""",
missed AS (
  SELECT {READING_KEY} AS surrogate_key, {RAW}, 'weather_api_sql' AS source_system, snapshot_date
  FROM current_rows WHERE snapshot_date = '{run_date}'
  QUALIFY surrogate_key IS NULL OR row_number() OVER (PARTITION BY surrogate_key ORDER BY {ranked}) = 1
),
merged_bronze AS (
  SELECT * FROM missed
  UNION ALL
  SELECT * FROM late_bronze WHERE surrogate_key IS NULL
    OR surrogate_key NOT IN (SELECT surrogate_key FROM missed WHERE surrogate_key IS NOT NULL)
),
""", decided, f"""merged_silver AS ({_latest_of('late_silver', 'decided', columns)}
),
""", recomputed, f""",
gold AS ({_latest_of('late_gold', 'recomputed', '*')}
)""", BI_CTE[len(GOLD_CTE):], """
SELECT * FROM bi"""))


BACKFILL_SQL = backfill_sql("2024-07-15")


SENSOR_OUTAGES_SQL = "WITH " + REPAIRED_READINGS_CTE + """,
instants AS (SELECT DISTINCT city, "timestamp" AS t FROM repaired WHERE city IS NOT NULL AND "timestamp" IS NOT NULL),
following AS (
  SELECT *, lead(t) OVER own AS silent_until, lag(t) OVER own AS before, (SELECT max(t) FROM instants) AS now
  FROM instants WINDOW own AS (PARTITION BY city ORDER BY t)
),
sessions AS (
  SELECT *, max(CASE WHEN before IS NULL OR t - before >= INTERVAL 12 HOUR THEN t END) OVER (PARTITION BY city ORDER BY t) AS session_start
  FROM following
)
SELECT city, t AS silent_from, silent_until,
       CAST(floor((epoch_us(coalesce(silent_until, now)) - epoch_us(t)) / 3600000000) AS BIGINT) AS silent_hours, session_start,
       CAST(row_number() OVER (PARTITION BY city, session_start ORDER BY t) AS BIGINT) AS session_instants
FROM sessions QUALIFY coalesce(silent_until, now) - t >= INTERVAL 12 HOUR"""

FRONT_PASSAGES_SQL = "WITH " + SILVER_CTE + f""",
readings AS (
  SELECT city, "timestamp" AS t, pressure FROM silver
  WHERE data_quality_flag = 'valid' AND "timestamp" IS NOT NULL AND pressure IS NOT NULL AND city IN (SELECT city FROM city_zones)
),
falls AS (
  SELECT city, t, before - pressure AS fall_hpa
  FROM (SELECT *, lag(pressure) OVER own AS before, lag(t) OVER own AS since FROM readings WINDOW own AS (PARTITION BY city ORDER BY t))
  WHERE before - pressure >= 5 AND t - since <= INTERVAL 6 HOUR
),
places AS (SELECT * FROM city_zones WHERE city IN (SELECT city FROM readings)),
nearby AS (
  SELECT a.city, b.city AS neighbour,
         2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS distance_km
  FROM places a JOIN places b ON a.city <> b.city
  QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY {_distance('a', 'b')}, b.city) <= 5
)
SELECT f.city AS from_city, f.t AS fell_at, f.fall_hpa, n.neighbour AS to_city, min(g.t) AS reached_at, n.distance_km,
       (epoch_us(min(g.t)) - epoch_us(f.t)) / 3600000000 AS delay_hours
FROM falls f JOIN nearby n ON n.city = f.city JOIN falls g ON g.city = n.neighbour AND g.t > f.t AND g.t <= f.t + INTERVAL 12 HOUR
GROUP BY f.city, f.t, f.fall_hpa, n.neighbour, n.distance_km"""

EXTREME_TEMPERATURE_RISK_SQL = "WITH " + GOLD_CTE + """,
hottest AS (
  SELECT city, reporting_day AS day, max(max_temperature) AS t FROM gold
  WHERE city IS NOT NULL AND reporting_day IS NOT NULL AND max_temperature IS NOT NULL GROUP BY ALL
),
cities AS (SELECT city, count(*) AS days, list_sort(list(t))[(19 * count(*) + 19) // 20] AS threshold FROM hottest GROUP BY city),
above AS (
  SELECT h.*, threshold, CASE WHEN day - lag(day) OVER (PARTITION BY city ORDER BY day) <= 3 THEN 0 ELSE 1 END AS opens
  FROM hottest h JOIN cities USING (city) WHERE t > threshold
),
spells AS (
  SELECT city, max(t) - any_value(threshold) AS excess
  FROM (SELECT *, sum(opens) OVER (PARTITION BY city ORDER BY day) AS spell FROM above) GROUP BY city, spell
),
peaks AS (SELECT city, count(*) AS peaks, avg(excess) AS mean_excess FROM spells GROUP BY city)
SELECT city, days, threshold, coalesce(peaks, 0) AS peaks, mean_excess,
       CASE WHEN peaks >= 5 THEN threshold + mean_excess * ln(365.25 * peaks / days) END AS once_a_year,
       CASE WHEN peaks >= 5 THEN threshold + mean_excess * ln(3652.5 * peaks / days) END AS once_in_ten_years
FROM cities LEFT JOIN peaks USING (city)"""
