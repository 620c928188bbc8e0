"""Reference SQL for DuckDB, stating what several analyses return.

Each statement runs over the tables registered as views under their names
(``meter_feed``, ``meters``, ``sites``) and should give the same rows as the
function of the same name in ``meterlens.plans.queries``.  They are written
independently of the Spark code, as a check on it.
"""

from __future__ import annotations

# Typed ok readings, as the ingest step defines them.
READINGS_SQL = r"""
WITH raw AS (
  SELECT *, rtrim(value, ';') AS v FROM meter_feed
), classified AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN length(value) = 0 THEN 'empty'
      WHEN contains(value, 'Date') THEN 'header'
      WHEN contains(value, '?') THEN 'missing'
      WHEN length(v) - length(replace(v, ';', '')) + 1 < 9 THEN 'short'
      WHEN length(v) - length(replace(v, ';', '')) + 1 > 9 THEN 'long'
      WHEN NOT regexp_full_match(v, '[^;]*;[^;]*(;[\x00-\x20]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[\x00-\x20]*){7}')
        THEN 'bad_number'
      ELSE 'ok'
    END AS status
  FROM raw
), fields AS (
  SELECT meter_id, site_id, file_name, line_no, landed_at,
    list_transform(string_split(v, ';'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM classified WHERE status = 'ok'
), parts AS (
  SELECT *, f[1] AS dt, f[2] AS tm,
    TRY_CAST(split_part(f[1], '/', 1) AS INTEGER) AS dd,
    TRY_CAST(split_part(f[1], '/', 2) AS INTEGER) AS mm,
    TRY_CAST(split_part(f[1], '/', 3) AS INTEGER)
      + CASE WHEN length(split_part(f[1], '/', 3)) = 2 THEN 2000 ELSE 0 END AS yy
  FROM fields
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})') AND mm BETWEEN 1 AND 12 AND dd >= 1
      THEN CASE WHEN dd <= day(last_day(make_date(yy, mm, 1))) THEN make_date(yy, mm, dd) END
    END AS date,
    CASE WHEN regexp_full_match(split_part(tm, ':', 1), '([01]?[0-9]|2[0-3])')
      THEN CAST(split_part(tm, ':', 1) AS INTEGER) END AS hour,
    regexp_full_match(tm, '([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])') AS time_ok
  FROM parts
), readings AS (
  SELECT meter_id, site_id, file_name, line_no, landed_at, date, hour,
    CASE WHEN date IS NOT NULL AND time_ok THEN CAST(date AS TIMESTAMP)
      + to_seconds(CAST(split_part(tm, ':', 1) AS INTEGER) * 3600 + CAST(split_part(tm, ':', 2) AS INTEGER) * 60
                   + CAST(split_part(tm, ':', 3) AS INTEGER)) END AS ts,
    CAST(f[3] AS DOUBLE) AS active_power_kw, CAST(f[4] AS DOUBLE) AS reactive_power_kw,
    CAST(f[5] AS DOUBLE) AS voltage_v, CAST(f[6] AS DOUBLE) AS intensity_a,
    CAST(f[7] AS DOUBLE) AS kitchen_wh, CAST(f[8] AS DOUBLE) AS laundry_wh,
    CAST(f[9] AS DOUBLE) AS water_heater_and_ac_wh
  FROM dated
)
"""

_LINE_QUALITY = READINGS_SQL.replace("), readings AS (", "), unused AS (") + """
SELECT status, count(*) AS n FROM classified GROUP BY status
"""


def _exact(column: str) -> str:
    return f"CAST(sum(CAST({column} AS DECIMAL(38,9))) AS DOUBLE)"


def _area_totals(bucket: str, where: str, keys: str = "") -> str:
    key_cols = f"{keys}, " if keys else ""
    return READINGS_SQL + f"""
, areas AS (
  SELECT {key_cols}{bucket} AS bucket, 'kitchen' AS area, kitchen_wh AS wh FROM readings WHERE {where}
  UNION ALL SELECT {key_cols}{bucket}, 'laundry', laundry_wh FROM readings WHERE {where}
  UNION ALL SELECT {key_cols}{bucket}, 'water_heater_and_ac', water_heater_and_ac_wh FROM readings WHERE {where}
)
SELECT {key_cols}area, CAST(bucket AS INTEGER) AS bucket, {_exact('wh')} AS usage_wh, {_exact('wh')} / 1000 AS usage_kwh
FROM areas GROUP BY {key_cols}area, bucket
"""


_US_WEEK = "(dayofyear(date + CAST(6 - dayofweek(date) AS INTEGER)) + 6) // 7"

_MEANS = ", ".join(
    f"{_exact(m)} / count(*) AS {m}"
    for m in (
        "active_power_kw",
        "reactive_power_kw",
        "voltage_v",
        "intensity_a",
        "kitchen_wh",
        "laundry_wh",
        "water_heater_and_ac_wh",
    )
)

ORACLE_SQL: dict[str, str] = {
    "line_quality": _LINE_QUALITY,
    "meter_monthly_usage": _area_totals("month(date)", "date IS NOT NULL", keys="meter_id"),
    "site_hourly_usage": _area_totals("hour", "hour IS NOT NULL", keys="site_id"),
    "week_keys": READINGS_SQL
    + f"""
SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, CAST({_US_WEEK} AS INTEGER) AS week,
  concat(year(date), '_', {_US_WEEK}) AS week_key
FROM readings WHERE date IS NOT NULL
""",
    "weekly_profiles": READINGS_SQL
    + f"""
, keyed AS (
  SELECT *, CAST(coalesce(year(date), 1900) AS INTEGER) AS y, CAST(coalesce({_US_WEEK}, 0) AS INTEGER) AS w
  FROM readings
)
SELECT y AS year, w AS week, concat(y, '_', w) AS week_key, count(*) AS n, {_MEANS}
FROM keyed GROUP BY y, w
""",
    "daily_usage": READINGS_SQL
    + f"""
, areas AS (
  SELECT date, 'kitchen' AS area, kitchen_wh AS wh FROM readings WHERE date IS NOT NULL
  UNION ALL SELECT date, 'laundry', laundry_wh FROM readings WHERE date IS NOT NULL
  UNION ALL SELECT date, 'water_heater_and_ac', water_heater_and_ac_wh FROM readings WHERE date IS NOT NULL
)
SELECT area, date, {_exact('wh')} AS usage_wh, count(*) AS rows FROM areas GROUP BY area, date
""",
    "duplicate_minutes": READINGS_SQL
    + """
SELECT meter_id, ts, count(*) AS copies,
  count(DISTINCT (active_power_kw, reactive_power_kw, voltage_v, intensity_a, kitchen_wh, laundry_wh,
                  water_heater_and_ac_wh)) AS variants,
  count(DISTINCT file_name) AS files
FROM readings WHERE ts IS NOT NULL GROUP BY meter_id, ts HAVING count(*) > 1
""",
    "meter_registry_history": """
SELECT DISTINCT meter_id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY meter_id ORDER BY updated_at) AS valid_to, site_id, status, model
FROM (SELECT DISTINCT ON (meter_id, updated_at) * FROM meters)
""",
}

_AREAS_LONG = """
, areas AS (
  SELECT *, 'kitchen' AS area, kitchen_wh AS wh FROM {src}
  UNION ALL SELECT *, 'laundry', laundry_wh FROM {src}
  UNION ALL SELECT *, 'water_heater_and_ac', water_heater_and_ac_wh FROM {src}
)
"""

_WINNERS = """
, winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY landed_at DESC, line_no DESC) AS rn
    FROM readings WHERE ts IS NOT NULL
  ) WHERE rn = 1
)
"""

_FILE_SUMMARY = (
    READINGS_SQL
    + """
, per_copy AS (
  SELECT file_name, landed_at, min(meter_id) AS meter_id, min(site_id) AS site_id, count(*) AS lines,
    count(*) FILTER (WHERE status = 'ok') AS ok_lines
  FROM classified GROUP BY file_name, landed_at
), spans AS (
  SELECT file_name, landed_at, min(ts) AS first_ts, max(ts) AS last_ts FROM readings GROUP BY file_name, landed_at
), files AS (
  SELECT p.file_name, p.landed_at, meter_id, site_id, lines, ok_lines, lines - ok_lines AS rejected_lines,
    first_ts, last_ts, count(*) OVER (PARTITION BY p.file_name) AS copies
  FROM per_copy p LEFT JOIN spans s ON p.file_name = s.file_name AND p.landed_at = s.landed_at
)
"""
)

_DELAY = "(epoch_us(landed_at) - epoch_us(last_ts)) / 3600000000.0"

ORACLE_SQL.update(
    {
        "file_summary": _FILE_SUMMARY + "SELECT * FROM files",
        "late_uploads": _FILE_SUMMARY
        + f"""
SELECT file_name, landed_at, meter_id, last_ts, {_DELAY} AS delay_hours
FROM files WHERE last_ts IS NOT NULL AND {_DELAY} > 7 * 24
""",
        "landing_lag_daily": _FILE_SUMMARY
        + f"""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS files,
  quantile_disc({_DELAY}, 0.5) AS median_delay_hours, max({_DELAY}) AS max_delay_hours
FROM files WHERE last_ts IS NOT NULL GROUP BY CAST(landed_at AS DATE)
""",
        "resent_file_changes": """
WITH lines AS (
  SELECT DISTINCT ON (file_name, landed_at, line_no) file_name, landed_at, line_no, value FROM meter_feed
), copies AS (
  SELECT file_name, landed_at, row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS copy_no,
    count(*) OVER (PARTITION BY file_name) AS n
  FROM (SELECT DISTINCT file_name, landed_at FROM lines)
), cur AS (
  SELECT l.*, c.copy_no FROM lines l JOIN copies c ON l.file_name = c.file_name AND l.landed_at = c.landed_at
  WHERE c.n > 1
)
SELECT c.file_name, c.line_no, c.landed_at, p.value AS previous_value, c.value
FROM cur c LEFT JOIN cur p ON p.file_name = c.file_name AND p.line_no = c.line_no AND p.copy_no = c.copy_no - 1
WHERE c.copy_no > 1 AND (p.file_name IS NULL OR c.value IS DISTINCT FROM p.value)
""",
        "outage_runs": READINGS_SQL
        + """
, missing AS (
  SELECT DISTINCT ON (file_name, landed_at, line_no) meter_id, file_name, landed_at, line_no
  FROM classified WHERE status = 'missing'
), islands AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY file_name, landed_at ORDER BY line_no) AS run FROM missing
)
SELECT min(meter_id) AS meter_id, file_name, landed_at, min(line_no) AS first_line, max(line_no) AS last_line,
  max(line_no) - min(line_no) + 1 AS lines
FROM islands GROUP BY file_name, landed_at, run
""",
        "meter_daily_coverage": READINGS_SQL
        + """
SELECT meter_id, date, count(DISTINCT ts) AS minutes, count(*) AS rows, count(DISTINCT ts) / 1440.0 AS coverage
FROM readings WHERE ts IS NOT NULL GROUP BY meter_id, date
""",
        "meter_activity_span": READINGS_SQL
        + """
, lines AS (
  SELECT meter_id, count(*) AS lines, count(*) FILTER (WHERE status = 'ok') AS ok_lines,
    count(DISTINCT file_name) AS files
  FROM classified GROUP BY meter_id
), spans AS (
  SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT date) AS days FROM readings GROUP BY meter_id
)
SELECT l.meter_id, lines, ok_lines, first_ts, last_ts, coalesce(days, 0) AS days, files
FROM lines l LEFT JOIN spans s ON l.meter_id = s.meter_id
""",
        "year_month_usage": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE date IS NOT NULL)")
        + f"""
SELECT area, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  {_exact('wh')} AS usage_wh, {_exact('wh')} / 1000 AS usage_kwh
FROM areas GROUP BY area, year(date), month(date)
""",
        "weekday_hour_usage": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE date IS NOT NULL AND hour IS NOT NULL)")
        + f"""
SELECT area, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, hour, {_exact('wh')} AS usage_wh,
  count(DISTINCT date) AS days, {_exact('wh')} / count(DISTINCT date) AS wh_per_day
FROM areas GROUP BY area, dayofweek(date), hour
""",
        "site_area_share": READINGS_SQL
        + _AREAS_LONG.format(src="readings")
        + f"""
, sums AS (SELECT site_id, area, {_exact('wh')} AS usage_wh FROM areas GROUP BY site_id, area)
SELECT site_id, area, usage_wh,
  CASE WHEN sum(usage_wh) OVER (PARTITION BY site_id) <> 0 THEN usage_wh / sum(usage_wh) OVER (PARTITION BY site_id) END
    AS share
FROM sums
""",
        "site_monthly_usage": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE date IS NOT NULL)")
        + f"""
SELECT a.site_id, s.site_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, area,
  {_exact('wh')} AS usage_wh, count(DISTINCT meter_id) AS meters
FROM areas a LEFT JOIN sites s ON a.site_id = s.site_id
GROUP BY a.site_id, s.site_code, year(date), month(date), area
""",
        "kind_hourly_usage": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE hour IS NOT NULL)")
        + f"""
SELECT s.kind, area, hour AS bucket, {_exact('wh')} AS usage_wh, count(DISTINCT meter_id) AS meters,
  {_exact('wh')} / count(DISTINCT meter_id) AS wh_per_meter
FROM areas a JOIN sites s ON a.site_id = s.site_id GROUP BY s.kind, area, hour
""",
        "country_monthly_usage": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE date IS NOT NULL)")
        + f"""
SELECT upper(regexp_replace(s.country, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS country, area,
  CAST(month(date) AS INTEGER) AS bucket, {_exact('wh')} AS usage_wh
FROM areas a JOIN sites s ON a.site_id = s.site_id
GROUP BY upper(regexp_replace(s.country, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), area, month(date)
""",
        "top_meters_monthly": READINGS_SQL
        + """
, energy AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, meter_id,
    CAST(sum(CAST(kitchen_wh AS DECIMAL(38,9)) + CAST(laundry_wh AS DECIMAL(38,9))
             + CAST(water_heater_and_ac_wh AS DECIMAL(38,9))) AS DOUBLE) AS energy_wh
  FROM readings WHERE date IS NOT NULL GROUP BY year(date), month(date), meter_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY energy_wh DESC, meter_id) AS rank FROM energy
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, meter_id, energy_wh FROM ranked WHERE rank <= 10
""",
        "meter_peak_hour": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE hour IS NOT NULL)")
        + f"""
, totals AS (SELECT meter_id, area, hour, {_exact('wh')} AS usage_wh FROM areas GROUP BY meter_id, area, hour),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, area ORDER BY usage_wh DESC, hour) AS rn,
    sum(usage_wh) OVER (PARTITION BY meter_id, area) AS total
  FROM totals
)
SELECT meter_id, area, hour AS peak_hour, usage_wh AS peak_wh,
  CASE WHEN total <> 0 THEN usage_wh / total END AS share
FROM ranked WHERE rn = 1
""",
        "readings_upsert": READINGS_SQL
        + _WINNERS
        + """
SELECT meter_id, ts, site_id, file_name, landed_at, active_power_kw, reactive_power_kw, voltage_v, intensity_a,
  kitchen_wh, laundry_wh, water_heater_and_ac_wh
FROM winners
""",
        "clean_monthly_usage": READINGS_SQL
        + _WINNERS
        + _AREAS_LONG.format(src="winners")
        + f"""
SELECT area, CAST(month(ts) AS INTEGER) AS bucket, {_exact('wh')} AS usage_wh, {_exact('wh')} / 1000 AS usage_kwh
FROM areas GROUP BY area, month(ts)
""",
        "clean_hourly_usage": READINGS_SQL
        + _WINNERS
        + _AREAS_LONG.format(src="winners")
        + f"""
SELECT area, CAST(hour(ts) AS INTEGER) AS bucket, {_exact('wh')} AS usage_wh, {_exact('wh')} / 1000 AS usage_kwh
FROM areas GROUP BY area, hour(ts)
""",
        "meter_registry_current": """
SELECT DISTINCT ON (meter_id) meter_id, serial_no, site_id, model, phases, status, installed_on, removed_on, updated_at
FROM meters ORDER BY meter_id, updated_at DESC
""",
        "readings_after_removal": READINGS_SQL
        + """
, removals AS (SELECT meter_id, max(removed_on) AS removed_on FROM meters GROUP BY meter_id HAVING max(removed_on) IS NOT NULL)
SELECT r.meter_id, m.removed_on, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings r JOIN removals m ON r.meter_id = m.meter_id
WHERE r.date IS NOT NULL AND r.date > m.removed_on GROUP BY r.meter_id, m.removed_on
""",
        "silent_meters": READINGS_SQL
        + """
, latest AS (SELECT meter_id, max(ts) AS last_ts FROM readings WHERE ts IS NOT NULL GROUP BY meter_id),
current AS (SELECT DISTINCT ON (meter_id) meter_id, serial_no, status FROM meters ORDER BY meter_id, updated_at DESC)
SELECT c.meter_id, c.serial_no, l.last_ts
FROM current c LEFT JOIN latest l ON c.meter_id = l.meter_id
WHERE c.status = 'active'
  AND (l.last_ts IS NULL OR l.last_ts <= (SELECT max(last_ts) FROM latest) - INTERVAL 30 DAY)
""",
        "site_mismatch": READINGS_SQL
        + """
, versions AS (SELECT DISTINCT ON (meter_id, updated_at) meter_id, CAST(updated_at AS TIMESTAMP) AS valid_from, site_id
  FROM meters),
timed AS (SELECT meter_id, site_id, ts FROM readings WHERE ts IS NOT NULL),
matched AS (
  SELECT t.meter_id, t.site_id, v.site_id AS registry_site
  FROM timed t ASOF LEFT JOIN versions v ON t.meter_id = v.meter_id AND t.ts >= v.valid_from
)
SELECT meter_id, count(*) AS rows,
  count(*) FILTER (WHERE registry_site IS NULL OR registry_site <> site_id) AS mismatched
FROM matched GROUP BY meter_id
HAVING count(*) FILTER (WHERE registry_site IS NULL OR registry_site <> site_id) > 0
""",
        "usage_forecast": READINGS_SQL
        + """
, daily AS (
  SELECT date, CAST(sum(CAST(kitchen_wh AS DECIMAL(38,9))) AS DOUBLE) AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x
  FROM readings WHERE date IS NOT NULL GROUP BY date
), fit AS (
  SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, max(date) AS last_date, count(*) AS days FROM daily
)
SELECT CAST(last_date + CAST(d AS INTEGER) AS DATE) AS date,
  intercept + slope * CAST((last_date + CAST(d AS INTEGER)) - DATE '1970-01-01' AS DOUBLE) AS predicted_wh
FROM fit, range(1, 31) AS t(d) WHERE days >= 2
""",
    }
)

_ISO_YEAR = "isoyear(date)"
_ISO_WEEK = "weekofyear(date)"

_DAILY_BY_METER = """
, daily AS (
  SELECT meter_id, date, CAST(sum(CAST({measure} AS DECIMAL(38,9))) AS DOUBLE) AS y,
    CAST(date - DATE '1970-01-01' AS DOUBLE) AS x
  FROM readings WHERE date IS NOT NULL GROUP BY meter_id, date
)
"""

ORACLE_SQL.update(
    {
        "meter_hourly_usage": _area_totals("hour", "hour IS NOT NULL", keys="meter_id"),
        "week_keys_iso": READINGS_SQL
        + f"""
SELECT DISTINCT date, CAST({_ISO_YEAR} AS INTEGER) AS year, CAST({_ISO_WEEK} AS INTEGER) AS week,
  concat({_ISO_YEAR}, '_', {_ISO_WEEK}) AS week_key
FROM readings WHERE date IS NOT NULL
""",
        "weekly_profiles_iso": READINGS_SQL
        + f"""
, keyed AS (
  SELECT *, CAST(coalesce({_ISO_YEAR}, 1900) AS INTEGER) AS y, CAST(coalesce({_ISO_WEEK}, 0) AS INTEGER) AS w
  FROM readings
)
SELECT y AS year, w AS week, concat(y, '_', w) AS week_key, count(*) AS n, {_MEANS}
FROM keyed GROUP BY y, w
""",
        "meter_weekly_profiles": READINGS_SQL
        + f"""
, keyed AS (
  SELECT *, CAST(coalesce(year(date), 1900) AS INTEGER) AS y, CAST(coalesce({_US_WEEK}, 0) AS INTEGER) AS w
  FROM readings
)
SELECT meter_id, y AS year, w AS week, concat(y, '_', w) AS week_key, count(*) AS n, {_MEANS}
FROM keyed GROUP BY meter_id, y, w
""",
        "meter_daily_usage": READINGS_SQL
        + _AREAS_LONG.format(src="(SELECT * FROM readings WHERE date IS NOT NULL)")
        + f"""
SELECT meter_id, area, date, {_exact('wh')} AS usage_wh, count(*) AS rows FROM areas GROUP BY meter_id, area, date
""",
        "meter_hourly_series": READINGS_SQL
        + _WINNERS
        + f"""
SELECT meter_id, date_trunc('hour', ts) AS hour_start, count(*) AS minutes,
  {_exact('kitchen_wh')} AS kitchen_wh, {_exact('laundry_wh')} AS laundry_wh,
  {_exact('water_heater_and_ac_wh')} AS water_heater_and_ac_wh,
  {_exact('active_power_kw')} / count(*) AS mean_active_power_kw, max(active_power_kw) AS max_active_power_kw,
  {_exact('voltage_v')} / count(*) AS mean_voltage_v
FROM winners GROUP BY meter_id, date_trunc('hour', ts)
""",
        "meter_usage_forecast": READINGS_SQL
        + _DAILY_BY_METER.format(measure="water_heater_and_ac_wh")
        + """
, fit AS (
  SELECT meter_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, max(date) AS last_date,
    count(*) AS days
  FROM daily GROUP BY meter_id
)
SELECT meter_id, CAST(last_date + CAST(d AS INTEGER) AS DATE) AS date,
  intercept + slope * CAST((last_date + CAST(d AS INTEGER)) - DATE '1970-01-01' AS DOUBLE) AS predicted_wh
FROM fit, range(1, 8) AS t(d) WHERE days >= 2
""",
        "forecast_backtest": READINGS_SQL
        + """
, daily AS (
  SELECT date, CAST(sum(CAST(kitchen_wh AS DECIMAL(38,9))) AS DOUBLE) AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x
  FROM readings WHERE date IS NOT NULL GROUP BY date
), cut AS (SELECT max(date) - 28 AS split FROM daily),
fit AS (
  SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS days
  FROM daily, cut WHERE date <= split
), test AS (SELECT daily.* FROM daily, cut WHERE date > split)
SELECT 'kitchen' AS area, days AS train_days, count(*) AS test_days,
  avg(abs(y - (intercept + slope * x))) AS mae, sqrt(avg((y - (intercept + slope * x)) ^ 2)) AS rmse
FROM test, fit WHERE days >= 2 GROUP BY days
""",
    }
)

ORACLE_SQL.update(
    {
        "feed_rejects": READINGS_SQL.replace("), readings AS (", "), unused AS (")
        + """
SELECT meter_id, file_name, line_no, landed_at, status, value FROM classified WHERE status <> 'ok'
""",
    }
)

# Per-meter monthly totals of the winning reading of each meter-minute.
MONTH_TOTALS_SQL = (
    READINGS_SQL
    + _WINNERS
    + _AREAS_LONG.format(src="winners")
    + f"""
SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, area,
  {_exact('wh')} AS usage_wh, count(*) AS minutes
FROM areas GROUP BY meter_id, year(ts), month(ts), area
"""
)

ORACLE_SQL["weekly_features"] = (
    "WITH profiles AS ("
    + ORACLE_SQL["weekly_profiles"]
    + """)
SELECT week_key, CAST(position AS INTEGER) AS position, value FROM (
  SELECT week_key, 0 AS position, active_power_kw AS value FROM profiles
  UNION ALL SELECT week_key, 1, reactive_power_kw FROM profiles
  UNION ALL SELECT week_key, 2, voltage_v FROM profiles
  UNION ALL SELECT week_key, 3, intensity_a FROM profiles
  UNION ALL SELECT week_key, 4, kitchen_wh FROM profiles
  UNION ALL SELECT week_key, 5, laundry_wh FROM profiles
  UNION ALL SELECT week_key, 6, water_heater_and_ac_wh FROM profiles
)
"""
)

ORACLE_SQL.update(
    {
        "voltage_quality": READINGS_SQL
        + _WINNERS
        + """
, spans AS (
  SELECT meter_id, time_bucket(INTERVAL 10 MINUTES, ts) AS span, avg(voltage_v) AS v FROM winners GROUP BY ALL
), weeks AS (
  SELECT meter_id, CAST(span AS DATE) - CAST(dayofweek(span) AS INTEGER) AS week_start, count(*) AS spans,
    count(*) FILTER (v < 207 - 1e-9) AS low_spans, count(*) FILTER (v > 253 + 1e-9) AS high_spans,
    min(v) AS lowest_v, max(v) AS highest_v
  FROM spans GROUP BY ALL
)
SELECT *, 20 * (low_spans + high_spans) <= spans AS passed FROM weeks
""",
        "like_for_like_change": READINGS_SQL
        + _WINNERS
        + """
, levels AS (
  SELECT meter_id, year(ts) AS y, month(ts) AS m, hour(ts) AS h, avg(active_power_kw) AS kw FROM winners GROUP BY ALL
)
SELECT a.meter_id, CAST(a.y AS INTEGER) AS year, count(*) AS cells, avg(b.kw) AS before_kw, avg(a.kw) AS after_kw,
  CASE WHEN avg(b.kw) > 0 THEN avg(a.kw) / avg(b.kw) END AS ratio
FROM levels a JOIN levels b ON a.meter_id = b.meter_id AND a.m = b.m AND a.h = b.h AND a.y = b.y + 1
GROUP BY a.meter_id, a.y
""",
        "tariff_comparison": READINGS_SQL
        + _WINNERS
        + """
, used AS (
  SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    coalesce(sum(active_power_kw) FILTER (hour(ts) BETWEEN 6 AND 21), 0) / 60 AS day_kwh,
    coalesce(sum(active_power_kw) FILTER (hour(ts) NOT BETWEEN 6 AND 21), 0) / 60 AS night_kwh,
    coalesce(sum(water_heater_and_ac_wh) FILTER (hour(ts) BETWEEN 6 AND 21), 0) / 1000 * 0.12 AS shift_saving
  FROM winners GROUP BY ALL
), costs AS (
  SELECT *, (day_kwh + night_kwh) * 0.25 AS flat_cost, day_kwh * 0.30 + night_kwh * 0.18 AS day_night_cost FROM used
)
SELECT *, CASE WHEN abs(flat_cost - day_night_cost) <= 1e-9 * greatest(abs(flat_cost), abs(day_night_cost)) THEN 'equal'
  WHEN flat_cost < day_night_cost THEN 'flat' ELSE 'day_night' END AS cheaper
FROM costs
""",
        "appliance_runs": READINGS_SQL
        + _WINNERS
        + _AREAS_LONG.format(src="winners")
        + """
, active AS (
  SELECT meter_id, area, ts, lag(ts) OVER (PARTITION BY meter_id, area ORDER BY ts) AS earlier FROM areas WHERE wh > 2
), numbered AS (
  SELECT *, count(*) FILTER (earlier IS NULL OR ts - earlier > INTERVAL 10 MINUTES)
    OVER (PARTITION BY meter_id, area ORDER BY ts) AS run
  FROM active
), runs AS (
  SELECT meter_id, area, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS active_readings FROM numbered
  GROUP BY meter_id, area, run
)
SELECT runs.*, sum(wh) AS energy_wh
FROM runs JOIN areas ON areas.meter_id = runs.meter_id AND areas.area = runs.area AND ts BETWEEN start_ts AND end_ts
GROUP BY ALL
""",
    }
)
