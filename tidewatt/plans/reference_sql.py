"""Plain-SQL statements of what the curation computes, for cross-checking.

Each constant is a standalone DuckDB query over views named after the
extracts (``households``, ``devices``, ``telemetry``, ``telemetry_updates``,
``telemetry_lines``). They restate the rules as straightforward SQL (a
ranking window, joins and group-bys) and serve the test-suite as an
independent statement of the expected rows. Instants are returned as UTC
``TIMESTAMP`` values.
"""

from __future__ import annotations


def _instant(col: str) -> str:
    # ISO-8601 text to an instant; text without an offset is UTC.
    return (
        f"CAST(CASE WHEN regexp_matches({col}, '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN {col} "
        f"ELSE {col} || 'Z' END AS TIMESTAMPTZ)"
    )


def lines_cte(source: str = "telemetry") -> str:
    """Typed telemetry lines of ``source``; instants kept as TIMESTAMPTZ."""
    return f"""lines AS (
  SELECT ingest_seq, reading_id, device_id, household_id,
         {_instant('interval_start_utc')} AS start_tz,
         {_instant('interval_end_utc')} AS end_tz,
         metric, value, unit,
         {_instant('ingested_at')} AS ingested_tz,
         is_correction
  FROM {source}
)"""


RANKED_CTE = """ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY reading_id
                            ORDER BY ingested_tz DESC NULLS FIRST, ingest_seq DESC) = 1 AS is_latest,
         count(*) OVER (PARTITION BY reading_id) AS version_count
  FROM lines
)"""

DEVICE_ACTIVITY_CTE = """activity AS (
  SELECT device_id, count(*) AS rows, coalesce(bool_or(status = 'active'), false) AS active
  FROM devices WHERE device_id IS NOT NULL GROUP BY device_id
)"""

CLASSIFIED_CTE = """classified AS (
  SELECT r.*,
         CASE WHEN r.is_latest THEN CASE WHEN lower(r.unit) = 'wh' THEN r.value / 1000.0 ELSE r.value END END
           AS value_kwh,
         CASE WHEN NOT r.is_latest THEN 'duplicates'
              WHEN NOT coalesce(lower(r.unit) IN ('wh', 'kwh'), false) THEN 'unknown_unit'
              WHEN a.device_id IS NULL THEN 'unknown_devices'
              WHEN NOT a.active THEN 'inactive_devices' END AS reject_kind,
         (r.value IS NULL OR isnan(r.value)) AS value_missing
  FROM ranked r LEFT JOIN activity a ON r.device_id = a.device_id
)"""


def curated_cte(zone: str = "Pacific/Auckland") -> str:
    return f"""kept AS (
  SELECT ingest_seq, reading_id, device_id, household_id, start_tz, end_tz, metric,
         CASE WHEN value_missing THEN 0.0 ELSE value END AS value,
         CASE WHEN value_missing THEN 0.0 ELSE value_kwh END AS value_kwh,
         unit, ingested_tz, is_correction
  FROM classified WHERE reject_kind IS NULL
),
curated AS (
  SELECT k.reading_id, k.household_id, k.device_id, d.device_type, d.status, k.metric, k.value,
         k.value_kwh, k.unit,
         k.start_tz AT TIME ZONE 'UTC' AS interval_start_utc,
         k.end_tz AT TIME ZONE 'UTC' AS interval_end_utc,
         CAST(k.start_tz AT TIME ZONE '{zone}' AS DATE) AS report_date,
         h.region, h.has_solar, h.has_battery, h.has_ev_charger,
         k.ingested_tz AT TIME ZONE 'UTC' AS ingested_at,
         d.register_unit, h.installation_date, k.ingest_seq, k.is_correction
  FROM kept k
  LEFT JOIN devices d ON k.device_id = d.device_id AND k.household_id IS NOT DISTINCT FROM d.household_id
  LEFT JOIN households h ON k.household_id IS NOT DISTINCT FROM h.household_id
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def curated_prefix(source: str = "telemetry", zone: str = "Pacific/Auckland") -> str:
    return with_ctes(lines_cte(source), RANKED_CTE, DEVICE_ACTIVITY_CTE, CLASSIFIED_CTE, curated_cte(zone))


def energy(col: str) -> str:
    """Exact decimal sum, nearest double, rounded to 0.01 with halves to even."""
    return f"round_even(CAST(sum(CAST({col} AS DECIMAL(28,9))) AS DOUBLE) * 100, 0) / 100"


INTERVAL_SELECT = """reading_id, household_id, device_id, device_type, status, metric, value, value_kwh, unit,
       interval_start_utc, interval_end_utc, report_date, region, has_solar, has_battery, has_ev_charger,
       ingested_at"""

TELEMETRY_SELECT = """ingest_seq, reading_id, device_id, household_id,
       start_tz AT TIME ZONE 'UTC' AS interval_start_utc, end_tz AT TIME ZONE 'UTC' AS interval_end_utc,
       metric, value, unit, ingested_tz AT TIME ZONE 'UTC' AS ingested_at, is_correction"""


def daily_summary_sql(source: str = "telemetry", zone: str = "Pacific/Auckland") -> str:
    return curated_prefix(source, zone) + f"""
SELECT household_id, report_date AS local_date,
       {energy('value_kwh')} AS total_consumption_kwh,
       count(reading_id) AS record_count,
       count(DISTINCT device_id) AS unique_devices
FROM curated
WHERE household_id IS NOT NULL AND report_date IS NOT NULL
GROUP BY household_id, report_date
"""


INTERVAL_DATASET_SQL = curated_prefix() + f"SELECT {INTERVAL_SELECT} FROM curated\n"

DAILY_SUMMARY_SQL = daily_summary_sql()

REJECT_REASONS_SQL = """CASE kind
         WHEN 'duplicates' THEN 'duplicate reading_id'
         WHEN 'unknown_unit' THEN 'unknown unit in telemetry'
         WHEN 'unknown_devices' THEN 'device_id not in devices.json'
         WHEN 'inactive_devices' THEN 'device status is not active'
         WHEN 'missing_values' THEN 'value column is null' END"""


def rejected_records_sql() -> str:
    """The audit table; the run instant is the delivery's latest ingestion instant."""
    return with_ctes(lines_cte(), RANKED_CTE, DEVICE_ACTIVITY_CTE, CLASSIFIED_CTE) + f"""
, tagged AS (
  SELECT *, coalesce(reject_kind, 'missing_values') AS kind FROM classified
  WHERE reject_kind IS NOT NULL OR value_missing
)
SELECT {TELEMETRY_SELECT.replace('metric, value, unit', "metric, CASE WHEN reject_kind IS NULL THEN NULL ELSE value END AS value, unit")},
       CASE WHEN reject_kind IS NULL THEN NULL ELSE value_kwh END AS value_kwh,
       kind AS reject_kind, {REJECT_REASONS_SQL} AS rejected_reason,
       (SELECT max(ingested_tz) FROM lines) AT TIME ZONE 'UTC' AS rejected_at
FROM tagged
"""


REJECTED_RECORDS_SQL = rejected_records_sql()


# Both deliveries as one set of lines (the later one has the larger ingest_seq values).
COMBINED_SOURCE = "(SELECT * FROM telemetry UNION ALL BY NAME SELECT * FROM telemetry_updates)"

LATEST_READINGS_SQL = with_ctes(lines_cte(), RANKED_CTE) + f"SELECT {TELEMETRY_SELECT} FROM ranked WHERE is_latest\n"

COMBINED_INTERVAL_DATASET_SQL = curated_prefix(COMBINED_SOURCE) + f"SELECT {INTERVAL_SELECT} FROM curated\n"

COMBINED_DAILY_SUMMARY_SQL = daily_summary_sql(COMBINED_SOURCE)

COMBINED_LATEST_READINGS_SQL = (
    with_ctes(lines_cte(COMBINED_SOURCE), RANKED_CTE) + f"SELECT {TELEMETRY_SELECT} FROM ranked WHERE is_latest\n"
)

# The households extract as typed rows: ISO date text becomes a date.
HOUSEHOLDS_TYPED_SQL = """SELECT household_id, region, CAST(installation_date AS DATE) AS installation_date,
       has_solar, has_battery, has_ev_charger
FROM households
"""

# The devices extract as it is: every column is text.
DEVICES_SQL = "SELECT device_id, household_id, device_type, register_unit, status FROM devices\n"

# Telemetry text columns taken from the raw JSON Lines; a line's number is its ingest_seq.
LINES_SOURCE = """(SELECT line_no AS ingest_seq,
        json_extract_string(line, '$.reading_id') AS reading_id,
        json_extract_string(line, '$.device_id') AS device_id,
        json_extract_string(line, '$.household_id') AS household_id,
        json_extract_string(line, '$.interval_start_utc') AS interval_start_utc,
        json_extract_string(line, '$.interval_end_utc') AS interval_end_utc,
        json_extract_string(line, '$.metric') AS metric,
        TRY_CAST(json_extract_string(line, '$.value') AS DOUBLE) AS value,
        json_extract_string(line, '$.unit') AS unit,
        json_extract_string(line, '$.ingested_at') AS ingested_at,
        CAST(json_extract_string(line, '$.is_correction') AS BOOLEAN) AS is_correction
 FROM telemetry_lines)"""

SCANNED_LINES_SQL = with_ctes(lines_cte(LINES_SOURCE)) + f"SELECT {TELEMETRY_SELECT} FROM lines\n"

LINES_DAILY_SUMMARY_SQL = daily_summary_sql(LINES_SOURCE)


def _summaries_before_after() -> str:
    return f"""before_s AS ({DAILY_SUMMARY_SQL}),
after_s AS ({COMBINED_DAILY_SUMMARY_SQL})"""


# Household-days whose summary row a later delivery adds, removes or changes.
CHANGED_HOUSEHOLD_DAYS_SQL = "WITH " + _summaries_before_after() + """
SELECT coalesce(b.household_id, a.household_id) AS household_id,
       coalesce(b.local_date, a.local_date) AS local_date,
       CASE WHEN b.household_id IS NULL THEN 'added'
            WHEN a.household_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.total_consumption_kwh AS before_kwh, a.total_consumption_kwh AS after_kwh,
       b.record_count AS before_count, a.record_count AS after_count
FROM before_s b FULL OUTER JOIN after_s a
  ON b.household_id = a.household_id AND b.local_date = a.local_date
WHERE b.household_id IS NULL OR a.household_id IS NULL
   OR b.total_consumption_kwh IS DISTINCT FROM a.total_consumption_kwh
   OR b.record_count IS DISTINCT FROM a.record_count
   OR b.unique_devices IS DISTINCT FROM a.unique_devices
"""

# Per local date: summed daily totals before and after a later delivery, and the change.
CORRECTION_IMPACT_SQL = "WITH " + _summaries_before_after() + f""",
b AS (SELECT local_date, {energy('total_consumption_kwh')} AS kwh FROM before_s GROUP BY local_date),
a AS (SELECT local_date, {energy('total_consumption_kwh')} AS kwh FROM after_s GROUP BY local_date)
SELECT coalesce(b.local_date, a.local_date) AS local_date,
       coalesce(b.kwh, 0.0) AS before_kwh, coalesce(a.kwh, 0.0) AS after_kwh,
       round_even((coalesce(a.kwh, 0.0) - coalesce(b.kwh, 0.0)) * 100, 0) / 100 AS delta_kwh
FROM b FULL OUTER JOIN a ON b.local_date = a.local_date
"""

SILENCE_ALERTS_SQL = f"""WITH {lines_cte()},
heard AS (
  SELECT DISTINCT device_id, ingested_tz AS heard_at FROM lines
  WHERE ingested_tz IS NOT NULL AND is_correction IS NOT TRUE
    AND device_id IN (SELECT device_id FROM devices WHERE status = 'active')
),
gaps AS (SELECT *, lead(heard_at) OVER (PARTITION BY device_id ORDER BY heard_at) AS next_at FROM heard)
SELECT device_id, heard_at AT TIME ZONE 'UTC' AS silent_from, next_at AT TIME ZONE 'UTC' AS heard_again
FROM gaps
WHERE coalesce(next_at, (SELECT max(ingested_tz) FROM lines)) > heard_at + INTERVAL 6 HOUR"""
