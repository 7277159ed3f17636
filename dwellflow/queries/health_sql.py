"""DuckDB reference SQL for the archive's data quality checks."""

from dwellflow.queries.shared_sql import (
    VALID_SIGHTINGS,
    WATERMARKS,
    day,
    floor_time,
    parse_json_lines,
    time_series,
)

SQL_VIEWS_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, count(*) AS row_count, count(*) - count({time_col}) AS no_time_num,
               min({time_col}) AS first_time, max({time_col}) AS last_time, {device_count_expr} AS device_num
        FROM {table}"""
    for view, table, time_col, device_count_expr in (
        ("data", "detections", "time", "count(DISTINCT mac)"),
        ("visit", "visits", "in_time", "count(DISTINCT mac)"),
        ("people_flow", "people_flow", "time", "NULL"),
    )
)

DELIVERY_QUALITY = f"""
WITH marked AS (
    SELECT *, mac IS NOT NULL AND time IS NOT NULL AS complete,
           min(batch_no) OVER (PARTITION BY mac, time) AS first_batch
    FROM detections JOIN {WATERMARKS} USING (batch_no))
SELECT batch_no, count(*) AS row_count, count(*) FILTER (NOT complete) AS null_num,
       count(DISTINCT (mac, time)) FILTER (complete AND batch_no = first_batch) AS fresh_num,
       row_count - null_num - fresh_num AS repeat_num, count(*) FILTER (complete AND mark - time > 3600) AS late_num
FROM marked GROUP BY batch_no"""

SIGHTING_LATENESS = f"""
SELECT greatest(ceil((mark - time) / 60), 0)::BIGINT AS late_minutes, count(*) AS sighting_num,
       count(DISTINCT mac) AS device_num,
       sum(count(*)) OVER (ORDER BY late_minutes) / sum(count(*)) OVER () AS cumulative_share
FROM {VALID_SIGHTINGS} JOIN {WATERMARKS} USING (batch_no) GROUP BY late_minutes"""

LOG_OUTAGES = f"""
WITH outages AS (
    SELECT time AS last_time, lead(time) OVER (ORDER BY time) AS next_time, next_time - time AS gap
    FROM (SELECT DISTINCT time FROM {VALID_SIGHTINGS}) QUALIFY gap > 900)
SELECT last_time, next_time, gap, count(DISTINCT mac) AS cut_num
FROM outages JOIN {VALID_SIGHTINGS} ON time BETWEEN last_time - 120 AND last_time GROUP BY ALL"""

MAC_SPELLINGS = r"""
WITH spellings AS (
    SELECT mac, regexp_replace(mac, '[ \t:-]', '', 'g') AS digits, count(*) AS row_count
    FROM detections WHERE mac IS NOT NULL GROUP BY mac)
SELECT mac,
       CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{12}')
            THEN array_to_string(regexp_extract_all(lower(digits), '..'), ':') END AS standard_mac,
       row_count, nullif(count(standard_mac) OVER (PARTITION BY standard_mac), 0) AS spelling_num
FROM spellings"""

VISIT_AUDIT = """
WITH v AS (
    SELECT *, mac IS NOT NULL AND in_time IS NOT NULL AND out_time IS NOT NULL AND stay_time IS NOT NULL AS complete
    FROM visits),
checked AS (
    SELECT batch_no, complete, complete AND stay_time <> out_time - in_time AS mismatch,
           complete AND (stay_time < 60 OR stay_time % 120 <> 60) AS odd_stay,
           complete AND EXISTS (
               FROM v e WHERE e.complete AND e.mac = v.mac AND e.in_time < v.in_time AND v.in_time < e.out_time
           ) AS overlap
    FROM v)
SELECT batch_no, count(*) AS row_count, count(*) FILTER (NOT complete) AS null_num,
       count(*) FILTER (mismatch) AS mismatch_num, count(*) FILTER (odd_stay) AS odd_stay_num,
       count(*) FILTER (overlap) AS overlap_num,
       count(*) FILTER (complete AND NOT (mismatch OR odd_stay OR overlap)) AS clean_num
FROM checked GROUP BY batch_no"""

FLOW_COVERAGE_GAPS = f"""
WITH uncovered AS (
    SELECT time FROM {time_series("visits", "in_time", 60)} LEFT JOIN (FROM people_flow WHERE num >= 0) USING (time)
    GROUP BY time HAVING coalesce(min(num), 0) = 0),
gaps AS (
    SELECT min(time) AS first_time, max(time) AS last_time, count(*) AS minute_num
    FROM (SELECT time, time - 60 * row_number() OVER (ORDER BY time) AS run FROM uncovered) GROUP BY run)
SELECT first_time, last_time, minute_num, count(*) AS visit_num
FROM gaps JOIN visits ON in_time BETWEEN first_time AND last_time + 60 GROUP BY ALL"""

_PROBE_LOG = f"""(
    FROM {parse_json_lines("detection_lines", "time", "rssi", strings=("mac", "probe"))}
    WHERE mac IS NOT NULL AND time IS NOT NULL)"""

PROBE_ACTIVITY = f"""
SELECT probe, {day("time")} AS day_start, count(*) AS sighting_num, count(DISTINCT mac) AS device_num,
       count(DISTINCT {floor_time("time", 3600)}) AS hour_num, avg(rssi) AS avg_rssi
FROM {_PROBE_LOG} GROUP BY probe, day_start"""

LOG_CLOCK_FAULTS = f"""
SELECT file_name, count(*) AS sighting_num, count(*) FILTER (time < 1e9) AS unset_num,
       count(*) FILTER (time >= 1e12) AS millisecond_num,
       min(time) FILTER (time >= 1e9 AND time < 1e12) AS first_time,
       max(time) FILTER (time >= 1e9 AND time < 1e12) AS last_time
FROM {_PROBE_LOG} GROUP BY file_name"""
