"""DuckDB reference queries for the file-based jobs."""

from dwellflow.queries.shared_sql import (
    LOG_SIGHTINGS,
    bounce_report,
    come_in_report,
    daily_report,
    finished_visits_sql,
    assign_buckets,
    json_fields,
    parse_json_lines,
)

_VISIT_FILES = f"""(
    SELECT * FROM {parse_json_lines("visit_lines", "in_time", "out_time", "stay_time")} WHERE ends_with(file_name, '.txt'))"""

EXTRACT_VISITS_JOB = f"FROM {finished_visits_sql(LOG_SIGHTINGS)}"

DAILY_KPIS_JOB = (
    f"WITH v AS {_VISIT_FILES} {daily_report(assign_buckets('v', 'in_time', 86400))}"
)

LOAD_PEOPLE_FLOW = f"""
SELECT time, min(num) AS num, count(*) AS reading_num, count(DISTINCT num) > 1 AS conflicting
FROM {parse_json_lines("flow_lines", "time", "num")} WHERE time IS NOT NULL AND num >= 0 GROUP BY time"""

COME_IN_RATE_JOB = f"WITH v AS {_VISIT_FILES} {come_in_report('v', parse_json_lines('flow_lines', 'time', 'num'))}"

BOUNCE_RATE_JOB = (
    f"WITH v AS {_VISIT_FILES} {bounce_report(assign_buckets('v', 'in_time', 300))}"
)

DEPARTURES_JOB = f"""
WITH v AS (SELECT * FROM {_VISIT_FILES} WHERE in_time IS NOT NULL AND out_time IS NOT NULL),
bounds AS (SELECT first(out_time ORDER BY in_time, out_time), last(out_time ORDER BY in_time, out_time) FROM v)
SELECT time, count(*) AS num FROM {assign_buckets("v", "out_time", 300, "bounds")} GROUP BY time"""

PEOPLE_FLOW_JOB = f"""
WITH logged AS {LOG_SIGHTINGS}, heard AS (SELECT mac, time AS heard_at FROM logged),
bounds AS MATERIALIZED (SELECT min(in_time), max(in_time) FROM {finished_visits_sql("logged")})
SELECT time, count(DISTINCT mac) AS num FROM {assign_buckets("heard", "heard_at", 60, "bounds")} GROUP BY time"""

LOG_TO_REPORTS_JOB = f"WITH v AS {finished_visits_sql(LOG_SIGHTINGS)} {daily_report(assign_buckets('v', 'in_time', 86400))}"

LOAD_DETECTION_LOG = rf"""
SELECT line_id, mac, time,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank' WHEN NOT is_object THEN 'malformed'
            WHEN mac IS NULL THEN 'bad_mac' WHEN time IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM {parse_json_lines("detection_lines", "time")}"""

LOAD_VISIT_FILES = f"""
SELECT file_name, count(*) AS line_num, count(*) FILTER (NOT is_object) AS malformed_num,
       count(*) FILTER (is_object AND in_time IS NULL) AS no_time_num, count(in_time) AS visit_num,
       count(in_time) FILTER (mac IS NULL OR out_time IS NULL OR stay_time IS NULL) AS partial_num,
       min(in_time) AS first_in, max(in_time) AS last_in
FROM {_VISIT_FILES} GROUP BY file_name"""

LOG_SCHEMA_PROFILE = " UNION ALL ".join(
    f"SELECT '{table_name}' AS source, member, kind, count(*) AS line_num FROM {json_fields(table_name)} GROUP BY ALL"
    for table_name in ("detection_lines", "visit_lines", "flow_lines")
)
