"""DuckDB reference queries for the loyalty and companion reports."""

from dwellflow.queries.shared_sql import (
    DEEP_VISIT_COUNT,
    DEVICE_VISITS,
    VISIT_INTERVALS,
    BOUNCE_COUNT,
    day,
    rate,
    time_series,
    week,
)

_DEVICE_DAYS = (
    f"(SELECT DISTINCT mac, {day('in_time')} // 86400 AS day_no FROM {DEVICE_VISITS})"
)
_DEVICE_WEEKS = f"""(
    SELECT DISTINCT mac, {week("in_time")} AS week_start, min(week_start) OVER (PARTITION BY mac) AS cohort_week
    FROM {DEVICE_VISITS})"""

DEVICE_VISIT_PROFILE = f"""
SELECT mac, min(in_time) AS first_in, max(in_time) AS last_in, count(*) AS visit_num, count(DISTINCT day_no) AS day_num,
       {BOUNCE_COUNT} AS jump_num, {DEEP_VISIT_COUNT} AS deep_num, sum(stay_time)::BIGINT AS total_stay,
       max(max(day_no)) OVER () - max(day_no) AS idle_days
FROM (SELECT *, {day("in_time")} // 86400 AS day_no FROM {DEVICE_VISITS}) GROUP BY mac"""

RETURN_GAPS = f"""
SELECT gap_days, count(*) AS return_num, count(DISTINCT mac) AS device_num
FROM (SELECT mac, day_no - lag(day_no) OVER (PARTITION BY mac ORDER BY day_no) AS gap_days FROM {_DEVICE_DAYS})
WHERE gap_days IS NOT NULL GROUP BY gap_days"""

FIRST_VERSUS_REPEAT_VISITS = f"""
SELECT {week("in_time")} AS week_start, is_first, count(*) AS visit_num, {rate(BOUNCE_COUNT, "count(*)")} AS jump_rate,
       {rate(DEEP_VISIT_COUNT, "count(*)")} AS deep_rate, avg(stay_time) AS avg_stay_time
FROM (SELECT *, in_time = min(in_time) OVER (PARTITION BY mac) AS is_first FROM {DEVICE_VISITS})
GROUP BY week_start, is_first"""

WEEKLY_COHORT_RETENTION = f"""
WITH active AS {_DEVICE_WEEKS},
cohorts AS (SELECT cohort_week, count(DISTINCT mac) AS cohort_num FROM active GROUP BY cohort_week)
SELECT c.cohort_week, (time - c.cohort_week) // 604800 AS weeks_later, cohort_num, count(mac) AS active_num,
       count(mac) / cohort_num AS retention
FROM cohorts c JOIN {time_series("active", "week_start", 604800)} ON time >= c.cohort_week
LEFT JOIN active a ON a.cohort_week = c.cohort_week AND a.week_start = time
GROUP BY c.cohort_week, time, cohort_num"""

WEEKLY_DEVICE_LIFECYCLE = f"""
WITH active AS {_DEVICE_WEEKS},
states AS (
    SELECT time, bool_or(week_start = time) AS now, bool_or(week_start = time - 604800) AS last_week,
           bool_or(week_start < time) AS earlier
    FROM {time_series("active", "week_start", 604800)} JOIN active ON week_start <= time GROUP BY time, mac)
SELECT time AS week_start, count(*) FILTER (now AND NOT earlier) AS new_num,
       count(*) FILTER (now AND last_week) AS retained_num,
       count(*) FILTER (now AND earlier AND NOT last_week) AS revived_num,
       count(*) FILTER (last_week AND NOT now) AS lapsed_num
FROM states GROUP BY time"""

WEEKLY_TOP_DEVICES = f"""
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY day_num DESC, visit_num DESC, mac)::INT AS place,
       mac, day_num, visit_num, total_stay
FROM (SELECT {week("in_time")} AS week_start, mac, count(DISTINCT {day("in_time")}) AS day_num, count(*) AS visit_num,
             sum(stay_time)::BIGINT AS total_stay
      FROM {DEVICE_VISITS} GROUP BY week_start, mac)
QUALIFY place <= 20"""

RETURN_CURVE = f"""
WITH devices AS (
    SELECT list(day_no ORDER BY day_no) AS visited, max(max(day_no)) OVER () AS last_day
    FROM {_DEVICE_DAYS} GROUP BY mac),
waits AS (SELECT len(visited) > 1 AS returned, coalesce(visited[2], last_day) - visited[1] AS wait FROM devices),
counts AS (
    SELECT wait_days, count(*) AS waiting_num, count(*) FILTER (returned AND wait = wait_days) AS return_num
    FROM (SELECT *, unnest(generate_series(1, wait)) AS wait_days FROM waits) GROUP BY wait_days)
SELECT *, 1 - product(1 - return_num / waiting_num) OVER (ORDER BY wait_days) AS returned_share FROM counts"""

COMPANION_PAIRS = f"""
WITH v AS (SELECT *, count(*) OVER (PARTITION BY mac) AS visit_num FROM (SELECT DISTINCT * FROM {VISIT_INTERVALS}))
SELECT a.mac AS mac_a, b.mac AS mac_b, count(*) AS shared_num, a.visit_num AS a_num, b.visit_num AS b_num
FROM v a JOIN v b ON a.in_time = b.in_time AND a.out_time = b.out_time AND a.mac < b.mac
GROUP BY ALL HAVING shared_num >= 3 AND 2 * shared_num >= greatest(a_num, b_num)"""

COMPANION_GROUPS = f"""
WITH RECURSIVE pairs AS ({COMPANION_PAIRS}),
links AS (SELECT mac_a, mac_b FROM pairs UNION ALL SELECT mac_b, mac_a FROM pairs),
reached AS (
    SELECT mac_a AS mac, mac_a AS other FROM links
    UNION
    SELECT mac, mac_b FROM reached JOIN links ON mac_a = other)
SELECT mac, min(other) AS group_mac, count(*) AS group_size FROM reached GROUP BY mac"""

DAILY_PARTIES = f"""
SELECT {day("in_time")} AS day_start, count(*) AS visit_num,
       count(DISTINCT (coalesce(group_mac, mac), in_time, out_time)) AS party_num,
       count(DISTINCT mac) AS device_num, count(DISTINCT coalesce(group_mac, mac)) AS household_num
FROM (SELECT DISTINCT * FROM {VISIT_INTERVALS}) LEFT JOIN ({COMPANION_GROUPS}) USING (mac) GROUP BY day_start"""
