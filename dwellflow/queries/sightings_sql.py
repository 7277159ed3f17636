"""DuckDB reference SQL for the sighting reports."""

from dwellflow.queries.shared_sql import (
    DEEP_VISIT_COUNT,
    DEVICE_VISITS,
    VALID_SIGHTINGS,
    BOUNCE_COUNT,
    expand_closed_buckets,
    day,
    all_visits_sql,
    finished_visits_sql,
    assign_buckets,
    rate,
)

DEVICE_DIRECTORY = f"""
SELECT mac, min(time) AS first_time, max(time) AS last_time, count(*) AS sighting_num,
       count(DISTINCT time) AS second_num, min(time) = max(time) AS once_seen
FROM {VALID_SIGHTINGS} GROUP BY mac"""

DEVICE_TIMELINE = f"""
SELECT mac, {day("time")} AS day_start, list_sort(list(DISTINCT time)) AS times FROM {VALID_SIGHTINGS} GROUP BY ALL"""

NEXT_DETECTION = f"""
SELECT mac, time, lead(time) OVER (PARTITION BY mac ORDER BY time) AS next_time, next_time - time AS gap
FROM (SELECT DISTINCT mac, time FROM {VALID_SIGHTINGS})"""

SIGHTING_GAPS = f"""
SELECT ceil(gap / 60)::BIGINT AS gap_minutes, count(*) AS gap_num, count(DISTINCT mac) AS device_num,
       sum(count(*)) OVER (ORDER BY gap_minutes) / sum(count(*)) OVER () AS cumulative_share
FROM ({NEXT_DETECTION}) WHERE gap IS NOT NULL GROUP BY gap_minutes"""

REMAINING_DETECTIONS = f"""
SELECT mac, time, count(*) AS sighting_num,
       (sum(count(*)) OVER (PARTITION BY mac ORDER BY time DESC) - count(*))::BIGINT AS later_num
FROM {VALID_SIGHTINGS} GROUP BY mac, time"""

RESIDENT_DEVICES = f"""
WITH days AS (
    SELECT mac, count(*) AS row_count, count(DISTINCT floor(time / 3600)) AS hour_num
    FROM {VALID_SIGHTINGS} GROUP BY mac, {day("time")})
SELECT mac, count(*) FILTER (hour_num >= 5) AS long_day_num, count(*) AS day_num,
       sum(row_count)::BIGINT AS sighting_num, sum(row_count) / (SELECT count(*) FROM {VALID_SIGHTINGS}) AS sighting_share
FROM days GROUP BY mac HAVING long_day_num >= 5"""

FINISHED_VISITS = f"FROM {finished_visits_sql(VALID_SIGHTINGS)}"

VISITS_WITH_OPEN = f"""
SELECT mac, in_time, out_time, stay_time, second_num, is_open FROM {all_visits_sql(VALID_SIGHTINGS)} WHERE NOT once_seen"""

MEASURED_COME_IN_RATE = f"""
WITH v AS {finished_visits_sql(VALID_SIGHTINGS)},
arrived AS (SELECT time, count(*) AS num FROM {assign_buckets("v", "in_time", 60)} GROUP BY time)
SELECT a.time, num, count(DISTINCT mac) AS flow_num, {rate("num", "flow_num")} AS in_rate
FROM {expand_closed_buckets("arrived", 60)} a JOIN {VALID_SIGHTINGS} h ON h.time = a.instant GROUP BY a.time, num"""

SLOT_SENSITIVITY = " UNION ALL ".join(
    f"""SELECT {slot} AS slot_size, count(*) AS visit_num, count(DISTINCT mac) AS device_num, {BOUNCE_COUNT} AS jump_num,
               {DEEP_VISIT_COUNT} AS deep_num, avg(stay_time) AS avg_stay_time
        FROM {finished_visits_sql(VALID_SIGHTINGS, slot)}"""
    for slot in (60, 120, 300, 600, 1800)
)

DAILY_ENTRY_FUNNEL = f"""
WITH heard AS (SELECT {day("time")} AS day_start, count(DISTINCT mac) AS heard_num FROM {VALID_SIGHTINGS} GROUP BY ALL),
v AS (SELECT *, {day("in_time")} AS day_start FROM {all_visits_sql(VALID_SIGHTINGS)} WHERE NOT once_seen)
SELECT day_start, heard_num, count(DISTINCT mac) AS entered_num,
       count(DISTINCT mac) FILTER (stay_time > 180) AS stayed_num,
       count(DISTINCT mac) FILTER (stay_time >= 1200) AS deep_num
FROM heard LEFT JOIN v USING (day_start) GROUP BY day_start, heard_num"""

NEW_RETURNING_WITH_HISTORY = f"""
WITH fresh AS (SELECT DISTINCT mac, {day("in_time")} AS day_start FROM {finished_visits_sql(VALID_SIGHTINGS)}),
looked_up AS (
    SELECT day_start,
           EXISTS (FROM fresh e WHERE e.mac = f.mac AND e.day_start < f.day_start) AS in_log,
           EXISTS (FROM {DEVICE_VISITS} a WHERE a.mac = f.mac AND {day("a.in_time")} < f.day_start) AS in_archive
    FROM fresh f)
SELECT day_start, count(*) FILTER (NOT in_log AND NOT in_archive) AS new_num,
       count(*) FILTER (in_log OR in_archive) AS old_num,
       count(*) FILTER (in_archive AND NOT in_log) AS archive_only_num
FROM looked_up GROUP BY day_start"""
