"""DuckDB reference SQL for the final stored output of the incremental and streaming jobs."""

from dwellflow.queries.shared_sql import (
    ARRIVALS,
    VALID_SIGHTINGS,
    LOG_SIGHTINGS,
    WATERMARKS,
    bounce_report,
    expand_closed_buckets,
    daily_report,
    day,
    finished_visits_sql,
    floor_time,
    rate,
)

_KEYED_VISITS = "(SELECT * FROM visits WHERE mac IS NOT NULL AND in_time IS NOT NULL)"
_ON_TIME_SIGHTINGS = f"(SELECT mac, time FROM {VALID_SIGHTINGS} JOIN {WATERMARKS} USING (batch_no) WHERE mark IS NULL OR mark - time <= 3600)"

UPSERT_VISITS = f"""
SELECT mac, in_time, out_time, stay_time, batch_no, min(batch_no) OVER (PARTITION BY mac, in_time) AS first_batch
FROM {_KEYED_VISITS}
QUALIFY row_number() OVER (
    PARTITION BY mac, in_time ORDER BY batch_no DESC, out_time DESC NULLS LAST, stay_time DESC NULLS LAST) = 1"""

INCREMENTAL_VISIT_EXTRACTION = f"FROM {finished_visits_sql(VALID_SIGHTINGS)}"

INCREMENTAL_DAILY_KPIS = daily_report(
    f"""(
    SELECT *, {day("in_time")} AS time FROM {_KEYED_VISITS}
    QUALIFY row_number() OVER (PARTITION BY mac, in_time ORDER BY batch_no DESC, stay_time DESC NULLS LAST) = 1)"""
)

STREAM_LOG_INGEST = f"SELECT DISTINCT mac, time FROM {LOG_SIGHTINGS}"

STREAM_VISITS = f"FROM {finished_visits_sql(_ON_TIME_SIGHTINGS)}"

STREAM_PEOPLE_FLOW = f"""
SELECT heard_in + delay AS time, count(DISTINCT mac) FILTER (delay = 0) AS num, count(DISTINCT mac) AS recent_num
FROM (SELECT mac, {floor_time("time", 60)} AS heard_in, unnest([0, 60, 120, 180, 240]) AS delay FROM {_ON_TIME_SIGHTINGS})
GROUP BY heard_in + delay"""

STREAM_BOUNCE_RATE = bounce_report(
    f"(SELECT *, {floor_time('in_time', 300)} AS time FROM {ARRIVALS})"
)

STREAM_COME_IN_RATE = f"""
WITH readings AS (SELECT time, min(num) AS flow_num FROM people_flow WHERE num >= 0 GROUP BY time)
SELECT time, count(*) AS num, flow_num, {rate("count(*)", "flow_num")} AS in_rate
FROM {expand_closed_buckets("readings", 60)} JOIN visits ON in_time = instant GROUP BY time, flow_num"""

STREAM_ARRIVALS_DEPARTURES = f"""
WITH v AS (SELECT in_time, out_time FROM visits WHERE out_time >= in_time),
buckets AS (SELECT {floor_time("in_time", 300)} AS time FROM v UNION SELECT {floor_time("out_time", 300)} FROM v)
SELECT time, count(*) FILTER (in_time >= time) AS in_num, count(*) FILTER (out_time < time + 300) AS out_num,
       count(*) FILTER (out_time >= time + 300) AS inside_num
FROM buckets JOIN v ON in_time < time + 300 AND out_time >= time GROUP BY time"""

STREAM_NEW_RETURNING = f"""
WITH announced AS (
    SELECT mac, {day("in_time")} AS day_start, min(batch_no) AS batch_no FROM {_KEYED_VISITS} WHERE stay_time > 0 GROUP BY ALL)
SELECT *, NOT EXISTS (
    FROM announced e WHERE e.mac = a.mac AND e.day_start < a.day_start AND e.batch_no <= a.batch_no) AS is_new
FROM announced a"""
