"""DuckDB reference SQL for the footfall reports."""

from dwellflow.queries.shared_sql import (
    ARRIVALS,
    DEEP_VISIT_COUNT,
    DEVICE_VISITS,
    VISIT_INTERVALS,
    BOUNCE_COUNT,
    bounce_report,
    come_in_report,
    daily_report,
    day,
    floor_time,
    assign_buckets,
    rate,
    time_series,
)

_ARRIVAL_DATE = "make_timestamp(in_time * 1000000)"

DAILY_KPIS_ALL_DAYS = daily_report(
    f"{time_series('visits', 'in_time', 86400)} LEFT JOIN visits ON in_time BETWEEN time AND time + 86400"
)

CUMULATIVE_DEVICES = f"""
SELECT time, count(DISTINCT mac) FILTER (in_time >= time) AS device_num, count(DISTINCT mac) AS total_num
FROM {time_series("visits", "in_time", 86400)} LEFT JOIN (FROM visits WHERE stay_time > 0) ON in_time <= time + 86400
GROUP BY time"""

ARCHIVED_COME_IN_RATE = come_in_report("visits", "people_flow")

ARCHIVED_BOUNCE_RATE = bounce_report(assign_buckets("visits", "in_time", 300))

DEPARTURES_ALL_VISITS = f"SELECT time, count(*) AS num FROM {assign_buckets('visits', 'out_time', 300)} GROUP BY time"

CALENDAR_KPI_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, epoch(date_trunc('{grain}', {_ARRIVAL_DATE}))::BIGINT AS period_start,
               count(*) AS visit_num, {BOUNCE_COUNT} AS jump_num, {DEEP_VISIT_COUNT} AS deep_num, avg(stay_time) AS avg_stay_time,
               count(DISTINCT mac) FILTER (stay_time > 0) AS device_num
        FROM {ARRIVALS} GROUP BY period_start"""
    for grain in ("hour", "day", "week", "month")
)

TRAILING_PERIOD_KPIS = " UNION ALL ".join(
    f"""SELECT day_start, {span_days} AS span_days, count(*) FILTER (age < {span_days}) AS visit_num,
               count(DISTINCT mac) FILTER (age < {span_days} AND stay_time > 0) AS device_num,
               count(*) FILTER (age >= {span_days} AND age < 2 * {span_days}) AS previous_visit_num
        FROM (SELECT time AS day_start, mac, stay_time, (time - {day("in_time")}) // 86400 AS age
              FROM {time_series("visits", day("in_time"), 86400)} JOIN visits ON in_time < time + 86400)
        GROUP BY day_start"""
    for span_days in (1, 7, 28)
)

DAILY_ACTIVITY_LEVELS = f"""
SELECT day_start, count(*) FILTER (idle < 7) AS active_num, count(*) FILTER (idle BETWEEN 7 AND 13) AS cooling_num,
       count(*) FILTER (idle BETWEEN 14 AND 27) AS fading_num, count(*) FILTER (idle >= 28) AS dormant_num
FROM (SELECT time AS day_start, (time - {day("max(in_time)")}) // 86400 AS idle
      FROM {time_series(DEVICE_VISITS, day("in_time"), 86400)} JOIN {DEVICE_VISITS} ON in_time < time + 86400
      GROUP BY time, mac)
GROUP BY day_start"""

WEEKDAY_HOUR_PROFILE = f"""
WITH v AS (
    SELECT stay_time, isodow({_ARRIVAL_DATE})::INT AS weekday, hour({_ARRIVAL_DATE})::INT AS hour_of_day,
           count(DISTINCT {_ARRIVAL_DATE}::DATE) OVER (PARTITION BY weekday) AS date_num
    FROM {ARRIVALS})
SELECT weekday, hour_of_day, count(*) AS visit_num, count(*) / max(date_num) AS avg_visit_num,
       {rate(BOUNCE_COUNT, "count(*)")} AS jump_rate, avg(stay_time) AS avg_stay_time
FROM v GROUP BY weekday, hour_of_day"""

UNUSUAL_HOURS = f"""
WITH hourly AS (
    SELECT time AS hour_start, count(in_time) AS visit_num, strftime(make_timestamp(time * 1000000), '%a %H') AS peers
    FROM {time_series("visits", floor_time("in_time", 3600), 3600)} LEFT JOIN visits ON {floor_time("in_time", 3600)} = time
    GROUP BY time),
usual AS (SELECT *, median(visit_num) OVER (PARTITION BY peers) AS usual_num FROM hourly)
SELECT hour_start, visit_num, usual_num, median(abs(visit_num - usual_num)) OVER (PARTITION BY peers) AS spread,
       abs(visit_num - usual_num) > 5 * greatest(spread, 1) AS is_unusual
FROM usual"""

DAILY_KPIS_WITHOUT_RESIDENTS = f"""
WITH marked AS (
    SELECT {day("in_time")} AS day_start, stay_time AS any_stay,
           mac IS NOT NULL
               AND count(DISTINCT day_start) FILTER (stay_time >= 14400) OVER (PARTITION BY mac) >= 5 AS resident
    FROM {ARRIVALS})
SELECT day_start, count(*) FILTER (resident) AS resident_num, count(*) FILTER (NOT resident) AS customer_num,
       {rate(BOUNCE_COUNT, "customer_num")} AS jump_out_rate, {rate(DEEP_VISIT_COUNT, "customer_num")} AS deep_in_rate,
       avg(stay_time) AS avg_stay_time
FROM (SELECT *, CASE WHEN NOT resident THEN any_stay END AS stay_time FROM marked) GROUP BY day_start"""

OCCUPANCY_BY_MINUTE = f"""
SELECT time, count(DISTINCT mac) AS device_num
FROM (SELECT mac, in_time, unnest(range({floor_time("in_time", 60)}, out_time, 60)) AS time FROM {VISIT_INTERVALS})
WHERE time >= in_time GROUP BY time"""

STAY_BY_CROWDING = f"""
SELECT coalesce(o.device_num, 0) AS device_num, count(*) AS visit_num, {rate(BOUNCE_COUNT, "count(*)")} AS jump_rate,
       {rate(DEEP_VISIT_COUNT, "count(*)")} AS deep_rate, avg(stay_time) AS avg_stay_time
FROM {ARRIVALS} LEFT JOIN ({OCCUPANCY_BY_MINUTE}) o ON time = {floor_time("(in_time - 1)", 60)} GROUP BY 1"""

DAILY_PEAK_OCCUPANCY = f"""
WITH seconds AS (
    SELECT time, count(DISTINCT mac) AS device_num
    FROM (SELECT mac, unnest(range(in_time, out_time)) AS time FROM {VISIT_INTERVALS}) GROUP BY time)
SELECT {day("time")} AS day_start, max(device_num) AS peak_num, first(time ORDER BY device_num DESC, time) AS peak_time,
       sum(device_num)::BIGINT AS device_seconds
FROM seconds GROUP BY day_start"""

MERGE_OVERLAPPING_VISITS = f"""
WITH starts AS (
    SELECT DISTINCT mac, in_time FROM {VISIT_INTERVALS} v
    WHERE NOT EXISTS (FROM {VISIT_INTERVALS} e WHERE e.mac = v.mac AND e.in_time < v.in_time AND e.out_time >= v.in_time))
SELECT s.mac, s.in_time, max(out_time) AS out_time, max(out_time) - s.in_time AS stay_time, count(*) AS row_count
FROM {VISIT_INTERVALS} v ASOF JOIN starts s ON v.mac = s.mac AND v.in_time >= s.in_time GROUP BY s.mac, s.in_time"""

STAY_DISTRIBUTION = """
SELECT greatest(ceil(stay_time / 60), 0)::BIGINT AS stay_minutes, count(*) AS visit_num,
       count(DISTINCT mac) AS device_num,
       sum(count(*)) OVER (ORDER BY stay_minutes) / sum(count(*)) OVER () AS cumulative_share
FROM visits WHERE stay_time IS NOT NULL GROUP BY stay_minutes"""

DAILY_STAY_PERCENTILES = f"""
SELECT day_start, len(stays) AS visit_num, stays[(50 * visit_num + 99) // 100] AS p50,
       stays[(90 * visit_num + 99) // 100] AS p90, stays[(99 * visit_num + 99) // 100] AS p99
FROM (SELECT {day("in_time")} AS day_start, list(stay_time ORDER BY stay_time) AS stays
      FROM {ARRIVALS} WHERE stay_time IS NOT NULL GROUP BY day_start)"""
