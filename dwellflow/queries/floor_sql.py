"""DuckDB reference queries for the zone movement reports in ``floor``."""

from dwellflow.queries.shared_sql import day, all_visits_sql

_STRONGEST_ZONES = """(
    SELECT mac, time, first(probe ORDER BY rssi DESC NULLS LAST, probe) AS zone FROM probe_sightings
    WHERE mac IS NOT NULL AND time IS NOT NULL AND probe IS NOT NULL GROUP BY mac, time)"""
_ZONE_STEPS = f"""(
    SELECT z.*, in_time, out_time, lag(zone) OVER visit AS from_zone, time - lag(time) OVER visit AS gap
    FROM {_STRONGEST_ZONES} z ASOF JOIN {all_visits_sql(_STRONGEST_ZONES)} v ON z.mac = v.mac AND time >= in_time
    WINDOW visit AS (PARTITION BY z.mac, in_time ORDER BY time))"""

ZONE_TRANSITIONS = f"""
SELECT from_zone, zone AS to_zone, count(*) AS move_num, count(DISTINCT mac) AS device_num, avg(gap) AS avg_gap,
       count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS share
FROM {_ZONE_STEPS} WHERE zone <> from_zone GROUP BY from_zone, zone"""

ZONE_DWELL_JOB = f"""
SELECT {day("time")} AS day_start, zone, count(*) AS stop_num, count(DISTINCT mac) AS device_num,
       count(*) FILTER (from_zone IS NULL) AS entry_num, count(*) FILTER (next_start IS NULL) AS exit_num,
       sum(coalesce(next_start, out_time) - time)::BIGINT AS dwell_time
FROM (SELECT *, lead(time) OVER (PARTITION BY mac, in_time ORDER BY time) AS next_start
      FROM {_ZONE_STEPS} WHERE zone IS DISTINCT FROM from_zone)
GROUP BY day_start, zone"""
