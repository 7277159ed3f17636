"""DuckDB SQL fragments shared by the reference queries.

The SQL implements the business rules literally, using range joins and recursive CTEs, and shares no
optimizations with the Spark plans. It is intended for small datasets.
"""

VALID_SIGHTINGS = (
    "(SELECT * FROM detections WHERE mac IS NOT NULL AND time IS NOT NULL)"
)
WATERMARKS = f"""(
    SELECT batch_no, (SELECT max(time) FROM {VALID_SIGHTINGS} h WHERE h.batch_no < d.batch_no) AS mark
    FROM (SELECT DISTINCT batch_no FROM detections) d)"""
ARRIVALS = "(SELECT * FROM visits WHERE in_time IS NOT NULL)"
DEVICE_VISITS = """(
    SELECT mac, in_time, max(stay_time) AS stay_time FROM visits
    WHERE mac IS NOT NULL AND in_time IS NOT NULL AND stay_time > 0 GROUP BY ALL)"""
VISIT_INTERVALS = "(SELECT mac, in_time, out_time FROM visits WHERE mac IS NOT NULL AND out_time > in_time)"

# DuckDB's parser accepts NaN, Infinity and trailing commas, which are invalid JSON, so reject them explicitly.
IS_OBJECT = r"""CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(
    regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') ELSE false END"""


def floor_time(time_expr: str, step: int, origin: int = 0) -> str:
    """Return SQL that rounds ``time_expr`` down to ``origin`` plus a multiple of ``step``."""
    return f"({time_expr} - (({time_expr} - {origin}) % {step} + {step}) % {step})"


def day(time_expr: str) -> str:
    """Return SQL that truncates ``time_expr`` to the start of the UTC day."""
    return floor_time(time_expr, 86400)


def week(time_expr: str) -> str:
    """Return SQL that truncates ``time_expr`` to the start of the week (Monday)."""
    return floor_time(time_expr, 604800, origin=345600)


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, rounded half-up to two decimals."""
    return f"((200 * ({numerator})::HUGEINT + {denominator}) // nullif(2 * ({denominator})::HUGEINT, 0))::DOUBLE / 100"


def time_series(relation: str, time_expr: str, step: int) -> str:
    """Return a subquery whose ``time`` steps from the minimum to the maximum ``time_expr`` in ``relation``."""
    return f"(SELECT unnest(generate_series(min({time_expr}), max({time_expr}), {step})) AS time FROM {relation})"


def json_fields(lines: str) -> str:
    """Return a subquery of (line_id, member, kind, text) per top-level JSON key, keeping the last duplicate."""
    return f"""(
    SELECT line_id, member, value ->> '$' AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS kind
    FROM (SELECT line_id, unnest(json_keys(line)) AS member, unnest(json_type(line, '$.*')) AS kind,
                 unnest(json_extract(line, '$.*')) AS value, unnest(range(len(json_keys(line)))) AS place
          FROM (SELECT line_id, CASE WHEN {IS_OBJECT} THEN line END AS line FROM {lines}))
    QUALIFY place = max(place) OVER (PARTITION BY line_id, member))"""


def parse_json_lines(
    lines: str, *integers: str, strings: tuple[str, ...] = ("mac",)
) -> str:
    """Return a subquery that adds ``is_object`` and the named integer and string JSON fields to ``lines``."""
    columns = [
        f"max(text) FILTER (member = '{name}' AND kind = 'string') AS {name}"
        for name in strings
    ]
    columns += [
        f"max(text) FILTER (member = '{name}' AND kind = 'integer')::BIGINT AS {name}"
        for name in integers
    ]
    return f"""(
    SELECT *, {IS_OBJECT} AS is_object FROM {lines}
    LEFT JOIN (SELECT line_id, {", ".join(columns)} FROM {json_fields(lines)} GROUP BY line_id) USING (line_id))"""


def all_visits_sql(sightings: str, slot: int = 120) -> str:
    """Return a subquery that sessionizes ``sightings`` into visits, including open ones.

    A recursive CTE processes each device's gaps between sightings in time order.
    """
    return f"""(
    WITH RECURSIVE
    instants AS (SELECT DISTINCT mac, time FROM {sightings}),
    pauses AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY mac ORDER BY time) AS place
        FROM (SELECT *, lag(time) OVER (PARTITION BY mac ORDER BY time) AS previous FROM instants)
        WHERE previous IS NULL OR time - previous > {slot}),
    walk AS (
        SELECT mac, place, time AS in_time FROM pauses WHERE place = 1
        UNION ALL
        SELECT p.mac, p.place,
               CASE WHEN ceil((time - in_time) / {slot}) - ceil((previous - in_time) / {slot}) >= 2
                    THEN time ELSE in_time END
        FROM walk w JOIN pauses p ON p.mac = w.mac AND p.place = w.place + 1)
    SELECT i.mac, in_time, {slot} * ceil((max(time) - in_time) / {slot})::BIGINT + {slot // 2} AS stay_time,
           in_time + stay_time AS out_time, count(*) AS second_num,
           in_time = max(in_time) OVER (PARTITION BY i.mac) AS is_open,
           sum(count(*)) OVER (PARTITION BY i.mac) = 1 AS once_seen
    FROM instants i ASOF JOIN (SELECT DISTINCT mac, in_time FROM walk) w ON i.mac = w.mac AND time >= in_time
    GROUP BY i.mac, in_time)"""


def finished_visits_sql(sightings: str, slot: int = 120) -> str:
    """Return a subquery of the visits in ``sightings``, excluding each device's last (open) visit."""
    return f"(SELECT mac, in_time, out_time, stay_time FROM {all_visits_sql(sightings, slot)} WHERE NOT is_open)"


BOUNCE_COUNT = "count(*) FILTER (stay_time <= 180)"
DEEP_VISIT_COUNT = "count(*) FILTER (stay_time >= 1200)"


def daily_report(bucketed_visits: str) -> str:
    """Return the daily report query for visits whose ``time`` is their day; a null in_time is not a visit."""
    return f"""
    SELECT time, {rate(BOUNCE_COUNT, "count(in_time)")} AS jump_out_rate, {rate(DEEP_VISIT_COUNT, "count(in_time)")} AS deep_in_rate,
           avg(stay_time) AS avg_stay_time,
           count(DISTINCT mac) FILTER (stay_time > 0 AND time = first_day) AS new_num,
           count(DISTINCT mac) FILTER (stay_time > 0 AND time > first_day) AS old_num,
           count(in_time) AS customer_num
    FROM (SELECT *, min(time) FILTER (stay_time > 0) OVER (PARTITION BY mac) AS first_day FROM {bucketed_visits})
    GROUP BY time"""


def expand_closed_buckets(buckets: str, step: int) -> str:
    """Return a subquery that explodes each bucket into one row per ``instant`` in ``[time, time + step]``."""
    return f"(SELECT *, unnest(generate_series(time, time + {step})) AS instant FROM {buckets})"


def assign_buckets(
    relation: str, time_col: str, step: int, bounds: str | None = None
) -> str:
    """Return a subquery with one copy of each row per closed bucket that contains its ``time_col``.

    The bucket start is added as ``time``. ``bounds`` gives the first bucket start and the latest
    allowed one, and defaults to the minimum and maximum ``time_col`` in ``relation``.
    """
    bounds = bounds or f"(SELECT min({time_col}), max({time_col}) FROM {relation})"
    lower, upper = (
        f"(SELECT {bound_col} FROM {bounds} b(lo, hi))" for bound_col in ("lo", "hi")
    )
    return f"""(
    FROM (SELECT *, {lower} + {step} * (({time_col} - {lower}) // {step} + unnest([-1, 0, 1])) AS time FROM {relation})
    WHERE time BETWEEN {lower} AND {upper} AND {time_col} BETWEEN time AND time + {step})"""


def bounce_report(bucketed_visits: str) -> str:
    """Return the bounce report query for visits whose ``time`` is their bucket start."""
    return f"""
    SELECT time, {rate(BOUNCE_COUNT, "count(*)")} AS jump_rate, {BOUNCE_COUNT} AS jump_num, count(*) AS visit_num
    FROM {bucketed_visits} GROUP BY time"""


def come_in_report(visits: str, people_flow: str) -> str:
    """Return a query for arrivals per closed one-minute bucket, divided by the minimum valid reading at its start."""
    return f"""
    SELECT time, num, {rate("num", "flow_num")} AS in_rate
    FROM (SELECT time, count(*) AS num FROM {assign_buckets(visits, "in_time", 60)} GROUP BY time)
    LEFT JOIN (SELECT time, min(num) AS flow_num FROM {people_flow} WHERE num >= 0 GROUP BY time) USING (time)"""


LOG_SIGHTINGS = f"(SELECT mac, time FROM {parse_json_lines('detection_lines', 'time')} WHERE mac IS NOT NULL AND time IS NOT NULL)"
