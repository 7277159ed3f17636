"""SQL views over the inputs for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.sources.archive import read_table

_OVERVIEW_SQL = """
SELECT 'data' AS view_name, count(*) AS row_count, count_if(time IS NULL) AS no_time_num,
       min(time) AS first_time, max(time) AS last_time, count(DISTINCT mac) AS device_num
FROM data
UNION ALL
SELECT 'visit', count(*), count_if(in_time IS NULL), min(in_time), max(in_time), count(DISTINCT mac)
FROM visit
UNION ALL
SELECT 'people_flow', count(*), count_if(time IS NULL), min(time), max(time), NULL
FROM people_flow
"""


def register_views(
    detections: DataFrame,
    visits: DataFrame,
    people_flow: DataFrame,
    across_sessions: bool = False,
) -> None:
    """Create or replace the temp views ``data``, ``visit`` and ``people_flow``.

    With ``across_sessions``, also register them under ``global_temp`` for the application's other sessions.
    """
    for name, df in {
        "data": detections,
        "visit": visits,
        "people_flow": people_flow,
    }.items():
        df.createOrReplaceTempView(name)
        if across_sessions:
            df.createOrReplaceGlobalTempView(name)


def register_archive_views(spark: SparkSession, archive_path: str) -> None:
    """Register an archive's tables as views using ``register_views``."""
    register_views(
        *(
            read_table(spark, archive_path, name)
            for name in ("detections", "visits", "people_flow")
        )
    )


def views_overview(spark: SparkSession) -> DataFrame:
    """Return the row count, time range and distinct device count of each registered view."""
    return spark.sql(_OVERVIEW_SQL)
