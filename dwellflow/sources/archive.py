"""Reader for a venue's archive, a directory with one Parquet table per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.sources import schemas

TABLE_SCHEMAS = {
    "detections": schemas.DELIVERED_SIGHTING,
    "visits": schemas.DELIVERED_VISIT,
    "people_flow": schemas.READING,
    "probe_sightings": schemas.DELIVERED_FRAME,
    "detection_lines": schemas.ARCHIVED_LINE,
    "visit_lines": schemas.ARCHIVED_LINE,
    "flow_lines": schemas.ARCHIVED_LINE,
}


def read_table(spark: SparkSession, archive_path: str, table_name: str) -> DataFrame:
    """Read ``<archive_path>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{archive_path}/{table_name}.parquet"
    )
