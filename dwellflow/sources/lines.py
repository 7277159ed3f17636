"""Reading, parsing and validation of JSON Lines inputs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellflow.functions.strict_json import parse_json_fields
from dwellflow.sources import schemas
from dwellflow.sources.location import Location

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"


@dataclass(frozen=True)
class LineFormat:
    """Schema and validation rules for a JSON Lines input.

    A line is valid if it is a JSON object that has the ``required`` fields with their declared
    types, and none of the ``counts`` fields is negative. When reading a directory, only files that
    end in ``suffix`` are included.
    """

    schema: StructType
    required: tuple[str, ...]
    counts: tuple[str, ...] = ()
    suffix: str = ""

    def narrowed(self, *optional_fields: str) -> LineFormat:
        """Return a copy pruned to the validated fields plus ``optional_fields``. It accepts the same lines."""
        selected_fields = [
            field
            for field in self.schema
            if field.name in (*self.required, *self.counts, *optional_fields)
        ]
        return replace(self, schema=StructType(selected_fields))

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read and parse the files at ``location``."""
        return self.parse(read_lines(spark, location, self.suffix))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields and a ``status`` column: ok, blank, malformed or ``bad_<field>``."""
        is_blank = F.btrim("line", F.lit(" \t")) == ""
        status = F.when(
            ~F.col("is_object"), F.when(is_blank, BLANK).otherwise(MALFORMED)
        )
        for name in self.required:
            status = status.when(F.col(name).isNull(), f"bad_{name}")
        for name in self.counts:
            status = status.when(F.col(name) < 0, f"bad_{name}")
        return (
            parse_json_fields(lines, self.schema)
            .withColumn("status", status.otherwise(OK))
            .drop("is_object")
        )


SIGHTING_LINES = LineFormat(schemas.SIGHTING, required=("mac", "time"))
PROBE_LINES = replace(SIGHTING_LINES, schema=schemas.PROBE_SIGHTING)
VISIT_LINES = LineFormat(schemas.VISIT, required=("in_time",), suffix=".txt")
DEPARTURE_LINES = replace(VISIT_LINES, required=("in_time", "out_time"))
READING_LINES = LineFormat(schemas.READING, required=("time", "num"), counts=("num",))


def is_ok() -> Column:
    """Return a predicate that is true for lines that passed validation."""
    return F.col("status") == OK


def strip_carriage_return(col_name: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending, and alias the result as ``line``."""
    text = F.col(col_name)
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line")
    )


def read_lines(spark: SparkSession, location: str, suffix: str = "") -> DataFrame:
    """Read (file_name, line) rows from a file, a glob, or recursively from a directory's files ending in ``suffix``.

    A partition directory ``file_name=NAME`` represents a single file NAME stored as several part files. Files
    with other suffixes are pruned during listing and never opened. As usual in Spark, including streaming
    reads, files whose names start with ``_`` or ``.`` are ignored.
    """
    is_partitioned = (
        Location(spark, location).is_folder()
        and (Location(spark, location) / "file_name=*").matches_any()
    )
    raw_df = spark.read.text(
        location, lineSep="\n", recursiveFileLookup=not is_partitioned
    )
    if "file_name" in raw_df.columns:
        file_name = F.col("file_name").cast("string")
    else:
        # The name is URI percent-encoded, so escape plus signs to keep url_decode from turning them into spaces.
        file_name = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
    lines = raw_df.select(file_name.alias("file_name"), strip_carriage_return("value"))
    if suffix and Location(spark, location).is_folder():
        lines = lines.filter(F.col("file_name").endswith(suffix))
    return lines
