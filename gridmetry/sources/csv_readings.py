"""Headered meter-reading CSV files with the fixed nine-column schema.

The schema is fixed, never inferred.  ``enforceSchema=false`` makes Spark
check each file's header against the schema's names, so a file whose columns
are reordered or missing fails the read instead of being bound by position.
An unparsable field becomes null (``PERMISSIVE``), which validation reports
later; ``plans.intake`` keeps the original text of such records instead.  gzip
files and any Hadoop URI scheme are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridmetry.schema import MEASURED_SCHEMA
from gridmetry.sources import csv_text

# Wall-clock timestamps with a space separator and optional microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# How readings files write them: whole seconds, as meters report on the hour.
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_readings(
    spark: SparkSession,
    path: str | list[str],
    format: str = "csv",
    schema: T.StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Typed rows of readings files.

    ``format="csv"``: headered CSV with the nine measured columns (the schema
    can be widened, e.g. with ``received_at``).  ``format="parquet"``: a
    Parquet table or folder, checked against the same columns.

    Text comes back as it was written.  Pass ``line_breaks=False`` for large
    uncompressed CSV files without line breaks inside text, so that several
    tasks can share a file.
    """
    schema = schema or MEASURED_SCHEMA
    if format == "parquet":
        from gridmetry.sources.tables import check_schema

        return check_schema(spark.read.parquet(*([path] if isinstance(path, str) else path)), schema, "readings")
    if format != "csv":
        raise ValueError("format must be 'csv' or 'parquet'")
    return (
        spark.read.schema(schema)
        .options(**csv_text.READ | {"multiLine": line_breaks})
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_readings_csv(
    df: DataFrame, path: str, compression: str = "gzip", timestamp_format: str = WRITE_TIMESTAMP_FORMAT
) -> None:
    """Write readings as headered CSV in the layout the reader expects."""
    (
        df.write.mode("overwrite")
        .options(**csv_text.WRITE)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("compression", compression)
        .csv(path)
    )
