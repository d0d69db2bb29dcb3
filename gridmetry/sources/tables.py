"""Readers of the input tables stored as Parquet.

Readers apply the expected schema's column order and fail early when a
column is missing or has another type, instead of letting a bad file flow
into every report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridmetry.schema import GRID_REGIONS_SCHEMA, METERS_SCHEMA, READINGS_SCHEMA, WEATHER_SCHEMA


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def _compatible(expected: T.DataType, found: T.DataType) -> bool:
    if expected == found:
        return True
    # Zone-less wall-clock readings may arrive as zone-aware timestamps.
    ts = (T.TimestampNTZType, T.TimestampType)
    return isinstance(expected, ts) and isinstance(found, ts)


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the schema's columns in order; raise SchemaMismatch when one is
    missing or mistyped."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif not _compatible(f.dataType, found[f.name]):
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    out = df.select(*[f.name for f in schema.fields])
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType) and isinstance(found[f.name], T.TimestampType):
            out = out.withColumn(f.name, out[f.name].cast(T.TimestampNTZType()))
    return out


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read a Parquet table and check it against ``schema``."""
    return check_schema(spark.read.parquet(path), schema, what)


def table_path(table_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``table_dir``."""
    return os.path.join(table_dir, f"{name}.parquet")


def readings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "readings"), READINGS_SCHEMA, "readings")


def meters_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "meters"), METERS_SCHEMA, "meters")


def grid_regions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "grid_regions"), GRID_REGIONS_SCHEMA, "grid_regions")


def weather_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "weather"), WEATHER_SCHEMA, "weather")
