"""Latest-version resolution and upserts of readings.

Head-end systems resend readings: gateway retries repeat a row verbatim, and a
corrected value is resent later with a later ``received_at``.  The valid
version of a reading (one meter, one hour) is the one received last; rows tied
on ``received_at`` are identical copies.

Resolution keeps ``row_number() = 1`` over the reading key ordered by
arrival.  Spark plans that filter as a ``WindowGroupLimit`` on both sides of
the shuffle, so copies that sit in the same input partition collapse
map-side, and a key never holds more than its few versions, whatever the
skew of regions or meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetry.schema import READING_KEY


def latest_versions(
    readings: DataFrame,
    key: list[str] | None = None,
    order_col: str = "received_at",
) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, all columns unchanged."""
    key = key or READING_KEY
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    ranked = readings.withColumn("_version", F.row_number().over(w))
    return ranked.filter(F.col("_version") == 1).drop("_version")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Readings reduced to the latest version of each (meter_id, timestamp)."""
    return latest_versions(readings)


def upsert_readings(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a table of latest versions, latest arrival winning.

    A batch row replaces the base row of its key when it was received later;
    new keys are inserted and identical repeats collapse.  Applying the same
    batch twice gives the same table.
    """
    return latest_versions(base.unionByName(batch.select(*base.columns)))
