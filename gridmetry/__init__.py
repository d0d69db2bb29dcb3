"""gridmetry: smart-meter analytics as composable Spark DataFrame operators.

Hourly interval readings from household meters are validated, de-duplicated
to their latest version, split into clean and quarantined rows, enriched with
calendar and weather features, and rolled up into regional and grid-wide load
reports, daily peaks, rolling trends and a peak-demand regression.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst sees one declarative plan from scan to sink.
"""

__version__ = "0.1.0"
