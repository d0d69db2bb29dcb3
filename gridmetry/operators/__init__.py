"""DataFrame -> DataFrame operators over readings, the meter registry and the
region list.  None of them triggers a Spark job; sinks and model fits do."""
