"""End-to-end batch jobs: ingest and land readings, build the reports, fit the
peak model, and export every output."""
