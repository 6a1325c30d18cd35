"""End-to-end plans: hourly ingest, landing load and the model build."""
