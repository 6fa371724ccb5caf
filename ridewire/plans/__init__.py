"""Multi-step batch jobs: ingest, rebuild, incremental refresh and the daily run."""
