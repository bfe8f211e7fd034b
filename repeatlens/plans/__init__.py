"""Multi-step jobs: incremental ingest, upserts and the full report run."""
