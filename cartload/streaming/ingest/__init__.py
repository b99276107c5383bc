"""Jobs that ingest raw logs and change feeds and store them for downstream consumers."""
