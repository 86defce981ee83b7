"""Multi-step batch pipelines: rebuilds, strict runs, upserts and replays."""
