SELECT * FROM raw_policies WHERE _loaded_at >= '2026-02-15'
