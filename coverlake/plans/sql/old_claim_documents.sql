SELECT * FROM raw_claim_documents WHERE _loaded_at < '2026-02-15'
