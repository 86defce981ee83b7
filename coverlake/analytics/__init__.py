"""Analytics: KPIs on the curated layer, and features and models on the gold layer."""
