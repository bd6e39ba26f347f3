"""Analytics on the fight table: data quality checks, career stats, reports, ratings and models."""
