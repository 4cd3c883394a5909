"""Data-quality checks: row-level violations, scalar checks, freshness, schema contracts and suites."""
