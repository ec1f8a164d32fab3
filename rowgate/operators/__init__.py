"""DataFrame-to-DataFrame operators: keyed dedup and upsert, verdict rules, checks, marts,
audits, global positions, clustering keys and seeded generation."""
