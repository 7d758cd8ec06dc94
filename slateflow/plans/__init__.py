"""End-to-end jobs (re-rank, learn, rounds) and the catalog of named queries."""
