"""Data assertions, source freshness checks and mart audits."""
