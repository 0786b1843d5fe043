"""Audits of source data quality, rows rejected by validation rules, and load health."""
