"""Farehouse: a PySpark lakehouse for monthly taxi-trip files.

Raw files land in bronze, are cleaned into silver and quarantine, and are modelled as a star schema
that feeds reports, audits and analytics. `plans.monthly.run_month` is the main entry point.
"""
