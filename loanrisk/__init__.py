"""Loan-default risk analytics as Spark DataFrame jobs.

The package folds loan applications and their repayment histories into one
feature row per client, evaluates and calibrates classifiers, validates and
scores applicants in batch or as a stream, and monitors data quality, drift
and service logs.  Every operator takes and returns DataFrames so that
Catalyst plans the whole job; only bounded summaries (vocabularies, model
parameters, thresholds) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
