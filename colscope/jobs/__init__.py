"""Batch jobs that apply operators and write the resulting tables to an output directory.

Every job is idempotent: retrying after a failure or rerunning it does not duplicate data.
"""
