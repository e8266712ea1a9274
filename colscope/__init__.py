"""Exact column profiles for Spark tables.

The top-level functions cover common data exploration. The subpackages provide additional ``operators``, ``jobs``
that write tables, ``streaming`` profiles, ``learning`` models and predefined ``queries``.
"""

from colscope.jobs.report import report
from colscope.operators.missing import diagnose, missing_overview, missing_values
from colscope.operators.modes import numeric_modes, top_values, value_counts
from colscope.operators.numeric import histograms, numeric_profile, numeric_summary
from colscope.operators.outliers import outlier_rows
from colscope.operators.profile import (
    categorical_profile,
    column_counts,
    profile,
    temporal_profile,
)
from colscope.operators.quantiles import percentiles
from colscope.operators.sketches import approx_profile
from colscope.session import build_session
from colscope.sources.store import read_output

__all__ = [
    "approx_profile",
    "build_session",
    "categorical_profile",
    "column_counts",
    "diagnose",
    "histograms",
    "missing_overview",
    "missing_values",
    "numeric_modes",
    "numeric_profile",
    "numeric_summary",
    "outlier_rows",
    "percentiles",
    "profile",
    "read_output",
    "report",
    "temporal_profile",
    "top_values",
    "value_counts",
]
