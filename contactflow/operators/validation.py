"""Row checks with reasons, and quarantine splits.

A check is a named boolean column; a row's reasons are the names of the checks it fails,
sorted. Rows without reasons pass; the others are quarantined in full with their reasons.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reasons(checks: Mapping[str, Column]) -> Column:
    """Sorted names of the failed checks (a NULL check result counts as passed)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(checks.items())]
    return F.array_compact(F.array(*flagged))


def with_reasons(df: DataFrame, checks: Mapping[str, Column], name: str = "reasons") -> DataFrame:
    return df.withColumn(name, reasons(checks))


def split_valid(checked: DataFrame, name: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reasons column, quarantined rows with it)."""
    bad = F.size(F.col(name)) > 0
    return checked.where(~bad).drop(name), checked.where(bad)
