"""Contact propensity for the trailing window's dialler attempts, learned from earlier calls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import propensity as P
from contactflow.sources.tables import table

TRAIN_START = date(2026, 9, 1)
SCORE_START = date(2026, 11, 11)
SCORE_END = date(2026, 11, 26)


def contact_propensity_model(spark: SparkSession, tables_dir: str, train_start: date = TRAIN_START,
                             score_start: date = SCORE_START, score_end: date = SCORE_END) -> DataFrame:
    """p_contact per (phone, plataforma, hour) of the scored window, fitted on the calls
    from `train_start` up to `score_start`."""
    from contactflow.session import shared_dir

    shared_dir(spark)
    cells = P.cell_totals(table(spark, tables_dir, "call_log"), train_start, score_start, score_end).checkpoint()
    model = P.fit(cells.where(F.col("side") == "train"))
    return P.score(model, cells.where(F.col("side") == "score"))
