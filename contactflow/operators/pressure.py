"""Contact totals, contact-pressure ratios and last-activity dates of a base row.

Pure column arithmetic on one row: no shuffle. Sums propagate NULL (any NULL term makes
the total NULL); `greatest` skips NULL dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.settings import PRESSURE_DIVISOR

# Channels counted in the totals; WhatsApp counts in nothing.
TOTAL_CHANNELS = ("ivr", "inb", "blaster", "out", "sms")
# The attempt ratio uses contacted SMS rather than sent SMS.
RATIO_TERMS = ("ivr", "inb", "blaster", "out", "cto_sms")
LAST_ATTEMPT_DATES = ("date_last_sms", "date_last_ivr", "date_last_inb", "date_last_out", "date_last_blaster")
# SMS has no contact date, so its last send stands in for it.
LAST_CONTACT_DATES = ("date_last_sms", "date_last_cto_ivr", "date_last_cto_inb", "date_last_cto_out",
                      "date_last_cto_blaster")

PRESSURE_COLUMNS = ("trx", "cto_trx", "no_cto_trx", "ratio_trx", "ratio_cto_trx", "date_last_trx",
                    "date_last_cto_trx")


def _sum(cols: Sequence[str]) -> Column:
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def totals(channels: Sequence[str] = TOTAL_CHANNELS) -> dict[str, Column]:
    return {
        "trx": _sum(list(channels)),
        "cto_trx": _sum([f"cto_{c}" for c in channels]),
        "no_cto_trx": _sum([f"no_cto_{c}" for c in channels]),
    }


def ratio(total: Column, divisor: int = PRESSURE_DIVISOR) -> Column:
    return F.round(total / F.lit(float(divisor)), 4)


def ratios(terms: Sequence[str] = RATIO_TERMS, channels: Sequence[str] = TOTAL_CHANNELS,
           divisor: int = PRESSURE_DIVISOR) -> dict[str, Column]:
    return {
        "ratio_trx": ratio(_sum(list(terms)), divisor),
        "ratio_cto_trx": ratio(_sum([f"cto_{c}" for c in channels]), divisor),
    }


def last_activity(attempts: Sequence[str] = LAST_ATTEMPT_DATES,
                  contacts: Sequence[str] = LAST_CONTACT_DATES) -> dict[str, Column]:
    return {
        "date_last_trx": F.greatest(*[F.col(c) for c in attempts]),
        "date_last_cto_trx": F.greatest(*[F.col(c) for c in contacts]),
    }


def recompute_pressure(base: DataFrame, divisor: int = PRESSURE_DIVISOR) -> DataFrame:
    """Replace the seven total columns from the row's channel columns; old totals are ignored."""
    cols = {**totals(), **ratios(divisor=divisor), **last_activity()}
    return base.withColumns(cols)
