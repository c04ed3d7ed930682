"""Contact propensity: the chance that a dialler attempt reaches the person.

An empirical-Bayes rate model fitted with aggregations only:

* a base rate per (plataforma, hour), shrunk toward the overall training rate with a prior
  worth `context_prior` attempts;
* a per-phone factor, observed over expected contacts in the phone's training rows (the
  expectation taken from the base rates), shrunk toward 1 with a prior worth
  `phone_prior` expected contacts;
* p = base rate x phone factor, clipped into (0, 1).

Training and scoring are groupBy/join plans: one row per context, one row per phone, so a
phone with a huge share of the calls is still one row after the map-side combine.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.dates import ntz


@dataclass(frozen=True)
class PropensityModel:
    p0: float            # overall training contact rate
    contexts: DataFrame  # plataforma, hour, rate
    phones: DataFrame    # phone, factor


def usable_calls(calls: DataFrame, start: date, end: date) -> DataFrame:
    """Rows in [start, end) fit for learning: known phone, platform and time, at least one
    attempt and a contact count between 0 and the attempts."""
    ts = F.col("date_last_call")
    return calls.where(
        (ts >= ntz(start)) & (ts < ntz(end)) & F.col("phone").isNotNull() & F.col("plataforma").isNotNull()
        & (F.col("calls") >= 1) & (F.col("cto_calls") >= 0) & (F.col("cto_calls") <= F.col("calls"))
    ).withColumn("hour", F.hour(ts))


def cell_totals(calls: DataFrame, train_start: date, score_start: date, score_end: date) -> DataFrame:
    """One pass over the calls: attempt and contact sums per (phone, plataforma, hour) and
    side ('train' before `score_start`, 'score' from it). The model only needs these sums,
    so training and scoring read this small table instead of the raw log twice."""
    rows = usable_calls(calls, train_start, score_end)
    side = F.when(F.col("date_last_call") < ntz(score_start), F.lit("train")).otherwise(F.lit("score"))
    return rows.groupBy("phone", "plataforma", "hour", side.alias("side")).agg(
        F.sum("calls").alias("calls"), F.sum("cto_calls").alias("cto_calls"))


def fit(training: DataFrame, context_prior: float = 50.0, phone_prior: float = 10.0) -> PropensityModel:
    """Fit on rows (or per-cell sums) with phone, plataforma, hour, calls and cto_calls."""
    # One number, fetched once and used as a literal by every later step; with no training
    # rows the model knows nothing and starts from even odds.
    rate = training.agg((F.sum("cto_calls") / F.sum("calls")).alias("p0")).first()["p0"]
    overall_rate = 0.5 if rate is None else float(rate)
    p0 = F.lit(overall_rate)
    contexts = training.groupBy("plataforma", "hour").agg(
        ((F.sum("cto_calls") + F.lit(context_prior) * p0) / (F.sum("calls") + F.lit(context_prior))).alias("rate"))
    expected = training.join(contexts, on=["plataforma", "hour"]).withColumn("expected", F.col("calls") * F.col("rate"))
    phones = expected.groupBy("phone").agg(
        ((F.sum("cto_calls") + F.lit(phone_prior)) / (F.sum("expected") + F.lit(phone_prior))).alias("factor"))
    return PropensityModel(overall_rate, contexts, phones)


def score(model: PropensityModel, rows: DataFrame, eps: float = 1e-4) -> DataFrame:
    """p_contact per (phone, plataforma, hour) of `rows`; unseen contexts use the overall
    rate and unseen phones a factor of 1."""
    keys = rows.select("phone", "plataforma", "hour").distinct()
    p0 = F.lit(model.p0)
    j = (keys.join(model.contexts, on=["plataforma", "hour"], how="left")
         .join(model.phones, on="phone", how="left"))
    raw = F.coalesce(F.col("rate"), p0) * F.coalesce(F.col("factor"), F.lit(1.0))
    p = F.least(F.greatest(raw, F.lit(eps)), F.lit(1 - eps))
    return j.select("phone", "plataforma", F.col("hour").cast("int").alias("hour"), p.alias("p_contact"))


def log_loss(scored_rows: DataFrame, p: F.Column) -> DataFrame:
    """Mean per attempt of -(cto ln p + (calls - cto) ln(1 - p))."""
    loss = -(F.col("cto_calls") * F.log(p) + (F.col("calls") - F.col("cto_calls")) * F.log(1 - p))
    return scored_rows.agg((F.sum(loss) / F.sum("calls")).alias("loss"))
