import pytest
from pyspark.sql import functions as F

from contactflow.operators import propensity as P
from contactflow.plans import propensity as plan
from contactflow.sources.tables import table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_beats_constant_rate_on_held_out_window(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    scores = plan.contact_propensity_model(spark, tables_dir)
    calls = table(spark, tables_dir, "call_log")
    scored_rows = P.usable_calls(calls, plan.SCORE_START, plan.SCORE_END)
    training = P.usable_calls(calls, plan.TRAIN_START, plan.SCORE_START)
    p0 = training.agg(F.sum("cto_calls") / F.sum("calls")).first()[0]
    keys = ["phone", "plataforma", "hour"]
    assert scores.count() == scores.select(*keys).distinct().count()
    assert scores.where((F.col("p_contact") <= 0) | (F.col("p_contact") >= 1)).count() == 0
    joined = scored_rows.join(scores, on=keys, how="left")
    assert joined.where(F.col("p_contact").isNull()).count() == 0
    model_loss = P.log_loss(joined, F.col("p_contact")).first()[0]
    constant_loss = P.log_loss(scored_rows, F.lit(p0)).first()[0]
    assert model_loss <= 0.95 * constant_loss
