import os

from pyspark.sql import functions as F

from contactflow.plans import activity_sql, leads_sql, sales_sql
from contactflow.streaming.streaming_sql import CHANNEL_TOTALS_SQL, PRESSURE_ALERTS_SQL
from contactflow.sources.tables import table
from contactflow.streaming import activity as SA
from contactflow.streaming import intake as SI
from tests.oracle import assert_same

def test_channel_totals(spark, sf001, tmp_path):
    got = SA.streaming_channel_totals(spark, sf001, str(tmp_path / "run"))
    assert_same(got, sf001, CHANNEL_TOTALS_SQL)


def test_whatsapp_status(spark, sf001, tmp_path):
    got = SA.streaming_whatsapp_status(spark, sf001, str(tmp_path / "run"))
    assert_same(got, sf001, activity_sql.WHATSAPP_DAILY_STATUS_SQL)


def test_pressure_alerts(spark, sf001, tmp_path):
    got = SA.streaming_pressure_alerts(spark, sf001, str(tmp_path / "run"))
    assert_same(got, sf001, PRESSURE_ALERTS_SQL)


def test_lead_intake(spark, sf001, tmp_path):
    got = SI.streaming_lead_intake(spark, sf001, str(tmp_path / "run"))
    assert_same(got, sf001, leads_sql.LEAD_INTAKE_SQL)


def test_mail_intake(spark, sf001, tmp_path):
    got = SI.streaming_mail_intake(spark, sf001, str(tmp_path / "run"))
    assert_same(got, sf001, sales_sql.ATTACHMENT_INTAKE_SQL)


def _split_tables(spark, src, dest, names, key, parts=3):
    """Copy tables into folders of part files, written one part at a time (simulating arrival)."""
    frames = {n: table(spark, src, n) for n in names}
    for i in range(parts):
        for n, df in frames.items():
            piece = df.where(F.abs(F.hash(*[F.col(c) for c in key[n]])) % parts == i)
            piece.coalesce(1).write.mode("append").parquet(os.path.join(dest, f"{n}.parquet"))
        yield i


def test_totals_and_alerts_survive_restarts(spark, sf001, tmp_path):
    names = ["sms_log", "ivr_log", "call_log"]
    key = {n: table(spark, sf001, n).columns for n in names}
    tables = str(tmp_path / "tables")
    totals_dir, alerts_dir = str(tmp_path / "totals"), str(tmp_path / "alerts")
    for _ in _split_tables(spark, sf001, tables, names, key):
        # Each arrival is processed by a fresh query that resumes from the checkpoint.
        SA.start_channel_totals(spark, tables, totals_dir).awaitTermination()
        SA.start_pressure_alerts(spark, tables, alerts_dir).awaitTermination()
    assert_same(SA.channel_totals_result(spark, totals_dir), sf001, CHANNEL_TOTALS_SQL)
    assert_same(SA.pressure_alerts_result(spark, alerts_dir), sf001, PRESSURE_ALERTS_SQL)
    raised = SA.raised_alerts(spark, alerts_dir)
    assert raised.count() == raised.select("phone", "day").distinct().count()
    assert raised.count() == SA.pressure_alerts_result(spark, alerts_dir).count()


def test_mail_sequence_continues_across_restarts(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    msgs = table(spark, sf001, "mail_messages")
    for n in ("mail_routes", "report_cells"):
        table(spark, sf001, n).write.parquet(os.path.join(tables, f"{n}.parquet"))
    # Messages arrive in received_ts order, in three drops.
    cuts = ["2026-11-25 08:00:00", "2026-11-25 14:00:00"]
    bounds = [None, *cuts, None]
    run = str(tmp_path / "mail")
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        piece = msgs
        if lo:
            piece = piece.where(F.col("received_ts") >= F.lit(lo).cast("timestamp_ntz"))
        if hi:
            piece = piece.where(F.col("received_ts") < F.lit(hi).cast("timestamp_ntz"))
        piece.coalesce(1).write.mode("append").parquet(os.path.join(tables, "mail_messages.parquet"))
        SI.start_mail_intake(spark, tables, run).awaitTermination()
    assert_same(SI.mail_intake_result(spark, run), sf001, sales_sql.ATTACHMENT_INTAKE_SQL)


def test_changelog_compaction_keeps_latest(spark, tmp_path):
    from pyspark.sql import types as T

    from contactflow.streaming.common import changelog_writer, read_latest
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    root = str(tmp_path / "log")
    write = changelog_writer(spark, root, schema, ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("c", 6)], [("a", 9)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
    assert os.path.isdir(os.path.join(root, "_snapshots", "upto=3"))
    assert sorted(os.listdir(root)) == ["_snapshots", "epoch_start=0", "epoch_start=2", "epoch_start=4"]
    got = sorted(tuple(r) for r in read_latest(spark, root, schema, ["k"]).collect())
    assert got == [("a", 9), ("b", 7), ("c", 6)]


def test_log_reads_before_a_batch_use_only_earlier_rows(spark, tmp_path):
    from pyspark.sql import types as T

    from contactflow.streaming.common import batch_log_writer, keep_all, read_batches, read_log
    schema = T.StructType([T.StructField("k", T.StringType())])
    root = str(tmp_path / "log")
    write = batch_log_writer(spark, root, schema, keep_all, every=3)
    for i in range(9):
        write(spark.createDataFrame([(f"r{i}",)], schema), i)
    # Only the last batch can be replayed; batch 8 also closes an epoch and rebuilds its snapshot.
    write(spark.createDataFrame([("r8-again",)], schema), 8)
    for before in range(10):
        got = sorted(r.batch_id for r in read_log(spark, root, schema, before=before).collect())
        assert got == list(range(min(before, 9)))
    assert sorted(r.batch_id for r in read_batches(spark, root, schema, after=4, before=8).collect()) == [5, 6, 7]
    assert sorted(r.k for r in read_log(spark, root, schema).collect()) == sorted(
        [f"r{i}" for i in range(8)] + ["r8-again"])


def test_status_and_leads_survive_restarts(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    log, rows = table(spark, sf0001, "whatsapp_log"), table(spark, sf0001, "lead_rows")
    files = [r.source_file for r in rows.select("source_file").distinct().orderBy("source_file").collect()]
    for i in range(2):
        piece = log.where(F.abs(F.hash(*log.columns)) % 2 == i)
        piece.coalesce(1).write.mode("append").parquet(os.path.join(tables, "whatsapp_log.parquet"))
        # A workbook arrives whole.
        rows.where(F.col("source_file").isin(files[i::2])).coalesce(1).write.mode("append").parquet(
            os.path.join(tables, "lead_rows.parquet"))
        for _ in range(2):  # a restart without new files changes nothing
            SA.start_whatsapp_status(spark, tables, str(tmp_path / "status")).awaitTermination()
            SI.start_lead_intake(spark, tables, str(tmp_path / "leads")).awaitTermination()
    assert_same(SA.whatsapp_status_result(spark, str(tmp_path / "status")), sf0001, activity_sql.WHATSAPP_DAILY_STATUS_SQL)
    assert_same(SI.lead_intake_result(spark, str(tmp_path / "leads")), sf0001, leads_sql.LEAD_INTAKE_SQL)


def test_old_snapshots_go_and_the_log_stays_whole(spark, tmp_path):
    from pyspark.sql import types as T

    from contactflow.streaming.common import batch_log_writer, keep_all, read_log
    schema = T.StructType([T.StructField("k", T.LongType())])
    root = str(tmp_path / "log")

    def write(ids):
        handle = batch_log_writer(spark, root, schema, keep_all, every=2, keep_old=False)
        for i in ids:
            handle(spark.createDataFrame([(i,)], schema), i)

    write(range(9))
    assert sorted(os.listdir(os.path.join(root, "_snapshots"))) == ["upto=5", "upto=7"]
    assert sorted(os.listdir(root)) == ["_snapshots", "epoch_start=6", "epoch_start=8"]
    assert sorted(r.k for r in read_log(spark, root, schema).collect()) == list(range(9))
    write(range(8, 12))  # a new run replays batch 8 and leaves the earlier run's folders alone
    assert sorted(r.k for r in read_log(spark, root, schema).collect()) == list(range(12))
    assert {"upto=5", "upto=7"} <= set(os.listdir(os.path.join(root, "_snapshots")))
