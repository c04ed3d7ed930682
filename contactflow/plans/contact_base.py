"""Contact-base refresh and the reports built on it.

The refresh answers "which phones may we still call, and how hard have we pressed each
one?". It is one lazy plan: the suppression lookup, the four channel summaries and the base
all meet in left joins on phone (each side unique on phone, so rows never multiply), and
the totals are column arithmetic on the joined row. The base is shuffled on phone once;
later joins on phone reuse that partitioning.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import Window, as_date
from contactflow.operators import activity as A
from contactflow.operators.eligibility import ELIGIBILITY_COLUMNS, apply_rules, list_lookup
from contactflow.operators.pressure import PRESSURE_COLUMNS, recompute_pressure
from contactflow.session import run_dir
from contactflow.sources.daily import condensed_log, run_condense_logs
from contactflow.sources.files import exists, require_new_location
from contactflow.sources.tables import table

CHANNEL_COLUMNS = (
    "phone", "network", "sms", "cto_sms", "no_cto_sms", "date_last_sms", "last_status_sms", "ivr", "cto_ivr",
    "no_cto_ivr", "date_last_ivr", "date_last_cto_ivr", "last_status_ivr", "inb", "cto_inb", "no_cto_inb",
    "date_last_inb", "date_last_cto_inb", "last_status_inb", "out", "cto_out", "no_cto_out", "date_last_out",
    "date_last_cto_out", "last_status_out", "blaster", "cto_blaster", "no_cto_blaster", "date_last_blaster",
    "date_last_cto_blaster", "last_status_blaster", "whatsapp", "cto_whatsapp", "no_cto_whatsapp",
    "date_last_whastapp", "date_last_cto_whastapp",
)


def refresh(base: DataFrame, suppression_entries: DataFrame, sms_log: DataFrame, ivr_log: DataFrame,
            call_log: DataFrame, whatsapp_log: DataFrame, as_of: date | str, days: int,
            multi_match: str = "latest") -> DataFrame:
    """Suppression rules, then channel overwrite from the trailing window, then totals.

    The carrier rule reads the network as stored before this run's SMS and IVR reports
    overwrite it, so a second run can exclude more phones."""
    window = Window.trailing(as_of, days)
    eligible = apply_rules(base, list_lookup(suppression_entries))
    channels = A.refresh_channels(eligible, sms_log, ivr_log, call_log, whatsapp_log, window, multi_match)
    return recompute_pressure(channels).select(*base.columns)


def _inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = ("contact_base", "suppression_entries", "sms_log", "ivr_log", "call_log", "whatsapp_log")
    return {n: table(spark, tables_dir, n) for n in names}


def refreshed_base(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                   days: int = S.SAMPLE_DAYS, multi_match: str = "latest") -> DataFrame:
    t = _inputs(spark, tables_dir)
    return refresh(t["contact_base"], t["suppression_entries"], t["sms_log"], t["ivr_log"], t["call_log"],
                   t["whatsapp_log"], as_of, days, multi_match)


def run_contact_base_refresh(spark: SparkSession, tables_dir: str, output_path: str,
                             as_of: date | str, days: int, multi_match: str = "latest") -> str:
    """Write the refreshed base to `output_path`, a new location (never the input's).

    The result is a pure function of the inputs and the parameters, so a rerun after a
    stop writes the same base; the committer publishes the folder only when complete."""
    require_new_location(tables_dir, output_path)
    df = refreshed_base(spark, tables_dir, as_of, days, multi_match)
    df.write.mode("overwrite").parquet(output_path)
    return output_path


def run_contact_base_backfill(spark: SparkSession, tables_dir: str, output_dir: str, first: date | str,
                              last: date | str, days: int) -> str:
    """Refresh the base once for each date from `first` to `last`, each on the base that the date
    before left, and return the last one's path. Every date has its own folder below
    `output_dir`; complete ones are kept, so after a stop the job goes on where it was. Use a
    new `output_dir` when the inputs or `days` change.

    The windows of neighbouring dates share all days but one, so the logs are condensed by day
    first (folder `activity`), and every window is put together from its days."""
    require_new_location(tables_dir, output_dir)
    t = _inputs(spark, tables_dir)
    base, path = t.pop("contact_base"), ""
    activity = run_condense_logs(spark, tables_dir, f"{output_dir.rstrip('/')}/activity", as_date(first) - timedelta(days=days), last)
    t |= {name: condensed_log(spark, tables_dir, activity, name) for name in S.LOG_TIME_COLUMNS}
    for n in range((as_date(last) - as_date(first)).days + 1):
        as_of = as_date(first) + timedelta(days=n)
        path = f"{output_dir.rstrip('/')}/{as_of.isoformat()}"
        if not exists(f"{path}/_SUCCESS"):
            refresh(base, **t, as_of=as_of, days=days).write.mode("overwrite").parquet(path)
        base = spark.read.parquet(path)
    if not path:
        raise ValueError(f"no date from {first} to {last}")
    return path


# ---------------------------------------------------------------- reports; run dates default to the sample tables'

def contact_base_refresh(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                         days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The whole refreshed base (48 columns, one row per base row)."""
    return refreshed_base(spark, tables_dir, as_of, days)


def contact_base_backfill(spark: SparkSession, tables_dir: str, first: date | str = S.SAMPLE_BACKFILL_FROM,
                          last: date | str = S.SAMPLE_AS_OF, days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The base after catching up on every date from `first` to `last`, one refresh a date. A
    carrier that one refresh writes counts in the next one's carrier rule."""
    return spark.read.parquet(
        run_contact_base_backfill(spark, tables_dir, run_dir(spark, "contact_base_backfill"), first, last, days))


def contact_base_refresh_summed(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                                days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The refresh with counters added over every provider or sender reporting a phone.

    The default refresh keeps only the latest summary of a phone reported by several SMS or
    IVR providers (or WhatsApp senders), which undercounts its attempts; this variant adds
    their counters, takes the latest of each date and keeps the latest summary's labels."""
    return refreshed_base(spark, tables_dir, as_of, days, multi_match="sum")


def eligibility_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligibility and exclusion flags after the ordered suppression rules."""
    t = _inputs(spark, tables_dir)
    return apply_rules(t["contact_base"], list_lookup(t["suppression_entries"])).select(*ELIGIBILITY_COLUMNS)


def channel_activity_refresh(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                             days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The base's channel columns overwritten from the trailing window's summaries."""
    t = _inputs(spark, tables_dir)
    window = Window.trailing(as_of, days)
    out = A.refresh_channels(t["contact_base"], t["sms_log"], t["ivr_log"], t["call_log"], t["whatsapp_log"], window)
    return out.select(*CHANNEL_COLUMNS)


def contact_pressure_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, ratios and last-activity dates recomputed from each base row's own columns."""
    base = table(spark, tables_dir, "contact_base")
    return recompute_pressure(base).select("phone", *PRESSURE_COLUMNS)


def sms_summary(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                days: int = S.SAMPLE_DAYS) -> DataFrame:
    return A.sms_summary(table(spark, tables_dir, "sms_log"), Window.trailing(as_of, days))


def ivr_summary(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                days: int = S.SAMPLE_DAYS) -> DataFrame:
    return A.ivr_summary(table(spark, tables_dir, "ivr_log"), Window.trailing(as_of, days))


def calls_summary(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                  days: int = S.SAMPLE_DAYS) -> DataFrame:
    return A.calls_summary(table(spark, tables_dir, "call_log"), Window.trailing(as_of, days))


def whatsapp_summary(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                     days: int = S.SAMPLE_DAYS) -> DataFrame:
    return A.whatsapp_summary(table(spark, tables_dir, "whatsapp_log"),
                              Window.trailing(as_of, days))


def eligibility_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones per (apto, reason) after the suppression rules, with the flags they carry."""
    e = eligibility_refresh(spark, tables_dir)
    return e.groupBy("apto", "motivo_no_apto").agg(
        F.count(F.lit(1)).alias("phones"),
        *[F.count(F.when(F.col(c) == 1, 1)).alias(c)
          for c in ("exclusion_ventas", "exclusion_blacklist", "exclusion_pospago")])


def low_pressure_targets(spark: SparkSession, tables_dir: str, k: int = 10_000, as_of: date | str = S.SAMPLE_AS_OF,
                         days: int = S.SAMPLE_DAYS) -> DataFrame:
    """The k eligible phones with the lowest ratio_trx: the next ones to call.

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each task keeps its own k best
    and only those reach the final merge."""
    r = refreshed_base(spark, tables_dir, as_of, days)
    top = (r.where((F.col("apto") == 1) & F.col("ratio_trx").isNotNull())
           .select("phone", "network", "ratio_trx", "trx", "date_last_trx")
           .orderBy(F.col("ratio_trx").asc(), F.col("phone").asc()).limit(k))
    # The k rows are already in one ordered partition; number them there.
    from pyspark.sql import Window as W
    w = W.orderBy(F.col("ratio_trx").asc(), F.col("phone").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "phone", "network", "ratio_trx", "trx",
                      "date_last_trx")


def pressure_distribution(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                          days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Eligible phones per 0.1-wide ratio_trx bucket and their share of all eligible phones."""
    eligible = refreshed_base(spark, tables_dir, as_of, days).where(F.col("apto") == 1)
    exact = F.col("ratio_trx").cast("decimal(18,4)")
    bucket = (F.floor(exact * 10) / 10).cast("double")
    per = eligible.groupBy(bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("phones"))
    # One row per 0.1-wide bucket: the total is taken over that small table, not the base.
    from pyspark.sql import Window as W
    return per.withColumn("share", F.col("phones") / F.sum("phones").over(W.partitionBy()))


def approx_pressure_quantiles(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                              days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Median, 90th and 99th percentile of ratio_trx among eligible phones (Greenwald-Khanna
    sketch merged across tasks; relative rank error 1/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    eligible = refreshed_base(spark, tables_dir, as_of, days).where((F.col("apto") == 1) & F.col("ratio_trx").isNotNull())
    sketch = eligible.agg(F.percentile_approx("ratio_trx", qs, 10_000).alias("v"))
    return sketch.select(F.inline(F.array(*[F.struct(F.lit(q).alias("q"), F.col("v")[i].alias("value"))
                                            for i, q in enumerate(qs)])))


def refreshed_with_previous(spark: SparkSession, tables_dir: str, columns: list[str], as_of: date | str,
                            days: int) -> DataFrame:
    """The refreshed base carrying each row's stored values of `columns` as `prev_<column>`.

    The copies ride through the refresh untouched (every step keeps the base's columns), so
    old and new values are compared without a second scan of the base or a join."""
    t = _inputs(spark, tables_dir)
    base = t["contact_base"]
    extended = base.select(*base.columns, *[F.col(c).alias(f"prev_{c}") for c in columns])
    return refresh(extended, t["suppression_entries"], t["sms_log"], t["ivr_log"], t["call_log"],
                   t["whatsapp_log"], as_of, days)


def carrier_drift(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                  days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Phones whose network this run's SMS/IVR reports change, and whether the next run's
    carrier rule would exclude them."""
    r = refreshed_with_previous(spark, tables_dir, ["network"], as_of, days).select(
        "phone", F.col("prev_network").alias("old_network"), F.col("network").alias("new_network"), "apto")
    allowed = F.col("new_network").isin(*S.ALLOWED_CARRIERS)
    return (r.where(~F.col("old_network").eqNullSafe(F.col("new_network")))
            .select("phone", "old_network", "new_network", "apto",
                    ((F.col("apto") == 1) & F.col("new_network").isNotNull() & ~allowed).alias("excluded_next")))


def refresh_rerun_changes(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                          days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Phones whose eligibility a second refresh with the same inputs would change.

    The carrier rule reads the network stored before this run's SMS and IVR reports
    overwrite it, so the refresh is not idempotent. Rerunning only the rules on the
    refreshed rows gives the second run's eligibility: the channel and totals steps never
    touch eligibility, and their second pass rewrites the same values from the same window.
    One refresh plan; the list lookup's shuffle is shared by both rule passes."""
    t = _inputs(spark, tables_dir)
    lookup = list_lookup(t["suppression_entries"])
    first = refresh(t["contact_base"], t["suppression_entries"], t["sms_log"], t["ivr_log"], t["call_log"],
                    t["whatsapp_log"], as_of, days)
    carried = first.withColumns({"apto_first": F.col("apto"), "motivo_first": F.col("motivo_no_apto")})
    second = apply_rules(carried, lookup)
    changed = ~F.col("apto_first").eqNullSafe(F.col("apto")) | ~F.col("motivo_first").eqNullSafe(
        F.col("motivo_no_apto"))
    return second.where(changed).select(
        "phone", "network", "apto_first", "motivo_first", F.col("apto").alias("apto_second"),
        F.col("motivo_no_apto").alias("motivo_second"))


def base_refresh_diff(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                      days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Rows changed per column by the refresh (NULL-safe; doubles compared at 4 decimals)."""
    base = table(spark, tables_dir, "contact_base")
    cols = [c for c in base.columns if c != "phone"]
    j = refreshed_with_previous(spark, tables_dir, cols, as_of, days)
    doubles = {f.name for f in base.schema.fields if f.dataType.typeName() == "double"}

    def differs(c: str):
        o, n = F.col(f"prev_{c}"), F.col(c)
        if c in doubles:
            o, n = F.round(o, 4), F.round(n, 4)
        return F.count(F.when(~o.eqNullSafe(n), 1)).alias(c)

    counts = j.agg(*[differs(c) for c in cols])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed"))
                                            for c in cols])))


def multi_match_audit(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                      days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Phones reported by several SMS/IVR providers or WhatsApp senders in the window, with the
    winning source and how much the latest-wins rule leaves uncounted."""
    window = Window.trailing(as_of, days)
    sms = A.sms_summary(table(spark, tables_dir, "sms_log"), window).select(
        F.lit("sms").alias("channel"), "phone", F.col("provider").cast("string").alias("source"),
        F.col("provider").alias("_order"), F.col("sms").alias("attempts"), F.col("date_last_sms").alias("last"))
    ivr = A.ivr_summary(table(spark, tables_dir, "ivr_log"), window).select(
        F.lit("ivr").alias("channel"), "phone", F.col("provider").cast("string").alias("source"),
        F.col("provider").alias("_order"), F.col("ivr").alias("attempts"), F.col("date_last_ivr").alias("last"))
    wpp = A.whatsapp_summary(table(spark, tables_dir, "whatsapp_log"), window).select(
        F.lit("whatsapp").alias("channel"), "phone", F.col("MES_FROM").alias("source"),
        F.lit(0).alias("_order"), F.col("cant_msg").alias("attempts"), F.col("msg_date").alias("last"))
    allsum = sms.unionByName(ivr).unionByName(wpp).where(F.col("phone").isNotNull())
    winner = F.min(F.struct(A.newest_first(F.col("last")).alias("_k"), F.col("_order"), F.col("source"),
                            F.col("attempts")))
    per = allsum.groupBy("channel", "phone").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("attempts").alias("attempts_sum"), winner.alias("_w"))
    return per.where(F.col("sources") >= 2).select(
        "channel", "phone", "sources", F.col("_w.source").alias("winner"),
        F.col("_w.attempts").alias("attempts_winner"), "attempts_sum")


def stale_activity_rows(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                        days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Per channel: base phones no window log row reached, and those still carrying attempts."""
    window = Window.trailing(as_of, days)
    reached = _reached_phones(spark, tables_dir, window, split_calls=True)
    base = table(spark, tables_dir, "contact_base")
    channels = ("sms", "ivr", "inb", "out", "blaster", "whatsapp")
    j = base.select("phone", *channels).join(reached, on="phone", how="left")
    rows = []
    for c in channels:
        unmatched = ~F.coalesce(F.col(f"r_{c}"), F.lit(False))
        rows.append(F.struct(F.lit(c).alias("channel"),
                             F.count(F.when(unmatched, 1)).alias("unmatched"),
                             F.count(F.when(unmatched & (F.col(c) > 0), 1)).alias("stale")))
    agg = j.agg(*[r.alias(f"s{i}") for i, r in enumerate(rows)])
    return agg.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(rows))])))


def _reached_phones(spark: SparkSession, tables_dir: str, window: Window, split_calls: bool) -> DataFrame:
    """One row per phone with a boolean per channel: a window log row with that exact phone."""
    sms = A.in_window(table(spark, tables_dir, "sms_log"), "date_last_sms", window).select(
        "phone", F.lit("sms").alias("ch"))
    ivr = A.in_window(table(spark, tables_dir, "ivr_log"), "date_last_ivr", window).select(
        "phone", F.lit("ivr").alias("ch"))
    calls = A.in_window(table(spark, tables_dir, "call_log"), "date_last_call", window)
    if split_calls:
        route = F.lit(None).cast("string")
        for platform, prefix in S.CALL_PLATFORMS.items():
            route = F.when(F.col("plataforma") == platform, F.lit(prefix)).otherwise(route)
        calls = calls.select("phone", route.alias("ch")).where(F.col("ch").isNotNull())
        names = ("sms", "ivr", *S.CALL_PLATFORMS.values(), "whatsapp")
    else:
        calls = calls.select("phone", F.lit("calls").alias("ch"))
        names = ("sms", "ivr", "calls", "whatsapp")
    wpp = A.in_window(table(spark, tables_dir, "whatsapp_log"), "MES_CREATION_DATE", window).select(
        F.right(F.col("MES_FROM"), F.lit(10)).alias("phone"), F.lit("whatsapp").alias("ch"))
    hits = sms.unionByName(ivr).unionByName(calls).unionByName(wpp).where(F.col("phone").isNotNull())
    return hits.groupBy("phone").agg(*[F.max(F.col("ch") == n).alias(f"r_{n}") for n in names])


def channel_overlap(spark: SparkSession, tables_dir: str, as_of: date | str = S.SAMPLE_AS_OF,
                    days: int = S.SAMPLE_DAYS) -> DataFrame:
    """Base phones per combination of channels that reached them in the trailing window."""
    window = Window.trailing(as_of, days)
    reached = _reached_phones(spark, tables_dir, window, split_calls=False)
    base = table(spark, tables_dir, "contact_base").select("phone")
    j = base.join(reached, on="phone", how="left")
    flags = [F.coalesce(F.col(f"r_{n}"), F.lit(False)).alias(n) for n in ("sms", "ivr", "calls", "whatsapp")]
    return j.select(*flags).groupBy("sms", "ivr", "calls", "whatsapp").agg(F.count(F.lit(1)).alias("phones"))
