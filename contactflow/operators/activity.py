"""Channel activity: trailing-window summaries of the SMS, IVR, call and WhatsApp logs, and
the overwrite of a base phone's channel columns from them.

Every summary starts with a `groupBy` whose buffers are fixed-width (sums, counts, latest
times), grouped by the key and the row's text labels: Spark hash-aggregates it and combines
it map-side, so a phone that holds a third of a log costs a handful of rows per map task
before the shuffle. "Latest row" labels are then the max of a struct led by the time over
those few combinations: an aggregate, not a window, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import Window
from contactflow.functions.phones import phone_suffix

MATCHED = "_matched"
MESSAGES = "messages"  # how many messages a row of a condensed WhatsApp log stands for


def in_window(log: DataFrame, ts_col: str, window: Window) -> DataFrame:
    """Log rows whose time falls in the window. When the log is stored one folder per day
    (a `log_day` partition column), the same window also filters the day, which Spark
    applies to the folder listing: days outside the window are never opened."""
    rows = log.where(window.contains(F.col(ts_col)))
    if S.LOG_DAY_COLUMN in log.columns:
        rows = rows.where(window.covers_day(F.col(S.LOG_DAY_COLUMN)))
    return rows


def stack_providers(feeds: Mapping[int, DataFrame], constants: Mapping[int, Mapping[str, object]] | None = None) -> DataFrame:
    """Stack per-provider feeds into one log with a `provider` column, filling columns a
    provider does not report with constants (e.g. a fixed network)."""
    constants = constants or {}
    out = None
    for provider, df in feeds.items():
        extra = {k: F.lit(v) for k, v in constants.get(provider, {}).items()}
        df = df.withColumns({"provider": F.lit(provider), **extra})
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def _by_phone(combos: DataFrame) -> DataFrame:
    """Per-label combinations (already reduced from the raw rows) placed by phone alone: that
    one partitioning serves the per (provider, phone) summary, the pick among providers and
    the join with the base, so none of them shuffles again."""
    return combos.repartition("phone")


def sms_summary(sms_log: DataFrame, window: Window,
                network_override: Mapping[int, str] | None = None) -> DataFrame:
    """Per (provider, phone): sums of sms, cto_sms, no_cto_sms; the latest send time and that
    send's status and network (ties to the greatest (status, network), NULL lowest)."""
    override = network_override if network_override is not None else {
        S.SMS_PROVIDER_WITHOUT_NETWORK: S.SMS_DEFAULT_NETWORK}
    net = F.col("network")
    for provider, value in override.items():
        net = F.when(F.col("provider") == provider, F.lit(value)).otherwise(net)
    rows = in_window(sms_log, "date_last_sms", window).withColumn("network", net)
    # Raw rows meet only fixed-width buffers (hash aggregation, combined map-side); the
    # latest row's texts are then picked among the few (status, network) combinations.
    combos = rows.groupBy("provider", "phone", "status", "network").agg(
        F.sum("sms").alias("sms"), F.sum("cto_sms").alias("cto_sms"), F.sum("no_cto_sms").alias("no_cto_sms"),
        F.max("date_last_sms").alias("date_last_sms"))
    last = F.max(F.struct("date_last_sms", "status", "network"))
    return (
        _by_phone(combos).groupBy("provider", "phone")
        .agg(F.sum("sms").alias("sms"), F.sum("cto_sms").alias("cto_sms"),
             F.sum("no_cto_sms").alias("no_cto_sms"), last.alias("_last"))
        .select("provider", "phone", "sms", "cto_sms", "no_cto_sms",
                F.col("_last.date_last_sms").alias("date_last_sms"),
                F.col("_last.status").alias("status"), F.col("_last.network").alias("network"))
    )


def ivr_summary(ivr_log: DataFrame, window: Window) -> DataFrame:
    """Per (provider, phone): sums of ivr, transferred, no_cto_ivr; latest time; the
    alphabetically greatest status; the network of the latest row."""
    rows = in_window(ivr_log, "date_last_ivr", window)
    combos = rows.groupBy("provider", "phone", "status", "network").agg(
        F.sum("ivr").alias("ivr"), F.sum("transferred").alias("transferred"),
        F.sum("no_cto_ivr").alias("no_cto_ivr"), F.max("date_last_ivr").alias("date_last_ivr"))
    return (
        _by_phone(combos).groupBy("provider", "phone")
        .agg(F.sum("ivr").alias("ivr"), F.sum("transferred").alias("transferred"),
             F.sum("no_cto_ivr").alias("no_cto_ivr"),
             F.max("status").alias("status"),
             F.max(F.struct("date_last_ivr", "network")).alias("_last"))
        .select("provider", "phone", "ivr", "transferred", "no_cto_ivr",
                F.col("_last.date_last_ivr").alias("date_last_ivr"), "status",
                F.col("_last.network").alias("network"))
    )


def _call_combos(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Call sums, last call and last contacted call per `keys` and status: fixed-width
    buffers only, so the raw rows are hash-aggregated and combined map-side."""
    cto_ts = F.when(F.col("cto_calls") >= 1, F.col("date_last_call"))
    return rows.groupBy(*keys, "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("calls").alias("calls"), F.sum("cto_calls").alias("cto_calls"),
        F.sum("no_cto_calls").alias("no_cto_calls"), F.max("date_last_call").alias("date_last_call"),
        F.max(cto_ts).alias("cto_date_max"))


def calls_summary(call_log: DataFrame, window: Window) -> DataFrame:
    """Per (plataforma, phone): call sums, last call, last call with a contact and the
    alphabetically greatest status ('' when all are NULL)."""
    combos = _call_combos(in_window(call_log, "date_last_call", window), ("plataforma", "phone"))
    return combos.groupBy("plataforma", "phone").agg(
        F.sum("calls").alias("calls"), F.sum("cto_calls").alias("cto_calls"),
        F.sum("no_cto_calls").alias("no_cto_calls"), F.max("date_last_call").alias("date_last_call"),
        F.max("cto_date_max").alias("cto_date_max"), F.coalesce(F.max("status"), F.lit("")).alias("status_name"))


def whatsapp_summary(whatsapp_log: DataFrame, window: Window,
                     received: str = S.WHATSAPP_RECEIVED, failed: str = S.WHATSAPP_FAILED) -> DataFrame:
    """Per raw sender: message, received and failed counts, last message and last received
    message; `phone` is the sender's last 10 characters."""
    rows = in_window(whatsapp_log, "MES_CREATION_DATE", window)
    status = F.col("MES_SMS_STATUS")
    messages = F.col(MESSAGES) if MESSAGES in rows.columns else F.lit(1)
    return (
        rows.groupBy("MES_FROM")
        .agg(F.sum(messages).alias("cant_msg"),
             F.sum(F.when(status == received, messages).otherwise(0)).alias("cto_wpp"),
             F.sum(F.when(status == failed, messages).otherwise(0)).alias("no_cto_wpp"),
             F.max("MES_CREATION_DATE").alias("msg_date"),
             F.max(F.when(status == received, F.col("MES_CREATION_DATE"))).alias("cto_date_max"))
        .select("MES_FROM", phone_suffix(F.col("MES_FROM")).alias("phone"), "cant_msg", "cto_wpp",
                "no_cto_wpp", "msg_date", "cto_date_max")
    )


def newest_first(ts: Column) -> Column:
    """A key that sorts later times first: minus the microseconds since 1970-01-01."""
    return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def pick_latest(summaries: DataFrame, date_col: str, source_col: str, mode: str = "latest",
                counters: Sequence[str] = (), dates: Sequence[str] = ()) -> DataFrame:
    """Reduce several summaries of one phone to one.

    mode 'latest': the summary with the latest `date_col` wins, ties to the lowest source.
    mode 'sum': counters are added over all summaries and every date is the latest one,
    while labels come from the winning summary.

    One aggregation: the winner is the min of a struct led by (newest first, source), so the
    summaries are read and shuffled once."""
    if mode not in ("latest", "sum"):
        raise ValueError(f"unknown multi-match mode: {mode}")
    rows = summaries.where(F.col("phone").isNotNull())
    value_cols = [c for c in rows.columns if c != "phone"]
    others = [c for c in value_cols if c != source_col]
    aggs = [F.min(F.struct(newest_first(F.col(date_col)).alias("_k"), F.col(source_col),
                           *[F.col(c) for c in others])).alias("_w")]
    if mode == "sum":
        aggs += [F.sum(c).alias(f"_sum_{c}") for c in counters] + [F.max(c).alias(f"_max_{c}") for c in dates]
    out = rows.groupBy("phone").agg(*aggs)
    cols = []
    for c in value_cols:
        if mode == "sum" and c in counters:
            cols.append(F.col(f"_sum_{c}").alias(c))
        elif mode == "sum" and c in dates:
            cols.append(F.col(f"_max_{c}").alias(c))
        else:
            cols.append(F.col(f"_w.{c}").alias(c))
    return out.select("phone", *cols)


def overwrite_matched(base: DataFrame, updates: DataFrame, mapping: Mapping[str, str],
                      key: str = "phone") -> DataFrame:
    """Left-join `updates` (unique on `key`) to `base` and, on matched rows only, set each
    target column from its source column. A matched NULL overwrites; unmatched rows keep
    their values, so this is not a coalesce."""
    sources = sorted(set(mapping.values()))
    renamed = updates.select(F.col(key), F.lit(True).alias(MATCHED),
                             *[F.col(s).alias(f"_u_{s}") for s in sources])
    joined = base.join(renamed, on=key, how="left")
    hit = F.col(MATCHED).isNotNull()
    sets = {target: F.when(hit, F.col(f"_u_{src}")).otherwise(F.col(target)) for target, src in mapping.items()}
    return joined.withColumns(sets).select(*base.columns)


SMS_MAPPING = {"sms": "sms", "cto_sms": "cto_sms", "no_cto_sms": "no_cto_sms",
               "date_last_sms": "date_last_sms", "last_status_sms": "status", "network": "network"}
IVR_MAPPING = {"ivr": "ivr", "cto_ivr": "transferred", "no_cto_ivr": "no_cto_ivr",
               "date_last_ivr": "date_last_ivr", "date_last_cto_ivr": "date_last_ivr",
               "last_status_ivr": "status", "network": "network"}
WHATSAPP_MAPPING = {"whatsapp": "cant_msg", "cto_whatsapp": "cto_wpp", "no_cto_whatsapp": "no_cto_wpp",
                    "date_last_whastapp": "msg_date", "date_last_cto_whastapp": "cto_date_max"}


def calls_by_platform(call_log: DataFrame, window: Window,
                      platforms: Mapping[str, str] = S.CALL_PLATFORMS) -> DataFrame:
    """One row per phone with the call summary of each routed platform side by side.

    Conditional aggregation over the per (phone, plataforma, status) sums: equal to
    summarising per (plataforma, phone) and pivoting, and the raw rows only ever meet a
    hash aggregation. `_has_<prefix>` counts a phone's rows of that platform."""
    rows = in_window(call_log, "date_last_call", window).where(
        F.col("plataforma").isin(*platforms) & F.col("phone").isNotNull())
    combos = _call_combos(rows, ("phone", "plataforma"))
    aggs = []
    for platform, prefix in platforms.items():
        on = F.col("plataforma") == platform

        def only(c: str) -> Column:
            return F.when(on, F.col(c))

        aggs += [
            F.sum(only("n")).alias(f"_has_{prefix}"),
            F.sum(only("calls")).alias(f"{prefix}__calls"),
            F.sum(only("cto_calls")).alias(f"{prefix}__cto_calls"),
            F.sum(only("no_cto_calls")).alias(f"{prefix}__no_cto_calls"),
            F.max(only("date_last_call")).alias(f"{prefix}__date_last_call"),
            F.max(only("cto_date_max")).alias(f"{prefix}__cto_date_max"),
            F.coalesce(F.max(only("status")), F.lit("")).alias(f"{prefix}__status_name"),
        ]
    return combos.groupBy("phone").agg(*aggs)


def overwrite_calls(base: DataFrame, by_platform: DataFrame,
                    platforms: Mapping[str, str] = S.CALL_PLATFORMS) -> DataFrame:
    """Set each platform's six columns on phones that platform reached; others keep theirs."""
    joined = base.join(by_platform, on="phone", how="left")
    sets = {}
    for prefix in platforms.values():
        hit = F.coalesce(F.col(f"_has_{prefix}"), F.lit(0)) > 0
        for target, src in ((prefix, "calls"), (f"cto_{prefix}", "cto_calls"),
                            (f"no_cto_{prefix}", "no_cto_calls"), (f"date_last_{prefix}", "date_last_call"),
                            (f"date_last_cto_{prefix}", "cto_date_max"),
                            (f"last_status_{prefix}", "status_name")):
            sets[target] = F.when(hit, F.col(f"{prefix}__{src}")).otherwise(F.col(target))
    return joined.withColumns(sets).select(*base.columns)


def refresh_channels(base: DataFrame, sms_log: DataFrame, ivr_log: DataFrame, call_log: DataFrame,
                     whatsapp_log: DataFrame, window: Window, multi_match: str = "latest") -> DataFrame:
    """Overwrite SMS, then IVR (whose network wins), then calls, then WhatsApp columns."""
    sms = pick_latest(sms_summary(sms_log, window), "date_last_sms", "provider", multi_match,
                      counters=("sms", "cto_sms", "no_cto_sms"), dates=("date_last_sms",))
    ivr = pick_latest(ivr_summary(ivr_log, window), "date_last_ivr", "provider", multi_match,
                      counters=("ivr", "transferred", "no_cto_ivr"), dates=("date_last_ivr",))
    wpp = pick_latest(whatsapp_summary(whatsapp_log, window), "msg_date", "MES_FROM", multi_match,
                      counters=("cant_msg", "cto_wpp", "no_cto_wpp"), dates=("msg_date", "cto_date_max"))
    out = overwrite_matched(base, sms, SMS_MAPPING)
    out = overwrite_matched(out, ivr, IVR_MAPPING)
    out = overwrite_calls(out, calls_by_platform(call_log, window))
    out = overwrite_matched(out, wpp, WHATSAPP_MAPPING)
    return out
