"""Single steps of the three jobs, each runnable on its own over the tables.

The jobs chain these operators; exposing each step as a query lets a data team inspect
what one rule, filter, union or conversion does to the real tables before the next step
sees it. Parameters default to the sample tables' run (2026-11-25, 14 days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.dates import Window, month_start, ntz, parse_sale_time
from contactflow.functions.phones import identifier_text, phone_suffix
from contactflow.operators import activity as A
from contactflow.operators import leads as L
from contactflow.operators import mail as M
from contactflow.operators import pressure as P
from contactflow.operators import sales as SA
from contactflow.operators.eligibility import (ELIGIBILITY_COLUMNS, ListRule, apply_rules, carrier_rule, list_lookup,
                                               prefix_rule, sold_phones)
from contactflow.operators.logs import attempts
from contactflow.plans.contact_base import CHANNEL_COLUMNS
from contactflow.sources.tables import table


def _window() -> Window:
    return Window.trailing(S.SAMPLE_AS_OF, S.SAMPLE_DAYS)


def _one_rule(spark: SparkSession, tables_dir: str, rule) -> DataFrame:
    base = table(spark, tables_dir, "contact_base")
    return apply_rules(base, list_lookup(table(spark, tables_dir, "suppression_entries")), [rule]).select(
        *ELIGIBILITY_COLUMNS)


# ------------------------------------------------------------------ suppression rules, each alone

def exclude_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any phone on a sold list: exclusion_ventas 1, apto 0, reason VENTA, whatever apto was."""
    return _one_rule(spark, tables_dir, ListRule("on_sold", "exclusion_ventas", S.REASON_SOLD, only_eligible=False))


def exclude_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible blacklisted phones: exclusion_blacklist 1, apto 0, reason BLACKLIST."""
    return _one_rule(spark, tables_dir, ListRule("on_blacklist", "exclusion_blacklist", S.REASON_BLACKLIST, True))


def flag_postpaid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible postpaid phones: exclusion_pospago 1; they stay eligible."""
    return _one_rule(spark, tables_dir, ListRule("on_postpaid", "exclusion_pospago", None, True))


def exclude_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible phones on a non-NULL carrier outside the allow-list: apto 0, reason OPERADOR."""
    return _one_rule(spark, tables_dir, carrier_rule())


def exclude_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible phones not starting with 3: apto 0, reason TELEFONO."""
    return _one_rule(spark, tables_dir, prefix_rule())


def sold_phones_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phones of the four sold lists stacked (repeats kept), as the sold rule reads them."""
    entries = table(spark, tables_dir, "suppression_entries")
    # The lists share one table here, so one filtered scan stacks them; separate list tables
    # are stacked with `operators.eligibility.sold_phones`.
    return sold_phones([entries.where(F.col("list_name").isin(*S.SOLD_LISTS))])


# ------------------------------------------------------------------ channel steps, each alone

def _one_channel(spark: SparkSession, tables_dir: str, channel: str) -> DataFrame:
    base = table(spark, tables_dir, "contact_base")
    w = _window()
    if channel == "sms":
        s = A.pick_latest(A.sms_summary(table(spark, tables_dir, "sms_log"), w), "date_last_sms", "provider")
        out = A.overwrite_matched(base, s, A.SMS_MAPPING)
    elif channel == "ivr":
        s = A.pick_latest(A.ivr_summary(table(spark, tables_dir, "ivr_log"), w), "date_last_ivr", "provider")
        out = A.overwrite_matched(base, s, A.IVR_MAPPING)
    elif channel == "calls":
        out = A.overwrite_calls(base, A.calls_by_platform(table(spark, tables_dir, "call_log"), w))
    else:
        s = A.pick_latest(A.whatsapp_summary(table(spark, tables_dir, "whatsapp_log"), w), "msg_date", "MES_FROM")
        out = A.overwrite_matched(base, s, A.WHATSAPP_MAPPING)
    return out.select(*CHANNEL_COLUMNS)


def apply_sms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base's SMS columns and network overwritten from the window's latest SMS summary."""
    return _one_channel(spark, tables_dir, "sms")


def apply_ivr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base's IVR columns and network overwritten from the window's latest IVR summary."""
    return _one_channel(spark, tables_dir, "ivr")


def apply_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound, predictive and broadcast columns overwritten from the window's call summaries."""
    return _one_channel(spark, tables_dir, "calls")


def apply_whatsapp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base's WhatsApp columns overwritten from the window's latest sender summary."""
    return _one_channel(spark, tables_dir, "whatsapp")


def provider_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SMS feeds as one log, provider 2 (which reports no carrier) carrying the constant
    network 'Otros Operadores'. Separate per-provider tables are stacked the same way with
    `operators.activity.stack_providers`."""
    log = table(spark, tables_dir, "sms_log")
    network = F.when(F.col("provider") == S.SMS_PROVIDER_WITHOUT_NETWORK, F.lit(S.SMS_DEFAULT_NETWORK)).otherwise(
        F.col("network"))
    return log.withColumn("network", network)


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows of the four logs inside the trailing window, as (source, phone, ts, ...)."""
    return attempts(spark, tables_dir, window=_window())


def phone_suffix_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each WhatsApp sender with the phone its last 10 characters give."""
    return table(spark, tables_dir, "whatsapp_log").select(
        "MES_FROM", phone_suffix(F.col("MES_FROM")).alias("phone")).distinct()


def contact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trx, cto_trx and no_cto_trx recomputed from each row's channel columns."""
    return table(spark, tables_dir, "contact_base").select("phone", *[v.alias(k) for k, v in P.totals().items()])


def contact_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ratio_trx and ratio_cto_trx (divided by 30, four decimals) from each row's columns."""
    return table(spark, tables_dir, "contact_base").select("phone", *[v.alias(k) for k, v in P.ratios().items()])


def last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attempt and latest contact over the five counted channels, NULLs skipped."""
    return table(spark, tables_dir, "contact_base").select(
        "phone", *[v.alias(k) for k, v in P.last_activity().items()])


# ------------------------------------------------------------------ lead steps

def lead_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 lead headers selected by name (a missing one fails), with file and row."""
    return table(spark, tables_dir, "lead_rows").select("source_file", "source_row", *S.LEAD_HEADERS)


def identifier_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assignment ID and the seven phone cells as text; numeric cells read as '<n>.0'
    lose the fraction, NULL stays NULL."""
    rows = table(spark, tables_dir, "lead_rows")
    return rows.select("source_file", "source_row",
                       *[identifier_text(F.col(c)).alias(c) for c in ("idasignacion", *S.LEAD_PHONE_SLOTS)])


def phone_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lead row and phone slot (NULL cells included), slot position kept as the
    priority, with the 20 attributes carried along."""
    rows = L.included_files(table(spark, tables_dir, "lead_rows"))
    return L.unpivot_slots(rows, keep=S.LEAD_ATTRIBUTES)


def phone_drop_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised slot phones of the intake's workbooks, NULL and rejected ('') ones removed."""
    cells = L.normalized_cells(L.included_files(table(spark, tables_dir, "lead_rows")))
    return cells.where(F.col("phone") != "").select("source_file", "source_row", "slot_no", "slot", "phone")


def phone_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first occurrence of each phone within a workbook: lowest slot, then lowest row."""
    cells = L.normalized_cells(L.included_files(table(spark, tables_dir, "lead_rows"))).where(F.col("phone") != "")
    return L.keep_first(cells.select("source_file", "source_row", "slot_no", "slot", "phone")).select(
        "source_file", "phone", "slot", "source_row")


# ------------------------------------------------------------------ sales and mail steps

def mail_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received on the run date."""
    return M.messages_on(table(spark, tables_dir, "mail_messages"), S.SAMPLE_AS_OF).select(
        "message_id", "received_ts", "sender")


def serial_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report data row's first cell read as a sale time: a day serial (fraction = time
    of day, to the millisecond), ISO text, or NULL when blank."""
    cells = table(spark, tables_dir, "report_cells").where(F.col("row_no") > 1)
    raw = F.get(F.col("cells"), 0)
    return cells.select("message_id", "attachment_no", "row_no", raw.alias("raw"),
                        parse_sale_time(raw).alias("fecha_de_venta"))


def _decoded_by_layout(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    decoded = SA.decode_reports(table(spark, tables_dir, "report_cells")).where(F.col("layout") == layout)
    cols = list(S.SALES_COLUMNS if layout == "home" else S.SALES_COLUMNS[:8])
    return decoded.select("message_id", "attachment_no", "row_no", *cols)


def sales_conform_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-layout report rows under the sales table's nine column names."""
    return _decoded_by_layout(spark, tables_dir, "home")


def sales_conform_mobile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile-layout report rows: the first eight columns by position, renamed."""
    return _decoded_by_layout(spark, tables_dir, "mobile")


def month_to_date_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded report rows dated on or after the run month's first day (undated rows fail)."""
    decoded = SA.decode_reports(table(spark, tables_dir, "report_cells"))
    return decoded.where(F.col("fecha_de_venta") >= ntz(month_start(S.SAMPLE_AS_OF)))


def load_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded report rows stamped with the load time (upload_at)."""
    decoded = SA.decode_reports(table(spark, tables_dir, "report_cells"))
    return decoded.withColumn("upload_at", ntz(S.SAMPLE_RUN_TS))
