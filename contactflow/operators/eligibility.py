"""Ordered suppression rules over the contact base.

Rules run in order and each sees the result of the one before, so the result depends on
the order: the sold rule replaces any earlier reason, the later rules only touch rows that
are still eligible, and nothing restores eligibility or clears a flag.

All list rules share one lookup: the suppression entries are reduced to one row per phone
with one boolean per list kind (a partial aggregation, so a phone listed millions of times
costs one row after the map side), then joined once to the base on phone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow import settings as S

ELIGIBILITY_COLUMNS = ("phone", "network", "apto", "motivo_no_apto",
                       "exclusion_ventas", "exclusion_blacklist", "exclusion_pospago")


@dataclass(frozen=True)
class ListRule:
    """Phones on the list (per `listed`, a column of the lookup) get `flag` = 1; when
    `reason` is set they also become ineligible with that reason. `only_eligible` guards
    the rule with apto = 1."""

    listed: str
    flag: str
    reason: str | None
    only_eligible: bool


@dataclass(frozen=True)
class PredicateRule:
    """Eligible rows matching `predicate(row)` become ineligible with `reason`."""

    reason: str
    predicate: object  # callable: DataFrame -> Column


def carrier_rule(allowed: Sequence[str] = S.ALLOWED_CARRIERS, reason: str = S.REASON_CARRIER) -> PredicateRule:
    """A non-NULL network outside the allow-list (exact text) excludes the phone."""
    return PredicateRule(reason, lambda df: F.col("network").isNotNull() & ~F.col("network").isin(*allowed))


def prefix_rule(prefix: str = S.MOBILE_PREFIX, reason: str = S.REASON_PREFIX) -> PredicateRule:
    """A non-NULL phone whose first character is not `prefix` is excluded."""
    return PredicateRule(reason, lambda df: F.col("phone").isNotNull() & ~F.col("phone").startswith(prefix))


def default_rules() -> list:
    """Sold, blacklist, postpaid, carrier and prefix rules, in that order."""
    return [
        ListRule("on_sold", "exclusion_ventas", S.REASON_SOLD, only_eligible=False),
        ListRule("on_blacklist", "exclusion_blacklist", S.REASON_BLACKLIST, only_eligible=True),
        ListRule("on_postpaid", "exclusion_pospago", None, only_eligible=True),
        carrier_rule(),
        prefix_rule(),
    ]


def list_lookup(entries: DataFrame, sold_prefix: str = S.SOLD_LIST_PREFIX,
                blacklist: str = S.BLACKLIST, postpaid: str = S.POSTPAID_LIST) -> DataFrame:
    """One row per listed phone with a boolean per list kind. NULL phones match nothing."""
    name = F.col("list_name")
    return (
        entries.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.max(name.startswith(sold_prefix)).alias("on_sold"),
            F.max(name == blacklist).alias("on_blacklist"),
            F.max(name == postpaid).alias("on_postpaid"),
        )
    )


def sold_phones(lists: Iterable[DataFrame], phone_col: str = "phone") -> DataFrame:
    """Stack the phones of several sold-phone tables (bag union)."""
    frames = [df.select(F.col(phone_col).alias("phone")) for df in lists]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def apply_rules(base: DataFrame, lookup: DataFrame, rules: Sequence | None = None) -> DataFrame:
    """Apply the rules in order. Each rule assigns all of its columns at once, so every
    assignment in a rule sees the same (previous) apto."""
    rules = list(rules) if rules is not None else default_rules()
    list_cols = [r.listed for r in rules if isinstance(r, ListRule)]
    joined = base.join(lookup.select("phone", *list_cols), on="phone", how="left")
    for rule in rules:
        apto = F.col("apto")
        if isinstance(rule, ListRule):
            hit = F.coalesce(F.col(rule.listed), F.lit(False))
            if rule.only_eligible:
                hit = hit & (apto == 1)
            updates = {rule.flag: F.when(hit, F.lit(1)).otherwise(F.col(rule.flag))}
            if rule.reason is not None:
                updates["apto"] = F.when(hit, F.lit(0)).otherwise(apto)
                updates["motivo_no_apto"] = F.when(hit, F.lit(rule.reason)).otherwise(F.col("motivo_no_apto"))
            joined = joined.withColumns(updates)
        else:
            hit = (apto == 1) & F.coalesce(rule.predicate(joined), F.lit(False))
            joined = joined.withColumns({
                "apto": F.when(hit, F.lit(0)).otherwise(apto),
                "motivo_no_apto": F.when(hit, F.lit(rule.reason)).otherwise(F.col("motivo_no_apto")),
            })
    return joined.select(*base.columns)
