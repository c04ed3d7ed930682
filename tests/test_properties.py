"""Properties checked on generated inputs against plain-Python versions of the same rules."""

import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from contactflow.functions.phones import normalize_phone

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Phone cells made up for the test, shaped like typed ones: digits, separators, a
# country-code plus, stray letters and the '.0' a spreadsheet adds to numbers.
phone_chars = st.sampled_from(list("0123456789") * 4 + list(" +-().a\n"))
phone_cells = st.one_of(
    st.none(),
    st.text(phone_chars, max_size=16),
    st.integers(0, 10**10).map(str),
    st.integers(0, 10**10).map(lambda n: f"{n}.0"),
    st.integers(0, 10**9).map(lambda n: f"60{n:08d}"[:10]),
    st.integers(0, 10**9 - 1).map(lambda n: f"3{n:09d}"),
)


def normalize_by_hand(raw):
    if raw is None:
        return None
    whole = re.fullmatch(r"([0-9]+)\.0", raw)
    digits = whole.group(1) if whole else "".join(c for c in raw if "0" <= c <= "9")
    return digits if re.fullmatch(r"60[0-9]{8}|3[0-9]{9}", digits) else ""


@SETTINGS
@given(st.lists(phone_cells, min_size=1, max_size=60))
def test_phone_normalize_matches_rule_and_is_idempotent(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "raw string")
    once = normalize_phone(F.col("raw"))
    rows = df.select(once.alias("p"), normalize_phone(once).alias("pp")).collect()
    assert [r.p for r in rows] == [normalize_by_hand(c) for c in cells]
    assert all(r.p == r.pp for r in rows)


keys = st.one_of(st.none(), st.integers(0, 3))
target_rows = st.lists(st.tuples(keys, keys, st.integers(0, 9), st.one_of(st.none(), st.sampled_from("xyz"))),
                       max_size=12)
batch_rows = st.lists(st.tuples(keys, keys, st.integers(0, 9), st.integers(0, 3)), max_size=12)

TARGET = "k1 int, k2 int, v int, note string"
BATCH = "k1 int, k2 int, v int, ord int"


def _low_none(t):
    return tuple((x is not None, x if x is not None else 0) for x in t)


def upsert_by_hand(target, batch):
    """Last batch row per non-NULL key wins (by ord, then v); untouched and NULL-key rows stay;
    the target's note (greatest, NULL lowest) is kept for overwritten keys."""
    winners = {}
    for k1, k2, v, o in batch:
        if k1 is None or k2 is None:
            continue
        if (k1, k2) not in winners or (o, v) > winners[(k1, k2)]:
            winners[(k1, k2)] = (o, v)
    notes = {}
    for k1, k2, _, note in target:
        if (k1, k2) in winners:
            notes[(k1, k2)] = max(notes.get((k1, k2), (None,)), (note,), key=_low_none)
    out = [r for r in target if (r[0], r[1]) not in winners]
    out += [(k1, k2, v, notes.get((k1, k2), (None,))[0]) for (k1, k2), (_, v) in winners.items()]
    out += [(k1, k2, v, None) for k1, k2, v, _ in batch if k1 is None or k2 is None]
    return sorted(out, key=_low_none)
