"""Phone expressions: text conversion, normalisation, validity and suffixes.

Phones are always text. Validation follows the national numbering plan the campaigns
dial: a landline is '60' + 8 digits and a mobile '3' + 9 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.settings import LANDLINE_PREFIX, MOBILE_PREFIX, VALID_PHONE_PATTERN

# A numeric spreadsheet cell read as text: digits followed by '.0'.
WHOLE_FLOAT_PATTERN = r"^([0-9]+)\.0\z"


def digits_only(raw: Column) -> Column:
    """Digits of a phone cell; a cell written as '<digits>.0' stands for those digits."""
    return F.when(raw.rlike(WHOLE_FLOAT_PATTERN), F.regexp_extract(raw, WHOLE_FLOAT_PATTERN, 1)).otherwise(
        F.regexp_replace(raw, r"[^0-9]", "")
    )


def is_valid_phone(phone: Column, pattern: str = VALID_PHONE_PATTERN) -> Column:
    return phone.rlike(pattern)


def normalize_phone(raw: Column, pattern: str = VALID_PHONE_PATTERN) -> Column:
    """A valid 10-digit phone, or '' when the cell gives none (NULL stays NULL)."""
    d = digits_only(raw)
    return F.when(d.rlike(pattern), d).otherwise(F.when(raw.isNotNull(), F.lit("")))


def phone_kind(phone: Column) -> Column:
    """'mobile', 'landline' or 'rejected' for a normalised phone."""
    return (
        F.when(phone.startswith(MOBILE_PREFIX), F.lit("mobile"))
        .when(phone.startswith(LANDLINE_PREFIX), F.lit("landline"))
        .otherwise(F.lit("rejected"))
    )


def phone_suffix(sender: Column, length: int = 10) -> Column:
    """Last `length` characters (all of a shorter text): drops a country code unchecked."""
    return F.right(sender, F.lit(length))


def identifier_text(value: Column) -> Column:
    """An identifier cell as text: whole numbers lose a trailing '.0', NULL stays NULL."""
    return F.when(value.rlike(WHOLE_FLOAT_PATTERN), F.regexp_extract(value, WHOLE_FLOAT_PATTERN, 1)).otherwise(value)
