"""Column helpers: number and key parsing, state codes, points and time arithmetic.

Every helper returns a JVM-side ``Column`` expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The 50 US states and their postal codes. The District of Columbia and the
# territories are deliberately absent: their rows get no county key.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO",
    "Montana": "MT", "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ",
    "New Mexico": "NM", "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH",
    "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virginia": "VA", "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number; NULL stays NULL."""
    return F.trim(col_of(c)).rlike(PLAIN_NUMBER)


def to_number(c) -> Column:
    """Text to double when it is a plain decimal number, else NULL ('1,234', '72F', blank)."""
    text = F.trim(col_of(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def nan_to_null(c) -> Column:
    """Treat a floating NaN as missing, as the analysis does everywhere."""
    v = col_of(c)
    return F.when(~F.isnan(v), v)


def blank_to_null(c) -> Column:
    v = col_of(c)
    return F.when(F.trim(v) != "", v)


def normalize_key(c, what: str = "key") -> Column:
    """Make '01001', '1001' and '1001.0' the same integer key.

    Blank or NULL text gives NULL. A fractional or non-numeric key fails the job,
    because silently truncating it would attach rows to the wrong county.
    """
    text = F.trim(col_of(c))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("bigint"))
        .when(whole != "", whole.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text)).cast("bigint"))
    )


def state_code(c, codes: dict | None = None) -> Column:
    """Postal code of a full state name; NULL for names outside the map."""
    mapping = codes or STATE_CODES
    pairs = []
    for name, code in mapping.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def county_key(name, state, codes: dict | None = None) -> Column:
    """'Name, ST' label; NULL when the name is NULL or the state has no code."""
    return F.concat(col_of(name), F.lit(", "), state_code(state, codes))


def number_text(c) -> Column:
    """Shortest text of a double, without a trailing '.0' for whole values."""
    return F.regexp_replace(col_of(c).cast("string"), r"\.0$", "")


def point_wkt(x, y) -> Column:
    """Well-known text of a point: POINT (x y)."""
    return F.concat(F.lit("POINT ("), number_text(x), F.lit(" "), number_text(y), F.lit(")"))


def parse_timestamp(c) -> Column:
    """Text such as '2023-01-01 00:15:00' to a zone-less timestamp; with ANSI semantics
    text that is not a timestamp fails the job instead of becoming NULL. NULL stays NULL."""
    return F.to_timestamp_ntz(col_of(c))


def add_minutes(ts, minutes: int) -> Column:
    return col_of(ts) + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def hours_between(start, end) -> Column:
    """Elapsed fractional hours between two timestamps."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(3.6e9)
