"""List-cell helpers: reductions over array columns and list cells stored as text.

List cells travel between stages either as real arrays (Parquet) or as
bracketed text (delimited files). All helpers are higher-order array
expressions that run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyscope.functions.columns import PLAIN_NUMBER, col_of

# One quoted name in a list cell: single or double quotes, backslash escapes allowed. The
# repeats are possessive: they never step back, so long cells need no deep stack.
_QUOTED_ITEM = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_NAME_LIST_SHAPE = rf"""^\[\s*(?:(?:{_QUOTED_ITEM})(?:\s*,\s*(?:{_QUOTED_ITEM}))*+)?\s*,?\s*\]$"""


def list_sum_double(c) -> Column:
    """Sum of a list as double: 0 for an absent or empty list, NULL when an item is NULL."""
    a = col_of(c)
    return F.when(F.size(a) > 0, F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double"))).otherwise(F.lit(0.0))


def list_sum_long(c) -> Column:
    """Sum of an integer list under the same rules as ``list_sum_double``."""
    a = col_of(c)
    return F.when(F.size(a) > 0, F.aggregate(a, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))) \
        .otherwise(F.lit(0).cast("bigint"))


def list_mean(c) -> Column:
    """Mean of a list under the same rules as ``list_sum_double``."""
    a = col_of(c)
    return F.when(F.size(a) > 0, list_sum_double(a) / F.size(a)).otherwise(F.lit(0.0))


def _plain_item(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("nan"))


def _quoted_item(x: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(x.cast("string"), r"\\", r"\\\\"), "'", r"\\'")
    return F.when(x.isNull(), F.lit("nan")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def render_list_text(c, quote_items: bool = False) -> Column:
    """Render an array as bracketed text: ``[1.5, 2.0]``; NULL items as ``nan``.

    String items are quoted (``'a'``) so that names holding commas stay one item.
    A NULL array stays NULL.
    """
    a = col_of(c)
    item = _quoted_item if quote_items else _plain_item
    return F.when(a.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(a, item), ", "), F.lit("]")))


def _tokens(text: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(F.trim(text), r"^\[", ""), r"\]$", "")
    return F.when(F.trim(inner) == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(inner, ","), lambda t: F.trim(t)))


def _token_value(t: Column) -> Column:
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def _token_ok(t: Column) -> Column:
    return t.rlike(PLAIN_NUMBER) | (F.lower(t) == "nan")


def parse_number_list_lenient(c) -> Column:
    """Restore a number list from text, leniently.

    ``[1.5, 2]`` gives [1.5, 2.0]; a bare number gives one item; ``nan`` gives a
    NULL item; one bad token empties the list; a missing cell gives [NULL].
    """
    text = col_of(c)
    toks = _tokens(text)
    parsed = F.transform(toks, _token_value)
    bad = F.exists(toks, lambda t: ~_token_ok(t))
    return (
        F.when(text.isNull(), F.array(F.lit(None).cast("double")))
        .when(bad, F.array().cast("array<double>"))
        .otherwise(parsed)
    )


def parse_number_list_strict(c) -> Column:
    """Restore a number list from text strictly: a missing cell gives [], while a bad
    token or the empty list ``[]`` fails the job."""
    text = col_of(c)
    toks = _tokens(text)
    bad = F.exists(toks, lambda t: ~_token_ok(t))
    return (
        F.when(text.isNull(), F.array().cast("array<double>"))
        .when(F.size(toks) == 0,
              F.raise_error(F.concat(F.lit("empty list cell: "), text)).cast("array<double>"))
        .when(bad, F.raise_error(F.concat(F.lit("bad token in list cell: "), text)).cast("array<double>"))
        .otherwise(F.transform(toks, _token_value))
    )


def count_names_in_text(c) -> Column:
    """Number of quoted names in a list cell such as ``['a, b', "O'N"]``.

    Missing, blank or malformed text (a bare ``nan`` item, an unclosed list) gives 0.
    """
    text = F.trim(col_of(c))
    return (
        F.when(text.isNull() | ~text.rlike(_NAME_LIST_SHAPE), F.lit(0).cast("bigint"))
        .otherwise(F.regexp_count(text, F.lit(_QUOTED_ITEM)).cast("bigint"))
    )
