"""Column expressions shared by the reports.

Each function maps input columns to one output column using Spark built-ins
only, so the expressions stay inside whole-stage code generation. Text that
is not a number becomes NULL through ``try_cast`` whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levelscope import config


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing space characters only; tabs stay."""
    return F.btrim(col_or(c), F.lit(" "))


def clean_code(c: str | Column) -> Column:
    """Item code or group as matched: spaces trimmed, then upper-cased."""
    return F.upper(trim_spaces(c))


def family_key(c: str | Column) -> Column:
    """Game family as compared: upper-cased, not trimmed."""
    return F.upper(col_or(c))


def attempts_to_win(result: str | Column = "round_result_cd", attempt: str | Column = "attempt_num",
                    cap: int = config.ATTEMPT_CAP) -> Column:
    """The attempt number of a win below the outlier cap, else 0.

    Only the exact result ``'win'`` counts; outlier rounds keep their row and
    contribute 0.
    """
    a = col_or(attempt)
    return F.when((col_or(result) == F.lit("win")) & (a < F.lit(cap)), a).otherwise(F.lit(0)).cast("int")


def number(text: Column) -> Column:
    """The number that a text holds, or NULL: words such as ``NaN`` and endings such as ``12d`` are not numbers."""
    well_formed = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z")
    value = F.when(well_formed, text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def sum_int_list(text: Column) -> Column:
    """Sums a text list of integers such as ``'[3, 4,5]'``.

    Brackets are stripped at both ends, parts are split on ``','`` and read as
    integers with surrounding white space ignored. An empty list, any part
    that is not an integer or a sum beyond 64 bits makes the result NULL.
    """
    parts = F.split(F.btrim(text, F.lit("[]")), ",")
    numbers = F.transform(parts, lambda p: F.trim(p).try_cast("bigint"))
    total = F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x))
    return total.cast("double")


def items_cleared(family: str | Column = "application_family_name", telemetry: str | Column = "round_end_map",
                  rules: tuple[tuple[str, str, bool], ...] = config.ITEMS_CLEARED_KEYS) -> Column:
    """One items-cleared measure from the per-family telemetry encodings."""
    fam = family_key(family)
    bag = col_or(telemetry)
    expr = None
    for fam_name, key, is_list in rules:
        raw = F.try_element_at(bag, F.lit(key))
        value = sum_int_list(raw) if is_list else number(raw)
        expr = F.when(fam == F.lit(fam_name), value) if expr is None else expr.when(fam == F.lit(fam_name), value)
    return expr.otherwise(F.lit(None).cast("double"))


def reshuffle(telemetry: str | Column = "round_end_map") -> Column:
    """Reshuffles from key ``shuffle``: 0 when absent, NULL when not an integer."""
    raw = F.try_element_at(col_or(telemetry), F.lit("shuffle"))
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).otherwise(raw.try_cast("bigint"))


def mean_fps(telemetry: str | Column = "round_end_map") -> Column:
    """Frame rate from ``avg_fps`` when it has a value, else from ``fps``."""
    bag = col_or(telemetry)
    avg = F.try_element_at(bag, F.lit("avg_fps"))
    fps = F.try_element_at(bag, F.lit("fps"))
    return F.when(avg.isNotNull(), number(avg)).otherwise(number(fps))


def duration_minutes(millis: str | Column = "round_seconds_qty") -> Column:
    """Milliseconds to minutes, rounded half up to 3 decimals (exact decimal arithmetic)."""
    minutes = col_or(millis).cast("decimal(20,0)") / F.lit(60000).cast("decimal(20,0)")
    return F.round(minutes, 3).cast("double")


def moves_bucket(moves_left: str | Column) -> Column:
    """Label of the number of moves left; negatives fall into ``'11+'``."""
    m = col_or(moves_left)
    return (
        F.when(m.isNull(), F.lit("Not Informed"))
        .when(m.between(0, 3), m.cast("string"))
        .when(m.between(4, 5), F.lit("4-5"))
        .when(m.between(6, 10), F.lit("6-10"))
        .otherwise(F.lit("11+"))
    )


def content_label(order_num: str | Column, zero_or_less: str | None) -> Column:
    """Main or side content from the lookup's level order.

    Orders 1 to 100000 are main content; no match, NULL or larger orders are
    side content. ``zero_or_less`` is the label of orders at or below zero,
    which the gameplay report leaves NULL and the churn report calls side
    content.
    """
    o = col_or(order_num)
    low = F.lit(zero_or_less) if zero_or_less is not None else F.lit(None).cast("string")
    return (
        F.when(o.isNull(), F.lit("Side Content"))
        .when(o <= 0, low)
        .when(o <= config.MAIN_CONTENT_MAX, F.lit("Main Content"))
        .otherwise(F.lit("Side Content"))
    )


def short_version(version: str | Column) -> Column:
    """``major.minor`` of a version text; shorter versions pass through."""
    return F.substring_index(col_or(version), ".", 2)


def payer_desc(payer: str | Column = "payer_ind") -> Column:
    p = col_or(payer)
    return F.when(p == 0, F.lit("Non-Payer")).when(p == 1, F.lit("Payer")).otherwise(F.lit(None).cast("string"))


def revenue_cents(revenue: str | Column = "lifetime_gross_revenue") -> Column:
    """Lifetime revenue rounded half up to cents."""
    return F.round(col_or(revenue), 2).cast("decimal(17,2)")


def vip_flag(revenue: str | Column = "lifetime_gross_revenue", threshold: int = config.VIP_THRESHOLD) -> Column:
    """1 when rounded revenue reaches the threshold; 0 otherwise or when NULL."""
    return F.when(revenue_cents(revenue) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def level_band(level: str | Column, edges: tuple[int, ...] = config.LEVEL_BAND_EDGES) -> Column:
    """Progression band: ``'No Level'``, ``'Levels lo - hi'``, ``'Levels <last>+'`` or ``'Others'``."""
    m = col_or(level)
    expr = F.when(m.isNull(), F.lit("Others")).when(m <= 0, F.lit("No Level"))
    low = 1
    for high in edges:
        expr = expr.when(m <= high, F.lit(f"Levels {low} - {high}"))
        low = high + 1
    return expr.otherwise(F.lit(f"Levels {edges[-1]}+"))


def text_date(text: str | Column) -> Column:
    """Date of a ``yyyy-MM-dd`` text, alone or followed by a time of day.

    Any other text, ``'n/a'`` and NULL included, gives NULL.
    """
    t = col_or(text)
    head = F.substring(t, 1, 10)
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z")
    return F.when(well_formed, head.try_cast("date"))
