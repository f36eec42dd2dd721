"""Column expressions shared by the operators.

All of them are native Spark expressions, so they run inside whole-stage
code generation; ratios that must round exactly are computed in integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.config import NO_COLOUR, TIE_LABEL

# Date layouts accepted in the raw feed, tried in this order; two-digit years are 20yy.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yy")


def blank_to_null(name: str) -> Column:
    """The text column, with empty text read as missing."""
    return F.nullif(F.col(name), F.lit(""))


def parse_match_date(name: str) -> Column:
    """First date layout that parses the text, else null."""
    return F.coalesce(*[F.try_to_date(F.col(name), fmt) for fmt in DATE_FORMATS])


def iso_date(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def strip_leading_quote(name: str) -> Column:
    """Drop one stray leading double quote, nothing else."""
    return F.regexp_replace(F.col(name), r'^"', "")


def result_label(winner: Column) -> Column:
    """The winner, or Tie when there is none (empty text counts as none)."""
    return F.coalesce(F.nullif(winner, F.lit("")), F.lit(TIE_LABEL))


def colour_or_black(colour: Column) -> Column:
    return F.coalesce(colour, F.lit(NO_COLOUR))


def half_up_hundredths(num_sql: str, den_sql: str) -> Column:
    """Hundredths of num/den rounded half up, exactly in integers; 0 when den is 0.

    Both arguments are non-negative integer SQL expressions.
    """
    return F.expr(
        f"CASE WHEN ({den_sql}) = 0 THEN CAST(0 AS BIGINT) "
        f"ELSE (200 * CAST({num_sql} AS BIGINT) + ({den_sql})) div (2 * ({den_sql})) END"
    )


def hundredths_to_double(col: Column) -> Column:
    return (col / F.lit(100)).cast("double")


def truncated_ratio(num_sql: str, den_sql: str) -> Column:
    """trunc(100 * num / den), multiplying first and truncating toward zero; 0 when den is 0."""
    return F.expr(
        f"CASE WHEN ({den_sql}) = 0 OR ({den_sql}) IS NULL THEN CAST(0 AS BIGINT) "
        f"ELSE (100 * CAST({num_sql} AS BIGINT)) div ({den_sql}) END"
    )


def scorebook_tenths(balls_sql: str) -> str:
    """Overs in scorebook form, in tenths: 8 balls are 1.2 overs, so 12 tenths."""
    return f"(10 * (({balls_sql}) div 6) + ({balls_sql}) % 6)"


def scorebook_overs(balls_sql: str) -> Column:
    return F.expr(f"CAST(({balls_sql}) div 6 AS DOUBLE) + CAST(({balls_sql}) % 6 AS DOUBLE) / 10")


def single_precision(col: Column) -> Column:
    """Round a double to the nearest single-precision float and widen it back."""
    return col.cast("float").cast("double")


def trunc_to_long(col: Column) -> Column:
    """Truncate a double toward zero."""
    return col.cast("bigint")


def is_integer_text(col: Column) -> Column:
    """Decimal integer text with no surrounding blanks."""
    return col.rlike(r"^-?[0-9]+$")
