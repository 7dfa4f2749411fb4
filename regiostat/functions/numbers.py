"""Locale-aware number parsing and rounding as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed anywhere in a number text: 'R', 'p' and Unicode white space.
_NUMBER_NOISE = r"(?U)[Rp\s\x1c-\x1f]"
# A plain decimal number: optional sign, digits with at most one point, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_noise(c) -> Column:
    return F.regexp_replace(_col(c), _NUMBER_NOISE, "")


def _normalise(s: Column) -> Column:
    has_dot = F.instr(s, ".") > 0
    has_comma = F.instr(s, ",") > 0
    no_dots = F.regexp_replace(s, r"\.", "")
    return (
        F.when(has_dot & has_comma, F.regexp_replace(no_dots, ",", "."))
        .when(s.rlike(r"\.[^.]{3}$"), no_dots)
        .when(has_comma, F.regexp_replace(s, ",", "."))
        .otherwise(s)
    )


def _finite_or_null(normal: Column) -> Column:
    value = F.when(normal.rlike(_DECIMAL), normal.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _to_finite(normal: Column) -> Column:
    return F.coalesce(_finite_or_null(normal), F.lit(0.0))


def with_locale_numbers(df: DataFrame, columns: dict) -> DataFrame:
    """Add one parsed column per ``{name: text column}``, in three projections.

    Parsing many cells in one fused expression overflows the generated-code
    size limit; staging the clean-up keeps every stage compiled and evaluates
    each intermediate text once.
    """
    names = list(columns)
    staged = df.withColumns({f"__s_{n}": _strip_noise(c) for n, c in columns.items()})
    staged = staged.withColumns({f"__n_{n}": _normalise(F.col(f"__s_{n}")) for n in names})
    staged = staged.withColumns({n: _to_finite(F.col(f"__n_{n}")) for n in names})
    return staged.drop(*[f"__s_{n}" for n in names], *[f"__n_{n}" for n in names])


def parse_locale_number(c) -> Column:
    """Rupiah or count text with '.' thousands and ',' decimals -> double.

    'R', 'p' and white space are deleted wherever they stand. Empty, '-' and
    null give 0. If both '.' and ',' occur the dots go and ',' is the decimal
    point; else exactly three characters after the last '.' mark the dots as
    thousands separators; else ',' is the decimal point. Anything that is not
    then a finite decimal number gives 0.
    """
    return _to_finite(_normalise(_strip_noise(c)))


def read_locale_number(c) -> Column:
    """Like :func:`parse_locale_number`, but null where a text holds no number, so a written 0 stays apart."""
    return _finite_or_null(_normalise(_strip_noise(c)))


def truncate_to_long(c) -> Column:
    """Drop the fraction toward zero; values beyond the long range give null."""
    return _col(c).try_cast("long")


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, as the reports print them."""
    scale = float(10 ** places)
    return F.rint(_col(c) * scale) / scale


def round_half_away(c, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero (dashboard figures)."""
    return F.round(_col(c), places)


def zero_if_missing(c) -> Column:
    """Null or NaN -> 0.0, as the statistics and features read missing values."""
    v = _col(c).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))
