"""Native Column expressions; none of them runs Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixcast.spec import PITCH_MIX, MixSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_mapped(code: Column | str, spec: MixSpec = PITCH_MIX) -> Column:
    """True when the code belongs to a category (exact, case-sensitive); false for null."""
    return F.coalesce(_col(code).isin(*spec.all_codes), F.lit(False))


def category_label(code: Column | str, spec: MixSpec = PITCH_MIX) -> Column:
    """Long category label ('Fastball', ...) of a code; null when unmapped."""
    expr = None
    for cat in spec.categories:
        cond = _col(code).isin(*cat.codes)
        expr = F.when(cond, F.lit(cat.label)) if expr is None else expr.when(cond, F.lit(cat.label))
    return expr


def category_suffix(code: Column | str, spec: MixSpec = PITCH_MIX) -> Column:
    """Short category name ('fb', 'bb', 'os') of a code; null when unmapped."""
    expr = None
    for cat in spec.categories:
        cond = _col(code).isin(*cat.codes)
        expr = F.when(cond, F.lit(cat.suffix)) if expr is None else expr.when(cond, F.lit(cat.suffix))
    return expr


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when den is 0 or null (never NaN, never an error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def display_name(name: Column | str) -> Column:
    """'Last, First' -> 'First Last'.

    Splits at the last comma and drops white space after it; a name without a
    comma is unchanged. 'a, b, c' becomes 'c a, b'.
    """
    return F.regexp_replace(_col(name), r"^(.*),\s*(.*)$", "$2 $1")


def report_title(*parts: Column | str) -> Column:
    """Parts joined by single spaces; string arguments are literals."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(" ", *[c.cast("string") for c in cols])


def percent_label(share: Column | str) -> Column:
    """'57 %': share times 100 rounded to a whole number, ties to even; null stays null."""
    pct = F.bround(_col(share) * F.lit(100.0), 0).cast("long").cast("string")
    return F.concat(pct, F.lit(" %"))


def prior_period(period: Column | str) -> Column:
    """A period given as text or number, minus one; null when it does not parse."""
    return _col(period).cast("string").try_cast("int") - F.lit(1)


def format_stat(value: Column | str, decimals: int) -> Column:
    """Number with thousands separators and a fixed number of decimals; null stays null."""
    return F.format_number(_col(value), decimals)


def scale_to_domain(value: Column | str, lo: float, hi: float) -> Column:
    """Position of value in [lo, hi] from 0 to 1; null outside the range or for null."""
    v = _col(value)
    return F.when(v.between(F.lit(lo), F.lit(hi)), (v - F.lit(lo)) / F.lit(hi - lo))
