"""Tax rate areas: one row per area with its total rate and its named levies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells as c
from ..functions.keys import digits_key
from ..operators.contracts import require_columns, trim_headers
from ..operators.ordering import first_per_key
from ..operators.validation import rule_report
from ..sources.tables import carry_order

RATE_COLUMNS = ("county", "fiscal_year", "tra", "total_rate_pct", "is_unitary", "components")
RATE_OUTPUT = ("tax_rate_area", "total_tax_rate_pct", "tax_rate_components")
LEVY_TOLERANCE = Decimal("0.0001")
LEVIES_OFF_SHARE = 0.01

_RATE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_levies(components):
    """`*NAME=1.0; OTHER=0.02` -> array of (name, rate_pct) in order.

    Each piece splits at its last '='; pieces without one, or whose rate is not
    a number, are skipped; names lose surrounding spaces and leading '*'.
    An empty result is null.
    """
    pieces = F.split(components, ";")
    parsed = F.transform(
        pieces,
        lambda p: F.struct(
            F.regexp_extract(p, r"(?s)^(.*)=[^=]*$", 1).alias("name"),
            F.regexp_extract(p, r"(?s)^.*=([^=]*)$", 1).alias("rate_text"),
            p.contains("=").alias("has_eq"),
        ),
    )
    kept = F.filter(parsed, lambda x: x["has_eq"] & c.strip(x["rate_text"]).rlike(_RATE_TEXT))
    levies = F.transform(
        kept,
        lambda x: F.struct(
            c.strip(F.regexp_replace(c.strip(x["name"]), r"^\*+", "")).alias("name"),
            c.strip(x["rate_text"]).cast("double").alias("rate_pct"),
        ),
    )
    return F.when(F.size(levies) > 0, levies)


def _rate_rows(raw: DataFrame, county: str) -> DataFrame:
    df = require_columns(trim_headers(raw), RATE_COLUMNS, "rate table")
    return df.filter(F.lower(c.strip(F.col("county"))) == county.lower()).select(
        "fiscal_year",
        digits_key(F.col("tra")).alias("tax_rate_area"),
        c.real(F.col("total_rate_pct")).alias("total_tax_rate_pct"),
        parse_levies(F.col("components")).alias("levies"),
        *carry_order(df),
    ).filter(F.col("tax_rate_area").isNotNull())


def rates_by_fiscal_year(raw: DataFrame, county: str) -> DataFrame:
    """Every delivered rate row of one county with its fiscal year, delivery order kept."""
    rows = _rate_rows(raw, county)
    return rows.select("fiscal_year", "tax_rate_area", "total_tax_rate_pct", F.to_json("levies").alias("tax_rate_components"), *carry_order(rows))


def rate_table(raw: DataFrame, county: str) -> DataFrame:
    """Cleaned rate rows of one county with the parsed levy array (`levies`)."""
    first = first_per_key(_rate_rows(raw, county).drop("fiscal_year"), "tax_rate_area")
    return first.select(
        "tax_rate_area", "total_tax_rate_pct", F.to_json("levies").alias("tax_rate_components"), "levies"
    )


def clean_tax_rates(raw: DataFrame, county: str) -> DataFrame:
    """One row per tax rate area of `county`: total rate and levy JSON."""
    return rate_table(raw, county).select(*RATE_OUTPUT)


def _exact(rate: Column) -> Column:
    """A rate as a decimal, so that sums and the tolerance aren't blurred by binary fractions."""
    return rate.cast("decimal(28,10)")


def _levy_sum() -> Column:
    return F.aggregate("levies", _exact(F.lit(0)), lambda total, x: _exact(total + F.coalesce(_exact(x["rate_pct"]), _exact(F.lit(0)))))


def _levies_off() -> Column:
    return F.abs(_levy_sum() - _exact(F.col("total_tax_rate_pct"))) > F.lit(LEVY_TOLERANCE)


def reconcile_levies(rates: DataFrame) -> DataFrame:
    """Compare each area's levy sum with its stated total (areas with both)."""
    has = rates.filter(F.col("levies").isNotNull() & F.col("total_tax_rate_pct").isNotNull())
    return has.select(
        "tax_rate_area", "total_tax_rate_pct",
        _levy_sum().cast("double").alias("levy_sum"),
        F.size("levies").cast("long").alias("levy_count"),
        _levies_off().alias("off"),
    )


def validate_rates(rates: DataFrame) -> DataFrame:
    """Rule report of a cleaned rate table, including levy reconciliation."""
    both = F.col("levies").isNotNull() & F.col("total_tax_rate_pct").isNotNull()
    off = both & _levies_off()
    share = F.count_if(off) / F.nullif(F.count_if(both), F.lit(0))
    return rule_report(
        rates,
        {
            "null_tax_rate_area": F.col("tax_rate_area").isNull(),
        },
        {
            "duplicate_tax_rate_area": F.count("*") - F.count_distinct("tax_rate_area"),
            "null_rate": F.count_if(F.col("total_tax_rate_pct").isNull()),
            "levies_off": F.when(F.coalesce(share, F.lit(0.0)) > LEVIES_OFF_SHARE, 1).otherwise(0),
        },
    )

