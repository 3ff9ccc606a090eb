"""Cell typing rules for raw text deliveries.

Every raw cell arrives as text.  These functions turn a text column into a
clean string, a whole number, a real number or a date.  Bad input gives null,
never an error, and every rule is idempotent (applying it to its own output
gives the same output).  All are native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII whitespace, the
# information separators 0x1C-0x1F, NEL, no-break space and the Unicode spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regex class body, so patterns need no Unicode flag
# (which slows every character test).
WHITESPACE_CLASS = "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Cell values that mean "no value" in spreadsheet and pandas exports.
NULL_WORDS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Extra words a blank part of the unsecured roll may hold, compared in lower case.
BLANK_WORDS = ("nan", "none", "<na>", "nat")

_WHOLE_TEXT = r"^[+-]?[0-9]{1,18}$"
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_REAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(**columns: Column) -> Column:
    """The columns, computed once a row: a generator keeps them out of the filters and expressions that use them."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def text_of(t: Column) -> Column:
    """TEXT of a column already stripped."""
    return F.when(~t.isin("", *NULL_WORDS), t)


def text(c: Column | str) -> Column:
    """TEXT: stripped string; empty or a null word becomes null."""
    return text_of(strip(c))


def text_columns(df: DataFrame, names: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    """The columns `names` by the TEXT rule, and `others` as they are.

    Cells are stripped in a step of its own, so each is stripped once, not each time that the rule reads it.
    """
    stripped = df.select(*[strip(F.col(x)).alias(x) for x in names], *others)
    return stripped.select(*[text_of(F.col(x)).alias(x) for x in names], *others)


def blank_of(t: Column) -> Column:
    """BLANK of a column already cleaned by TEXT."""
    return F.when(~F.lower(t).isin(*BLANK_WORDS), t)


def blank(c: Column | str) -> Column:
    """BLANK: TEXT, and nan, none, <na>, nat in any case are null too."""
    return blank_of(text(c))


def integer_of(t: Column) -> Column:
    """INTEGER of a column already cleaned by TEXT."""
    s = F.replace(t, F.lit(","), F.lit(""))
    # Nearly all cells are whole numbers, which need no exact decimal.
    return F.when(s.rlike(_WHOLE_TEXT), s.try_cast("long")).when(
        s.rlike(_INTEGER_TEXT),
        F.bround(s.try_cast("decimal(38,18)"), 0).try_cast("long"),
    )


def integer(c: Column | str) -> Column:
    """INTEGER: TEXT without commas, a signed decimal rounded half to even."""
    return integer_of(text(c))


def decimal_value(c: Column | str) -> Column:
    """TEXT without commas as an exact decimal, for sums that round afterwards."""
    s = F.regexp_replace(text(c), ",", "")
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("decimal(38,18)"))


def real_of(t: Column) -> Column:
    """REAL of a column already cleaned by TEXT."""
    s = F.regexp_replace(t, ",", "")
    return F.when(s.rlike(_REAL_TEXT), s.try_cast("double"))


def real(c: Column | str) -> Column:
    """REAL: TEXT without commas, a decimal number as a double."""
    return real_of(text(c))


# Each accepted date layout with the pattern that recognizes it, so a parse is
# only attempted on text of the right shape (a failed parse is costly).
_DATE_SHAPES = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)
_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def date_of(t: Column) -> Column:
    """DATE of a column already cleaned by TEXT."""
    out = F.when(t.rlike(_DATETIME_SHAPE), F.to_date(F.try_to_timestamp(t, F.lit(_DATETIME_FORMAT))))
    for shape, fmt in _DATE_SHAPES:
        out = out.when(t.rlike(shape), F.try_to_date(t, fmt))
    return out


def date_value(c: Column | str) -> Column:
    """DATE: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyyMMdd or M/d/yyyy; time dropped."""
    return date_of(text(c))


def timestamp_value(c: Column | str) -> Column:
    """The DATE formats, keeping the time of day when one is given."""
    t = text(c)
    out = F.when(t.rlike(_DATETIME_SHAPE), F.try_to_timestamp(t, F.lit(_DATETIME_FORMAT)))
    for shape, fmt in _DATE_SHAPES:
        out = out.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(fmt)))
    return out


def yymmdd_date(c: Column | str) -> Column:
    """Six-digit yyMMdd text (zero-padded first); 00-68 is 20xx, 69-99 is 19xx."""
    s = strip(c)
    padded = F.lpad(s, 6, "0")
    yy = padded.substr(1, 2).try_cast("int")
    century = F.when(yy <= 68, F.lit("20")).otherwise(F.lit("19"))
    return F.when(
        s.rlike(r"^[0-9]{1,6}$"),
        F.try_to_date(F.concat(century, padded), "yyyyMMdd"),
    )


def title_of(t: Column) -> Column:
    """Title case of a column already cleaned by TEXT (see title_case)."""
    # initcap capitalizes only after a space, so a marked space is put before each letter
    # that follows another sign, initcap runs, and exactly those spaces are taken out again.
    # The mark, U+FFFF, is no character of any text.
    spaced = F.regexp_replace(t, r"([^\p{L} ])(?=\p{L})", "$1\uffff ")
    return F.replace(F.initcap(spaced), F.lit("\uffff "), F.lit(""))


def title_case(c: Column | str) -> Column:
    """TEXT, then every run of letters starts upper-case and continues lower-case.

    Matches Python's str.title(): O'Brien, Smith-Jones, 42Nd.
    """
    return title_of(text(c))


def plain_number_of(b: Column) -> Column:
    """Whole numbers without leading zeros or a zero fraction (007.0 -> 7); other text stays."""
    return F.regexp_replace(b, r"^(?:\+|(-))?0*([0-9]+?)(?:\.0*)?$", "$1$2")


def collapse_spaces(c: Column | str) -> Column:
    """Runs of whitespace become one space; ends are stripped; empty is null."""
    s = strip(F.regexp_replace(_col(c), f"[{WHITESPACE_CLASS}]+", " "))
    return F.when(s != "", s)


def upper_key(c: Column | str) -> Column:
    """Grouping key for names: TEXT, upper-cased, whitespace runs as one space."""
    return collapse_spaces(F.upper(text(c)))


def sum_present(*parts: Column) -> Column:
    """Sum of the non-null parts; null only when every part is null."""
    any_present = F.coalesce(*parts).isNotNull()
    total = sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))
    return F.when(any_present, total)
