"""Parcel and rate-area keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cells import _col

# Part widths of the display parcel number: map book, page, parcel, sub-parcel,
# plus the account suffix on the unsecured roll.
SECURED_APN_WIDTHS = (3, 4, 3, 4)
UNSECURED_APN_WIDTHS = (3, 4, 3, 4, 4)


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with zeros to `width`, never truncating a longer value."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def parcel_id(parts: Sequence[Column], widths: Sequence[int]) -> Column:
    """Zero-padded parts joined by '-'; null when any part is null."""
    pieces: list[Column] = []
    for i, (p, w) in enumerate(zip(parts, widths, strict=True)):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(zero_pad(p, w))
    return F.concat(*pieces)


def match_key(c: Column | str) -> Column:
    """Join key of a parcel number: its ASCII letters and digits, upper-cased."""
    return F.nullif(F.upper(F.regexp_replace(_col(c), "[^0-9A-Za-z]+", "")), F.lit(""))


def digits_key(c: Column | str) -> Column:
    """Digits of a rate-area code in order ('54-319' -> '54319'); empty is null."""
    k = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(k != "", k)
