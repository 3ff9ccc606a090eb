"""Builders of small raw deliveries for the tests (all values are made up)."""

from __future__ import annotations

from rollcraft.plans import sacramento as sac
from rollcraft.sources.tables import with_given_order

PLACER_MASTER = ("AsmtStatus Asmt FeeParcel Community StreetDirection Street StreetType StreetNum SpaceApt Zip "
                 "AssesseeName LandUse1 TaxabilityFull Acres TRA CurrentDocDate").split()
PLACER_VALUES = "Asmt TaxYear Land Structure Growing Fixtures PP NetValue HOX OtherExemption".split()
PLACER_HISTORY = "Asmt EventDate DocCode SalesPriceDTT ISGroupSale DocNum TransferorName TransfereeName".split()
PLACER_CHARS = ("Asmt BldgSeq YearBuilt BuildingSF GarageSF Bedrooms Baths HalfBaths Pool Heating Cooling "
                "BuildingType Units ViewCode Fireplace EffYear").split()
CODE_LIST = ["list_name", "ResourceID", "Code", "Descr", "UseCategory", "TransferToTxRoll", "line_no"]
RATES = ["county", "fiscal_year", "tra", "total_rate_pct", "is_unitary", "components"]


def raw(spark, columns, records, ordered=True):
    """A raw all-text frame; each record is a dict of the non-null cells."""
    cols = list(columns)
    data = [tuple([r.get(c) for c in cols] + [i]) for i, r in enumerate(records)]
    schema = ", ".join(f"`{c}` string" for c in cols) + ", `_pos` long"
    df = spark.createDataFrame(data, schema)
    return with_given_order(df, "_pos") if ordered else df.drop("_pos")


def secured(spark, records):
    return raw(spark, sac.SECURED_COLUMNS, records)


def unsecured(spark, records, extra=()):
    return raw(spark, list(sac.UNSECURED_COLUMNS) + list(extra), records)


def transfers(spark, records):
    return raw(spark, sac.TRANSFER_COLUMNS, records)


def code_lists(spark, records):
    cols = CODE_LIST
    data = [tuple(r.get(c) for c in cols) for r in records]
    schema = ", ".join(f"`{c}` string" if c != "line_no" else "`line_no` long" for c in cols)
    return spark.createDataFrame(data, schema)
