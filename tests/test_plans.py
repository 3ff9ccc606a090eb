"""Physical plans: column pruning at the scan, no Python outside geometry and workbooks."""

from __future__ import annotations

from rollcraft import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_stay_in_the_jvm(spark, small):
    for name in ("clean_secured_roll", "clean_unsecured_roll", "clean_transfer_list", "build_multifile_roll",
                 "enrich_last_sale", "sales_ratio_study", "levy_revenue_by_levy"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.route_valuation_approach(spark, small))
    assert "ReadSchema: struct<MAPB:string,PG:string,PCL:string,PSUB:string,LAND_USE_CODE:string" in plan
    geo = _plan(jobs.enrich_parcel_geometry(spark, small))
    assert "ReadSchema: struct<apn:string,longitude:double,latitude:double,geometry:binary" in geo


def test_rate_table_join_is_small_side(spark, small):
    plan = jobs.enrich_tax_rates(spark, small)
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final
