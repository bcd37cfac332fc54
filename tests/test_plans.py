"""Plan shapes: work stays in the JVM, filters reach the scan, transforms add no shuffle."""

import os
import re

from tarmac.operators.cleaning import clean_flights
from tarmac.plans import cleaning_jobs, feature_jobs
from tarmac.plans.flights import clean_flight_rows, targeted
from tarmac.plans.features import fit_feature_model


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_jvm_stage_with_pushed_filters(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
    plan = executed(clean_flights(raw))
    assert "EvalPython" not in plan
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(Month)" in plan
    # Column pruning: the twelve dropped columns are never read.
    assert "ArrTime" not in plan.split("ReadSchema:")[1].split("\n")[0].replace("CRSArrTime", "")


def test_the_jvm_can_compile_the_cleaning_code(spark, small_dir, capsys):
    cleaning_jobs.clean_flights(spark, small_dir).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000  # bytes; HotSpot interprets longer methods


def test_feature_transform_adds_no_shuffle(spark, small_dir):
    table = targeted(clean_flight_rows(spark, small_dir), "ArrDelay")
    model = fit_feature_model(table, 0.20)
    plan = executed(model.transform(table))
    assert "EvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "BroadcastHashJoin" in plan


def test_aggregations_combine_before_shuffle(spark, small_dir):
    for df in (cleaning_jobs.cleaning_funnel(spark, small_dir), cleaning_jobs.unknown_code_references(spark, small_dir),
               feature_jobs.category_dictionaries(spark, small_dir)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Python" not in plan
    funnel = executed(cleaning_jobs.cleaning_funnel(spark, small_dir))
    assert "partial_count" in funnel


def test_registered_cleaning_pushes_its_filters(spark, small_dir):
    plan = executed(cleaning_jobs.clean_flights(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Month)" in plan and "Exchange" not in plan
