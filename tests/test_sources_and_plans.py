"""CSV sources and sinks, and the shape of the main physical plans."""

import os
import tempfile

import pytest

from clvforge.operators.cleaning import clean_orders
from clvforge.operators.features import customer_features
from clvforge.plans.pipeline import invoice_features
from clvforge.sources.tables import read_table


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", ["clean", "invoice_features"])
def test_lines_plans_scan_once_and_shuffle_twice(spark, sf001, build):
    lines = read_table(spark, sf001, "invoice_lines")
    df = clean_orders(lines) if build == "clean" else invoice_features(lines)
    plan = _plan(df)
    assert plan.count("Scan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert slow not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(clean_orders(read_table(spark, sf001, "invoice_lines")))
    assert "ReadSchema: struct<Quantity:bigint,InvoiceDate:string,UnitPrice:double,CustomerID:string>" in (
        clean_orders(read_table(spark, sf001, "invoice_lines"))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    )
    assert "Description" not in plan.split("Scan parquet")[1].split("\n")[0]


def test_customer_day_features_without_join(spark, sf001):
    plan = _plan(customer_features(read_table(spark, sf001, "customer_days")))
    assert plan.count("Scan parquet") == 1
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_settings_share_one_plan(spark, sf001):
    from clvforge.config import DEFAULT_CONFIG
    from clvforge.plans.settings import features_per_setting

    lines = read_table(spark, sf001, "invoice_lines")
    many = {f"days_{n}": DEFAULT_CONFIG.replace(active_days=n) for n in range(60, 100)}
    plan = _plan(features_per_setting(lines, many))
    assert plan.count("Scan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2
