"""Physical plans: no Python in the hot path, cleaning inside whole-stage
code generation, only the needed columns read."""

from __future__ import annotations

import pytest

from lastmile import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAIN_JOBS = [
    "kpi_by_client", "kpi_by_vehicle", "kpi_deliveries", "fact_trips", "dim_date", "quality_report",
    "status_changes_between_sheets", "returns_without_trip", "late_workbook_report", "dim_route",
]


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_projection_is_code_generated(spark, small_dir):
    df = jobs.silver_trips_from(spark, small_dir, order_key=False)
    # Adaptive plans show their final, code-generated stages once executed.
    df.collect()
    plan = plan_of(df).split("Initial Plan")[0]
    lines = [ln.strip() for ln in plan.splitlines() if "Project [" in ln]
    assert lines and all(ln.lstrip("+- :").startswith("*(") for ln in lines), lines[:2]


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.kpi_by_client(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "Direccion" not in read_schema and "Comentarionoentrega" not in read_schema


@pytest.fixture()
def large_tables(spark):
    """Spark plans as for tables too large to be broadcast by their size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_sheets_are_not_moved_to_order_their_rows(spark, small_dir, large_tables):
    plan = plan_of(jobs.bronze_trips_from(spark, small_dir).select("row_seq", "Suborden"))
    assert "BroadcastHashJoin [archivo" in plan
    # Only the distinct workbook names and their ranges are joined by a shuffle.
    ranks = plan.index("BroadcastExchange")
    assert "SortMergeJoin" not in plan[:ranks]


def test_large_sheets_are_cleaned_without_moving_their_rows(spark, small_dir, large_tables):
    plan = plan_of(jobs.silver_trips_from(spark, small_dir))
    assert "SortMergeJoin" not in plan[: plan.index("BroadcastExchange")]


def test_distinct_counts_do_not_group_by_combinations(spark, small_dir):
    plan = plan_of(jobs.kpi_by_client(spark, small_dir))
    groups = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert groups and not any("id_ruta" in g.split("functions=")[0] and "patente" in g.split("functions=")[0] and "gid" not in g for g in groups)
