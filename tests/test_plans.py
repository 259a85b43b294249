"""Physical plans: the shapes that matter at scale."""

from tillroll.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_broadcasts_the_lookup_and_limits_per_country(spark, small_dir):
    plan = _plan(batch.top_products(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = batch.customer_rfm(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema" in plan
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "FileId" not in schema
    assert "PushedFilters: [IsNotNull(CustomerID)" in plan or "IsNotNull(CustomerID)" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, small_dir):
    plan = _plan(batch.customer_rfm(spark, small_dir))
    assert plan.count("HashAggregate") >= 2


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs whose plans are checked for Python evaluation; product pairs deliberately runs a
# vectorised numpy step per partition and is left out.
JVM_ONLY = [
    "clean_strict", "top_products", "top_products_local", "customer_rfm", "stg_customer_rfm",
    "multi_country_customers", "country_performance", "country_tier_analysis", "quality_report",
    "monthly_country_revenue", "invoice_summary", "returns_summary", "duplicate_line_report",
    "description_variants", "late_line_report", "approx_distinct_customers", "approx_spend_quantiles",
    "cohort_retention", "validate_transactions", "null_profile",
]


def test_jobs_run_without_python_evaluation(spark, small_dir):
    for name in JVM_ONLY:
        plan = _plan(getattr(batch, name)(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name
