"""Collect scan metrics from a query's physical plan."""

from profilemill.session import overridden


def collect_scan_metrics(df):
    """Execute ``df`` and return its row count, physical plan, and the scan's file and output row counts."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        row_count = execution.toRdd().count()
        plan = execution.executedPlan()
    metrics = plan.collectLeaves().head().metrics()
    return (
        row_count,
        plan.toString(),
        metrics.apply("numFiles").value(),
        metrics.apply("numOutputRows").value(),
    )
