"""Physical plans: filters reach the scans, and no job pairs rows by a cartesian product."""

import pytest

from starspark.plans import queries, validation
from starspark.plans.loads import replayed
from starspark.plans.refresh import line_candidates
from starspark.sources.extracts import read_extracts
from starspark.sources.members import latest_line_versions, member_source
from starspark.specs import SPECS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    queries.customer_source, queries.salesperson_source, queries.product_source,
    queries.order_lines_with_headers, queries.member_row_hashes, queries.source_snapshot_changes,
    queries.late_arriving_orders, queries.repeated_source_rows, queries.source_intake_checks,
    queries.calendar_from_orders, queries.legacy_duplicate_keys, queries.legacy_invalid_intervals,
    queries.legacy_products_as_of, queries.sales_star, queries.sales_star_current_only,
    queries.restored_member_gaps, queries.customer_version_timeline, queries.customers_as_of,
    queries.skipped_order_lines, queries.ignored_line_edits, queries.resolved_order_lines,
    queries.member_change_labels, queries.history_log_writes, queries.fact_load_batches,
    validation.duplicate_warehouse_keys, validation.orphan_fact_keys, validation.uncovered_members,
    validation.ineligible_salespeople, validation.constraint_violations,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products(spark, data_dir, job):
    folder = f"{data_dir}/sf0.001"
    replayed(spark, folder)
    text = plan_text(job(spark, folder))
    assert not any(f in text for f in FORBIDDEN), text


def test_extract_filter_and_columns_reach_the_scan(spark, data_dir):
    ex = read_extracts(spark, f"{data_dir}/sf0.001")
    for spec in SPECS:
        df = member_source(ex, spec, 3)
        text = df._jdf.queryExecution().executedPlan().toString()
        pushed = text.split("PushedFilters: [")[1].split("]")[0]
        assert "EqualTo(extract_no,3)" in pushed, text
        assert "extracted_at" not in text.split("ReadSchema")[1].split("\n")[0], text


def test_lines_are_grouped_only_after_the_shuffle(spark, data_dir):
    lines = read_extracts(spark, f"{data_dir}/sf0.001").order_lines
    wh, _ = replayed(spark, f"{data_dir}/sf0.001")
    for latest in (latest_line_versions(lines), line_candidates(wh, lines, wh.state())[0]):
        above, below = plan_text(latest).split("Exchange hashpartitioning(order_line_id", 1)
        assert "Aggregate" in above and "Aggregate" not in below, above + below
