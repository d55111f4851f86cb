"""Plan checks: row-at-a-time Python stays out of the jobs, filters and projections reach the
scans, and no job pairs rows without a key except the group fan-out of the availability report."""

import pytest

from sparesight.plans import availability, identifiers, purchasing, replenishment
from tests.compare import data_dir

JOBS = [
    (availability, "availability_report"), (availability, "open_order_totals"),
    (availability, "weekly_part_demand"), (availability, "top_ordered_parts"),
    (availability, "ungrouped_open_order_customers"), (availability, "part_master_gaps"),
    (replenishment, "replenishment_decisions"), (replenishment, "worklist_decisions"),
    (replenishment, "unit_weight_imputation"), (purchasing, "order_entry_lines"),
    (identifiers, "document_part_numbers"), (identifiers, "top_mentioned_parts"),
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, module, name):
    plan = physical(getattr(module, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_keyless_joins(spark, module, name):
    plan = physical(getattr(module, name)(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan
    if name == "availability_report":
        assert "Generate explode" in plan


def test_scan_reads_only_needed_columns(spark):
    df = availability.open_order_totals(spark, data_dir("sf0.001"))
    scans = [ln for ln in physical(df).split("\n") if "order_lines.parquet" in ln]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet [")[1].split("]")[0]
        assert "entered_at" not in columns and "qty" in columns


def test_part_filter_is_pushed_to_scan(spark):
    df = (availability.order_lines_deduplicated(spark, data_dir("sf0.001"))
          .where("part_no = '100000013'"))
    plan = physical(df)
    assert "PushedFilters: [IsNotNull(part_no), EqualTo(part_no,100000013)]" in plan
