"""Replenishment jobs: decisions on suggestion lines and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparesight.functions.fields import date_stamp
from sparesight.operators import reordering, replacements
from sparesight.operators import replenishment as rp
from sparesight.operators.orders import REPORT_WAREHOUSES
from sparesight.operators.reporting import column_widths
from sparesight.plans.availability import DEFAULT_AS_OF, reports_root
from sparesight.sources.sinks import partition_path, write_snapshot
from sparesight.sources.tables import Tables


def replenishment_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Hold, erase or ship decision for every suggestion line."""
    return rp.decisions(Tables(spark, root).replen_suggestions)


def duplicate_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Parts listed more than once for a supplier, with the first line's values."""
    return rp.duplicate_suggestions(Tables(spark, root).replen_suggestions)


def suggestion_line_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Available stock, draw and weight of every suggestion line."""
    return rp.suggestion_line_metrics(Tables(spark, root).replen_suggestions)


def suggestion_line_issues(spark: SparkSession, root: str) -> DataFrame:
    """Line problems that force a hold or an erase."""
    t = Tables(spark, root)
    return rp.line_issues(t.replen_suggestions, t.part_master)


def replenishment_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: lines, parts and decision counts."""
    return rp.run_summary(rp.decide(Tables(spark, root).replen_suggestions))


def air_freight_load(spark: SparkSession, root: str) -> DataFrame:
    """Weight and pieces decided for air freight per supplier and air supplier."""
    return rp.air_freight_load(rp.decide(Tables(spark, root).replen_suggestions))


def replenishment_outbox(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         output_root: str | None = None) -> DataFrame:
    """One message record per destination with decision counts; nothing is sent."""
    location = partition_path(reports_root(spark, "replenishment", output_root), as_of)
    return replenishment_outbox_of(spark, rp.decide(Tables(spark, root).replen_suggestions), as_of, location)


def replenishment_outbox_of(spark: SparkSession, decided: DataFrame, as_of: dt.date, location: str) -> DataFrame:
    """Message records for already computed decisions whose report is written to ``location``."""
    counts = (decided.where(F.col("destination").isNotNull()).groupBy("destination")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("action") == "hold").alias("held"),
                   F.count_if(F.col("action") == "erase").alias("erased"),
                   F.count_if(F.col("action") == "ship").alias("shipped")))
    day = date_stamp(F.lit(as_of), "short")
    destinations = rp.routes(spark).select("destination").distinct()
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "held", "erased", "shipped")]
    return (destinations.join(counts, "destination", "left")
            .select("destination", *filled,
                    F.concat(F.lit(location + "/destination="), F.col("destination")).alias("attachment"),
                    F.concat(F.lit("Replenishment decisions "), F.col("destination"), F.lit(" "), day)
                    .alias("subject"),
                    F.format_string("Replenishment decisions for %s on " + as_of.isoformat()
                                    + ": %d lines, %d held, %d erased, %d shipped.",
                                    F.col("destination"), *[F.coalesce(c, F.lit(0)) for c in
                                                            ("lines", "held", "erased", "shipped")])
                    .alias("body")))


def worklist_part_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Part numbers read from copied suggestion-list lines."""
    return rp.worklist_lines(Tables(spark, root).clip_events)


def worklist_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for the suggestion lines planners stepped through on screen."""
    t = Tables(spark, root)
    return rp.match_worklist(rp.worklist_lines(t.clip_events), rp.decisions(t.replen_suggestions))


def decision_report_column_widths(spark: SparkSession, root: str) -> DataFrame:
    """Display width of every decision report column."""
    return column_widths(replenishment_decisions(spark, root)).select("column_name", "width")


def replacement_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """For each replaced part, the part its replacement chain ends at."""
    return replacements.resolve_chains(replacements.replacement_links(Tables(spark, root).replen_suggestions))


def replacement_families(spark: SparkSession, root: str) -> DataFrame:
    """Parts connected by replacement links, named by their smallest part."""
    return replacements.families(replacements.all_replacement_links(Tables(spark, root).replen_suggestions))


def unit_weight_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Estimated weights for lines with missing or negative weight, and the decision they allow."""
    t = Tables(spark, root)
    return rp.impute_unit_weights(t.replen_suggestions, t.part_master)


def supplier_air_share(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, the shipped weight going by air and by surface."""
    return rp.air_share(rp.decide(Tables(spark, root).replen_suggestions))


def supplier_air_share_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and week of the suggestion runs, what shipped by air and by surface."""
    return rp.air_share_by_week(rp.decide(Tables(spark, root).suggestion_history, run=["run_id"]))


def held_suggestion_waits(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """How long parts stayed on hold; the decisions of all runs are written to ``suggestion_decisions``."""
    decided = rp.decide(Tables(spark, root).suggestion_history, run=["run_id"])
    written = write_snapshot(decided.select("run_id", "run_at", *rp.DECISION_COLUMNS),
                             reports_root(spark, "suggestion_decisions", output_root))
    return rp.hold_waits(spark.read.parquet(written))


def replaced_part_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The part to order instead, for every line erased because its part was replaced."""
    return rp.replaced_parts(rp.decide(Tables(spark, root).replen_suggestions), replacement_chain_resolution(spark, root),
                             Tables(spark, root).stock_levels, REPORT_WAREHOUSES)


def reorder_suggestion_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, cover_weeks: int = 8) -> DataFrame:
    """Which parts to reorder from which supplier, and how many: the list that decisions start from."""
    t = Tables(spark, root)
    return reordering.reorder_suggestions(t.part_master, t.part_sourcing, t.order_lines, t.stock_levels, t.po_lines, as_of,
                                          cover_weeks)


def air_budget_plan(spark: SparkSession, root: str) -> DataFrame:
    """Air freight cut to half its weight for each destination: the most urgent lines stay on air."""
    return rp.air_budget_plan(rp.decide(Tables(spark, root).replen_suggestions))


def surplus_stock_offers(spark: SparkSession, root: str) -> DataFrame:
    """Available stock of warehouse 05 shared out to the customer groups that order each listed part."""
    t = Tables(spark, root)
    return reordering.surplus_offers(t.part_master, t.part_sourcing, t.stock_levels, t.order_lines, t.customer_groups)
