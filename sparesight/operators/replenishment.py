"""Replenishment decisions: hold, erase, or ship each suggested line by air or surface.

Rules, first match wins (``reason``, ``action``):

1. supplier without a route: ``no_route``, hold
2. part listed on several lines of the supplier: ``duplicate``, hold
3. ``avail`` or ``rns`` missing: ``no_data``, hold
4. replacement code 11, 12, 21 or 22: ``replaced``, erase
5. draw >= 0.151: ``low_stock``, hold
6. draw, back orders or unit weight missing: ``invalid_input``, hold
7. no air limit for the line: ``surface``, ship by the route's surface mode
8. line weight within the limit, air supplier missing or not valid: ``needs_air_supplier``, erase
9. line weight within the limit and unit weight > 0: ``air``, ship by air
10. line weight over the limit, or unit weight 0: ``surface``, ship by surface
11. anything else (a negative weight): ``undecided``, hold

draw = sug_qty / (avail + rns + 0.01). Negative availability gives a negative
draw, which passes the stock test. The cut-off is 0.151, not 0.15. Limits are
inclusive and apply to line_weight = unit_weight * sug_qty in kilograms; a
zero weight is within the limit, so without an air supplier it is erased by
rule 8. All comparisons use exact decimals.

The route policy is a four-row table joined by broadcast; duplicates are
counted per supplier and part with partial aggregation and joined back, so
no window has to hold a hot part's lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparesight.functions.fields import trim_code, utc_date, week_code
from sparesight.functions.identifiers import normalize_part_number
from sparesight.operators.batches import running_totals

# Route policy: supplier, destination, valid air suppliers, air limit in kg with
# back orders, air limit without back orders (None: never by air), surface mode.
ROUTES = [
    ("9577S", "South Africa", ["9577A", "9588A"], Decimal("5.0"), Decimal("1.5"), "boat"),
    ("9588S", "South Africa", ["9577A", "9588A"], Decimal("5.0"), Decimal("1.5"), "boat"),
    ("50888", "UK", ["50888DS"], Decimal("10.0"), None, "truck"),
    ("50888PRO", "UK", ["50888DS"], Decimal("10.0"), None, "truck"),
]
ROUTE_SCHEMA = T.StructType([
    T.StructField("supplier", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("valid_air", T.ArrayType(T.StringType())),
    T.StructField("limit_backorders", T.DecimalType(6, 1)),
    T.StructField("limit_otherwise", T.DecimalType(6, 1)),
    T.StructField("surface", T.StringType()),
])
# Replacement codes that erase a suggestion.
REPLACED_CODES = ("11", "12", "21", "22")
# Draw (suggested over available) at or above which a line is held for low stock.
LOW_STOCK_DRAW = Decimal("0.151")

DECISION_COLUMNS = ("seq", "supplier", "pn", "reason", "action", "mode")


def routes(spark) -> DataFrame:
    """The route policy as a small table."""
    return spark.createDataFrame(ROUTES, ROUTE_SCHEMA)


def clean_suggestions(suggestions: DataFrame) -> DataFrame:
    """Suggestion lines with codes trimmed of blanks and tabs."""
    return (suggestions
            .withColumn("supplier", trim_code("supplier"))
            .withColumn("air_supplier", trim_code("air_supplier"))
            .withColumn("line_type", trim_code("line_type"))
            .withColumn("repl_code", trim_code("repl_code")))


def line_metrics(lines: DataFrame) -> DataFrame:
    """Adds ``available`` (avail + rns), ``draw`` and ``line_weight`` as exact decimals."""
    available = F.col("avail") + F.col("rns")
    denominator = available.cast("decimal(20,0)") + F.lit(Decimal("0.01"))
    return (lines.withColumn("available", available)
            .withColumn("draw", F.try_divide(F.col("sug_qty").cast("decimal(20,0)"), denominator))
            .withColumn("line_weight", F.col("unit_weight") * F.col("sug_qty").cast("decimal(20,0)")))


def _draw_at_least(threshold: Decimal):
    """draw >= threshold without rounding: compare sug_qty * 100 with threshold * (100 * available + 1)."""
    # avail + rns and sug_qty are longs (at most 20 digits with the sign), so
    # 24 digits hold them times 100 and the product with a 3-decimal threshold
    # stays within Spark's 38-digit decimals without losing its scale.
    den = F.col("available").cast("decimal(24,0)") * F.lit(100).cast("decimal(3,0)") + F.lit(1).cast("decimal(1,0)")
    lhs = F.col("sug_qty").cast("decimal(24,0)") * F.lit(100).cast("decimal(3,0)")
    rhs = F.lit(threshold) * den
    return F.when(den > 0, lhs >= rhs).when(den < 0, lhs <= rhs)


def duplicate_counts(lines: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Lines per trimmed supplier and part, within each run."""
    return lines.groupBy(*run, "supplier", "pn").agg(F.count(F.lit(1)).alias("lines_of_part"))


def decide(suggestions: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Every suggestion line with its metrics, route and decision.

    Adds ``destination``, ``available``, ``draw``, ``line_weight``, ``air_limit``,
    ``reason``, ``action``, ``mode`` and ``note_code`` (the planners' note number:
    0 no data, 1 replaced, 2 low stock, 3 duplicate, 4 needs air supplier,
    5 air with back orders, 6 surface over the limit with back orders,
    7 air without back orders or surface without a limit, 8 surface otherwise,
    10 undecided in South Africa). ``run`` names the columns that tell suggestion runs
    apart, where there are several: a part repeats only within its run.
    """
    spark = suggestions.sparkSession
    lines = line_metrics(clean_suggestions(suggestions))
    lines = (lines.join(duplicate_counts(lines, run), [*run, "supplier", "pn"], "left")
             .join(F.broadcast(routes(spark)), "supplier", "left"))
    has_bo = F.col("backorders") > 0
    limit = F.when(has_bo, F.col("limit_backorders")).otherwise(F.col("limit_otherwise"))
    lines = lines.withColumn("air_limit", limit)
    within = F.col("line_weight") <= F.col("air_limit")
    air_ok = F.coalesce(F.array_contains("valid_air", F.col("air_supplier")), F.lit(False))

    def bo_note(yes: int, no: int):
        return F.when(has_bo, F.lit(yes)).otherwise(F.lit(no))

    rules = [
        (F.col("destination").isNull(), "no_route", "hold", F.lit(None)),
        (F.col("lines_of_part") > 1, "duplicate", "hold", F.lit(3)),
        (F.col("avail").isNull() | F.col("rns").isNull(), "no_data", "hold", F.lit(0)),
        (F.col("repl_code").isin(list(REPLACED_CODES)), "replaced", "erase", F.lit(1)),
        (F.coalesce(_draw_at_least(LOW_STOCK_DRAW), F.lit(False)), "low_stock", "hold", F.lit(2)),
        (F.col("draw").isNull() | F.col("backorders").isNull() | F.col("unit_weight").isNull(),
         "invalid_input", "hold", F.lit(None)),
        (F.col("air_limit").isNull(), "surface", "ship", F.lit(7)),
        (within & ~air_ok, "needs_air_supplier", "erase", F.lit(4)),
        (within & (F.col("unit_weight") > 0), "air", "ship", bo_note(5, 7)),
        (~within | (F.col("unit_weight") == 0), "surface", "ship", bo_note(6, 8)),
    ]
    reason = action = note = None
    for cond, r, a, n in rules:
        reason = F.when(cond, F.lit(r)) if reason is None else reason.when(cond, F.lit(r))
        action = F.when(cond, F.lit(a)) if action is None else action.when(cond, F.lit(a))
        note = F.when(cond, n) if note is None else note.when(cond, n)
    undecided_note = F.when(F.col("destination") == "UK", F.lit(8)).otherwise(F.lit(10))
    lines = (lines.withColumn("reason", reason.otherwise(F.lit("undecided")))
             .withColumn("action", action.otherwise(F.lit("hold")))
             .withColumn("note_code", note.otherwise(undecided_note).cast("int")))
    mode = (F.when(F.col("reason") == "air", F.lit("air"))
            .when(F.col("reason") == "surface", F.col("surface")))
    return lines.withColumn("mode", mode)


def decisions(suggestions: DataFrame) -> DataFrame:
    """The decision report: one row per suggestion line."""
    return decide(suggestions).select(*DECISION_COLUMNS)


def duplicate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Parts listed more than once for a supplier, with the first listed line's values.

    A single aggregation per supplier and part: ``min`` of a struct led by
    ``seq`` picks the first line's values with partial aggregation.
    """
    first = F.min(F.struct("seq", "air_supplier", "line_type", "sug_qty"))
    return (clean_suggestions(suggestions)
            .groupBy("supplier", "pn")
            .agg(F.count(F.lit(1)).alias("lines"), first.alias("first"))
            .where(F.col("lines") >= 2)
            .select("supplier", "pn", "lines", F.col("first.seq").alias("first_seq"),
                    F.col("first.air_supplier").alias("first_air_supplier"),
                    F.col("first.line_type").alias("first_line_type"),
                    F.col("first.sug_qty").alias("first_sug_qty")))


def suggestion_line_metrics(suggestions: DataFrame) -> DataFrame:
    """Per line: available stock, draw and total weight, reported as floating point."""
    return (line_metrics(suggestions)
            .select("seq", "available", F.col("draw").cast("double").alias("draw"),
                    F.col("line_weight").cast("double").alias("line_weight")))


def run_summary(decided: DataFrame) -> DataFrame:
    """Per supplier: lines, distinct parts, held, erased, shipped by air and by surface.

    Counted per supplier and part first, then per supplier, so the distinct
    part count needs no expansion of the rows.
    """
    per_part = (decided.groupBy("supplier", "pn")
                .agg(F.first("destination").alias("destination"),
                     F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("action") == "hold").alias("held"),
                     F.count_if(F.col("action") == "erase").alias("erased"),
                     F.count_if(F.col("mode") == "air").alias("shipped_air"),
                     F.count_if(F.col("mode").isin("boat", "truck")).alias("shipped_surface")))
    return (per_part.groupBy("supplier")
            .agg(F.first("destination").alias("destination"),
                 *[F.sum(c).cast("long").alias(c) for c in ("lines",)],
                 F.count(F.lit(1)).alias("parts"),
                 *[F.sum(c).cast("long").alias(c) for c in ("held", "erased", "shipped_air", "shipped_surface")]))


def air_freight_load(decided: DataFrame) -> DataFrame:
    """Weight and pieces decided for air freight per supplier and air supplier."""
    return (decided.where(F.col("mode") == "air")
            .groupBy("supplier", "air_supplier")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sug_qty").cast("long").alias("pieces"),
                 F.sum("line_weight").cast("double").alias("total_weight")))


def worklist_lines_pn():
    """Part number of a copied suggestion-list line: the last 12 characters of the
    capture with blanks and hyphens removed, NULL unless only ASCII digits remain."""
    return normalize_part_number("text", tail=12)


def worklist_lines(events: DataFrame) -> DataFrame:
    """Suggestion-list lines copied from the replenishment screen, one per event.

    Repeated deliveries of an event are identical, so distinct rows are one
    per event (a hash aggregation, no sort).
    """
    return (events.where(F.col("screen") == "replenishment")
            .select("event_id", F.trim("supplier").alias("supplier"), worklist_lines_pn().alias("pn"))
            .distinct())


def first_decision_per_part(decided: DataFrame) -> DataFrame:
    """The decision of the first listed line per trimmed supplier and part."""
    first = F.min(F.struct("seq", "reason", "action", "mode"))
    return (decided.groupBy("supplier", "pn").agg(first.alias("d"))
            .select("supplier", "pn", F.col("d.seq").alias("seq"), F.col("d.reason").alias("reason"),
                    F.col("d.action").alias("action"), F.col("d.mode").alias("mode")))


def match_worklist(worklist: DataFrame, decided: DataFrame) -> DataFrame:
    """Each worklist line with its suggestion's decision; unmatched lines are held as no data."""
    return (worklist.join(first_decision_per_part(decided), ["supplier", "pn"], "left")
            .select("event_id", "supplier", "pn", "seq",
                    F.coalesce("reason", F.lit("no_data")).alias("reason"),
                    F.coalesce("action", F.lit("hold")).alias("action"), "mode"))


def line_issues(suggestions: DataFrame, parts: DataFrame) -> DataFrame:
    """Every problem of a suggestion line that forces a hold or an erase, one row per issue.

    Issues: ``no_route``, ``unknown_part`` (pn not a part-master part),
    ``missing_stock``, ``missing_qty``, ``missing_backorders``,
    ``missing_weight``, ``negative_weight`` and ``invalid_air_supplier``.
    """
    spark = suggestions.sparkSession
    known = parts.select(F.col("part_no").alias("pn_text")).withColumn("known", F.lit(True))
    lines = (clean_suggestions(suggestions)
             .withColumn("pn_text", F.col("pn").cast("string"))
             .join(F.broadcast(routes(spark)), "supplier", "left")
             .join(known, "pn_text", "left"))
    routed = F.col("destination").isNotNull()
    air_ok = F.coalesce(F.array_contains("valid_air", F.col("air_supplier")), F.lit(False))
    checks = [
        (~routed, "no_route"),
        (F.col("known").isNull(), "unknown_part"),
        (F.col("avail").isNull() | F.col("rns").isNull(), "missing_stock"),
        (F.col("sug_qty").isNull(), "missing_qty"),
        (F.col("backorders").isNull(), "missing_backorders"),
        (F.col("unit_weight").isNull(), "missing_weight"),
        (F.col("unit_weight") < 0, "negative_weight"),
        (routed & ~air_ok, "invalid_air_supplier"),
    ]
    issues = F.array(*[F.when(c, F.lit(name)) for c, name in checks])
    return lines.select("seq", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def impute_unit_weights(suggestions: DataFrame, parts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate missing or negative unit weights from similar parts, then decide again.

    Similar parts, in order of preference: other lines of the same part;
    parts whose description starts with the same word (the item noun, such
    as ``valve``); lines of the same supplier and line type; lines of the same
    supplier. The estimate is the median positive weight of the group
    (``percentile_approx``, merged map-side). Zero weights are kept: they are
    a rule of their own. Output: ``seq, supplier, pn, unit_weight,
    imputed_weight, method, reason, action, mode``, where ``method`` is
    ``observed`` for lines whose weight was kept, ``none`` when no group had a
    weight, and the decision uses the imputed weight.
    """
    noun = F.lower(F.regexp_extract(F.trim(F.col("description")), r"^([^\s]+)", 1))
    nouns = parts.select(F.col("part_no").alias("pn_text"), noun.alias("noun")).where(F.col("noun") != "")
    lines = (clean_suggestions(suggestions)
             .withColumn("pn_text", F.col("pn").cast("string"))
             .join(nouns, "pn_text", "left"))
    good = lines.where(F.col("unit_weight") > 0)
    median = F.percentile_approx("unit_weight", 0.5, accuracy)
    levels = [("same_part", ["pn"]), ("description", ["noun"]),
              ("supplier_type", ["supplier", "line_type"]), ("supplier", ["supplier"])]
    out = lines
    for name, keys in levels:
        est = (good.where(F.col(keys[0]).isNotNull()).groupBy(*keys)
               .agg(median.alias(f"w_{name}")))
        out = out.join(est, keys, "left")
    needs = F.col("unit_weight").isNull() | (F.col("unit_weight") < 0)
    estimate = F.coalesce(*[F.col(f"w_{name}") for name, _ in levels])
    method = F.coalesce(*[F.when(F.col(f"w_{name}").isNotNull(), F.lit(name)) for name, _ in levels],
                        F.lit("none"))
    out = (out.withColumn("original_weight", F.col("unit_weight"))
           .withColumn("method", F.when(needs, method).otherwise(F.lit("observed")))
           .withColumn("unit_weight", F.when(needs, estimate).otherwise(F.col("unit_weight"))
                       .cast("decimal(12,3)")))
    columns = [c for c in suggestions.columns]
    decided = decide(out.select(*columns, "original_weight", "method"))
    return decided.select("seq", "supplier", "pn", F.col("original_weight").cast("double").alias("unit_weight"),
                          F.col("unit_weight").cast("double").alias("imputed_weight"), "method",
                          "reason", "action", "mode")


def air_share(decided: DataFrame) -> DataFrame:
    """Per supplier: shipped lines and the weight shipped by air and by surface.

    ``air_share`` = air weight / (air + surface weight), NULL when nothing
    with a weight is shipped. Weights are exact decimals reported as floating point.
    """
    shipped = decided.where(F.col("action") == "ship")
    air = F.sum(F.when(F.col("mode") == "air", F.col("line_weight")))
    surface = F.sum(F.when(F.col("mode").isin("boat", "truck"), F.col("line_weight")))
    out = (shipped.groupBy("supplier")
           .agg(F.first("destination").alias("destination"), F.count(F.lit(1)).alias("shipped_lines"),
                F.coalesce(air, F.lit(0)).alias("air"), F.coalesce(surface, F.lit(0)).alias("surface")))
    total = F.col("air") + F.col("surface")
    return out.select("supplier", "destination", "shipped_lines",
                      F.col("air").cast("double").alias("air_weight"),
                      F.col("surface").cast("double").alias("surface_weight"),
                      F.when(total != 0, (F.col("air") / total).cast("double")).alias("air_share"))


def air_share_by_week(decided: DataFrame) -> DataFrame:
    """Per supplier and ISO week of the run: shipped lines and weight by air and by surface.

    A shipped line with a negative weight or quantity counts as a line but adds no weight.
    """
    air, surface = F.col("mode") == "air", F.col("mode").isin("boat", "truck")
    weight = F.when((F.col("unit_weight") >= 0) & (F.col("sug_qty") >= 0), F.col("line_weight"))
    out = (decided.where(F.col("action") == "ship")
           .groupBy("supplier", week_code(utc_date("run_at"), iso_year=True).alias("week"))
           .agg(F.count_if(air).alias("air_lines"), F.count_if(surface).alias("surface_lines"),
                F.coalesce(F.sum(F.when(air, weight)), F.lit(0)).cast("double").alias("air_weight"),
                F.coalesce(F.sum(F.when(surface, weight)), F.lit(0)).cast("double").alias("surface_weight")))
    return out.withColumn("air_share", F.try_divide("air_weight", F.col("air_weight") + F.col("surface_weight")))


def hold_waits(decided: DataFrame) -> DataFrame:
    """Unbroken series of a supplier's weeks in which a part stayed on hold, and how each ended.

    Only weeks in which the supplier has any line count. A part's state in a
    week is ``ship`` if any of its lines ships, else ``erase`` if any is erased,
    else ``hold``. ``outcome`` is its state in the supplier's next week, ``gone``
    if it is not listed there, or ``open`` if there is no later week. Lines are
    reduced to one row per part and week before any ordering.
    """
    state = (F.when(F.bool_or(F.col("action") == "ship"), "ship")
             .when(F.bool_or(F.col("action") == "erase"), "erase").otherwise("hold"))
    listed = (decided.groupBy("supplier", "pn", F.trunc(utc_date("run_at"), "week").alias("monday"))
              .agg(state.alias("state")))
    supplier = Window.partitionBy("supplier")
    weeks = (decided.select("supplier", F.trunc(utc_date("run_at"), "week").alias("monday")).distinct()
             .withColumn("n", F.row_number().over(supplier.orderBy("monday")))
             .withColumn("last_n", F.count(F.lit(1)).over(supplier)))
    part = Window.partitionBy("supplier", "pn").orderBy("n")
    after = F.lead(F.struct("n", "state")).over(part)
    outcome = (F.when(F.col("n") == F.col("last_n"), "open")
               .when(F.col("after.n") == F.col("n") + 1, F.col("after.state")).otherwise("gone"))
    held = (listed.join(weeks, ["supplier", "monday"]).withColumn("after", after)
            .where(F.col("state") == "hold").withColumn("outcome", outcome)
            .withColumn("series", F.col("n") - F.row_number().over(part)))
    return (held.groupBy("supplier", "pn", "series")
            .agg(F.min("monday").alias("first_week"), F.max("monday").alias("last_week"),
                 F.count(F.lit(1)).alias("weeks"), F.max_by("outcome", "n").alias("outcome"))
            .drop("series"))


def replaced_parts(decided: DataFrame, chains: DataFrame, stock: DataFrame, warehouses: Sequence[str]) -> DataFrame:
    """Lines erased because their part was replaced, with the part to order instead.

    ``successor`` is where the part's replacement chain ends (NULL without a link or
    in a cycle), ``suggested`` whether the supplier's list has it already, and
    ``successor_avail`` its stock on hand less reservations in ``warehouses``.
    """
    listed = decided.select("supplier", F.col("pn").alias("successor"), F.lit(True).alias("suggested")).distinct()
    available = (stock.where(trim_code("warehouse").isin(list(warehouses)))
                 .groupBy(trim_code("part_no").alias("part_no"))
                 .agg(F.sum(F.col("on_hand") - F.col("reserved")).alias("successor_avail")))
    lines = (decided.where(F.col("reason") == "replaced").select("seq", "supplier", "pn", "sug_qty")
             .join(chains.select("pn", F.col("final_pn").alias("successor")), "pn", "left")
             .withColumn("part_no", F.col("successor").cast("string")))
    return (lines.join(listed, ["supplier", "successor"], "left").join(available, "part_no", "left")
            .select("seq", "supplier", "pn", "sug_qty", "successor",
                    F.coalesce("suggested", F.lit(False)).alias("suggested"), "successor_avail"))


def air_budget_plan(decided: DataFrame, budget_share: tuple[int, int] = (1, 2)) -> DataFrame:
    """Lines decided for air freight, cut to a weight budget for each destination.

    The budget is a share of the weight of all those lines, given as numerator
    and denominator. Lines stay on air by back orders, most first, then by
    ``seq``, as long as the weight of all lines up to and with them is within the
    budget; the rest take the route's surface mode. Negative weights count as 0.
    """
    share, of = budget_share
    air = decided.where(F.col("mode") == "air").select(
        "seq", "destination", "surface", "backorders", F.greatest("line_weight", F.lit(0)).cast("decimal(33,3)").alias("weight"))
    ranked = running_totals(air, ["destination"], [F.desc("backorders"), F.asc("seq")], "weight", "used")
    totals = air.groupBy("destination").agg(F.sum("weight").alias("all"))
    fits = F.col("used") * of <= F.col("all") * share
    return (ranked.join(totals, "destination")
            .select("seq", "destination", "backorders", F.col("weight").cast("double").alias("line_weight"),
                    F.col("used").cast("double").alias("used_weight"),
                    F.when(fits, F.lit("air")).otherwise(F.col("surface")).alias("mode")))
