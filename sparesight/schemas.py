"""Declared schemas of the ERP tables and uploaded files.

Reading with a declared schema keeps column types stable across extracts and
lets the Parquet reader prune columns and push filters without inference.
"""

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


SUPPLIER_MASTER = _schema(("supplier_id", S), ("supplier_name", S), ("country", S))
CUSTOMER_GROUPS = _schema(("group_name", S), ("customer_id", S))
PART_MASTER = _schema(("part_no", S), ("description", S), ("repl_a", S), ("repl_b", S),
                      ("created_at", TS))
STOCK_LEVELS = _schema(("part_no", S), ("warehouse", S), ("on_hand", L), ("reserved", L),
                       ("in_transit", L), ("counted_at", TS))
PART_SOURCING = _schema(("part_no", S), ("scope", S), ("priority", S), ("supplier_id", S))
ORDER_LINES = _schema(("order_no", L), ("line_no", I), ("part_no", S), ("warehouse", S),
                      ("status", S), ("customer_id", S), ("qty", L), ("entered_at", TS))
REPLEN_SUGGESTIONS = _schema(("seq", L), ("supplier", S), ("air_supplier", S), ("line_type", S),
                             ("pn", L), ("sug_qty", L), ("rolling_demand", L), ("backorders", L),
                             ("avail", L), ("rns", L), ("unit_weight", T.DecimalType(12, 3)),
                             ("stk_per_pc", L), ("repl_code", S), ("new_pn", L))
SUGGESTION_HISTORY = T.StructType([*_schema(("run_id", L), ("run_at", TS)), *REPLEN_SUGGESTIONS])
PO_LINES = _schema(("po", L), ("po_line", I), ("supplier_id", S), ("part_no", S),
                   ("order_qty", L), ("is_open", B), ("prom_week", I), ("prom_day", I),
                   ("note", S), ("changed_at", TS))
PROMISE_UPDATES = _schema(("batch_id", L), ("seq", L), ("source_file", S), ("po", L),
                          ("po_line", I), ("new_week", I), ("new_day", I), ("note", S))
ORDER_REQUESTS = _schema(("batch_id", L), ("seq", L), ("source_file", S), ("pn", L),
                         ("qty", D), ("week_req", I), ("day_req", I))
PART_DOCS = _schema(("doc_id", L), ("file_name", S), ("received_at", TS), ("text", S))
CLIP_EVENTS = _schema(("event_id", L), ("ts", TS), ("desk", S), ("screen", S),
                      ("supplier", S), ("text", S))

TABLES = {
    "supplier_master": SUPPLIER_MASTER,
    "customer_groups": CUSTOMER_GROUPS,
    "part_master": PART_MASTER,
    "stock_levels": STOCK_LEVELS,
    "part_sourcing": PART_SOURCING,
    "order_lines": ORDER_LINES,
    "replen_suggestions": REPLEN_SUGGESTIONS,
    "suggestion_history": SUGGESTION_HISTORY,
    "po_lines": PO_LINES,
    "promise_updates": PROMISE_UPDATES,
    "order_requests": ORDER_REQUESTS,
    "part_docs": PART_DOCS,
    "clip_events": CLIP_EVENTS,
}

# Columns of uploaded CSV files as planners save them, mapped to table columns.
ORDER_REQUEST_CSV = {"Pn": "pn", "Qty.": "qty", "Week Req.": "week_req", "Day Req.": "day_req"}
PROMISE_UPDATE_CSV = {"PO nr.": "po", "PO line": "po_line", "New Prom. Week": "new_week",
                      "New Prom. Day": "new_day", "Comment": "note"}
