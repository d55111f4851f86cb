"""Replacement links between parts: where a chain ends, and which parts form a family.

Both are graph walks done as rounds of joins, each checkpointed to the
shared folder so lineage stays short and a lost executor recomputes only the
last round. Chain resolution halves the remaining distance per round
(pointer jumping), so a chain of length L needs about log2(L) rounds;
families are connected components (``operators.graphs``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.functions.fields import trim_code
from sparesight.operators.graphs import connected_components
from sparesight.operators.replenishment import REPLACED_CODES
from sparesight.session import materialize


def replacement_links(suggestions: DataFrame) -> DataFrame:
    """Links ``pn -> new_pn`` from lines with a replacing code, one per part (first line wins)."""
    first = F.min(F.struct("seq", "new_pn"))
    return (suggestions
            .where(trim_code("repl_code").isin(list(REPLACED_CODES)) & F.col("new_pn").isNotNull())
            .groupBy("pn").agg(first.alias("f"))
            .select("pn", F.col("f.new_pn").alias("new_pn")))


def all_replacement_links(suggestions: DataFrame) -> DataFrame:
    """Every ``pn -> new_pn`` link of a line with a replacing code."""
    return (suggestions
            .where(trim_code("repl_code").isin(list(REPLACED_CODES)) & F.col("new_pn").isNotNull())
            .select("pn", "new_pn"))


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links from every linked part to the part with no link.

    Output ``pn, final_pn, steps, cyclic``. Each row keeps a pointer ``nxt``
    and the number of links it covers; a round replaces the pointer by the
    pointed part's own pointer (pointer jumping), so after k rounds a row
    covers min(2**k, chain length) links. A row is done once its pointer
    names an unlinked part.

    Stopping: if a round finishes no row, every row left is on or leads into
    a cycle. (Take the open row whose pointer is nearest an end; the part it
    points to must already be done, so the row that pointed there in the
    round before jumped onto the end and finishes in this round.) At most
    ceil(log2(links)) + 2 rounds run in any case.
    """
    state = materialize(links.select("pn", F.col("new_pn").alias("nxt"), F.lit(1).alias("steps")))
    sources = links.select(F.col("pn").alias("src"))
    rounds = max(1, math.ceil(math.log2(max(state.count(), 1)))) + 2
    finished_parts = []
    pending = state
    for _ in range(rounds):
        flagged = materialize(pending.join(sources, pending.nxt == sources.src, "left")
                              .withColumn("finished", F.col("src").isNull()).drop("src"))
        finished = flagged.where("finished").select("pn", "nxt", "steps")
        finished_parts.append(finished)
        open_rows = flagged.where(~F.col("finished")).select("pn", "nxt", "steps")
        if finished.isEmpty():
            pending = open_rows
            break
        jump = state.select(F.col("pn").alias("j_pn"), F.col("nxt").alias("j_nxt"),
                            F.col("steps").alias("j_steps"))
        pending = materialize(open_rows.join(jump, open_rows.nxt == jump.j_pn, "inner")
                       .select("pn", F.col("j_nxt").alias("nxt"),
                               (F.col("steps") + F.col("j_steps")).alias("steps")))
        state = pending
        for part in finished_parts:
            state = state.unionByName(part)
        if pending.isEmpty():
            break
    done = finished_parts[0]
    for part in finished_parts[1:]:
        done = done.unionByName(part)
    resolved = done.select("pn", F.col("nxt").alias("final_pn"), F.col("steps").cast("int").alias("steps"),
                           F.lit(False).alias("cyclic"))
    cyclic = pending.select("pn", F.lit(None).cast("long").alias("final_pn"),
                            F.lit(None).cast("int").alias("steps"), F.lit(True).alias("cyclic"))
    return resolved.unionByName(cyclic)


def families(links: DataFrame) -> DataFrame:
    """Connected components of the undirected link graph, named by their smallest part.

    Output ``pn, family, family_size``; a part linked only to itself is a
    family of one.
    """
    nodes = links.select(F.col("pn").alias("v")).unionByName(links.select(F.col("new_pn").alias("v"))).distinct()
    found = connected_components(links, "pn", "new_pn")
    labels = (nodes.join(found, nodes.v == found.node, "left")
              .select("v", F.coalesce("component", "v").alias("family")))
    sizes = labels.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "family").select(F.col("v").alias("pn"), "family", "family_size")
