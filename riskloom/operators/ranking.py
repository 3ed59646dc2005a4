"""Running totals over sorted values, distributed within very large groups.

A running sum over one sorted group is a window with the whole group in a
single task. Here the values are sorted over all tasks at once, so that each
task holds an even slice of them, whatever groups they belong to and wherever
they lie. The running sums are taken inside each slice, and the totals of a
group's earlier slices are added. Exact ranks, AUC and quantiles are built on it
without any group meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import cut_lineage

SLICE = "_slice"


def sorted_slices(points: DataFrame, group_cols, order_col: str) -> DataFrame:
    """Add the number of the even slice of the sorted rows that each row is in.

    The result is stored: slices must not move when a task is repeated.
    """
    return cut_lineage(points.repartitionByRange(*group_cols, order_col).withColumn(SLICE, F.spark_partition_id()))


def running_totals(points: DataFrame, group_cols, order_col: str, weights) -> DataFrame:
    """Add ``<w>_below`` (sum of ``w`` over rows with a smaller ``order_col``) and ``<w>_total``.

    ``points`` must hold one row per group and distinct ``order_col`` value
    (aggregate first). It may come from ``sorted_slices`` already.
    """
    g, weights = list(group_cols), list(weights)
    sliced = points if SLICE in points.columns else sorted_slices(points, g, order_col)
    group = Window.partitionBy(*g)
    earlier = group.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*g, SLICE).agg(*[F.sum(w).alias(f"_s_{w}") for w in weights]).select(
        *g, SLICE, *[F.sum(f"_s_{w}").over(group).alias(f"{w}_total") for w in weights],
        *[F.coalesce(F.sum(f"_s_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}") for w in weights])
    inside = Window.partitionBy(*g, SLICE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return sliced.join(slices, [*g, SLICE]).select(
        *[c for c in points.columns if c != SLICE], *[f"{w}_total" for w in weights],
        *[(F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0))).alias(f"{w}_below") for w in weights])


def exact_quantiles(long_df: DataFrame, group_cols, levels, value_col: str = "value") -> DataFrame:
    """Interpolated quantiles of the non-null values per group, computed without holding a group.

    Each level q sits at position q x (n - 1) of the sorted values; the
    result interpolates linearly between the values at the two neighbouring
    ranks (as ``percentile`` does). Returns group columns and ``quantiles``
    (an array in the order of ``levels``); groups without values are absent.
    """
    g = list(group_cols)
    counts = (long_df.where(F.col(value_col).isNotNull())
                     .groupBy(*g, F.col(value_col).cast("double").alias("_v")).agg(F.count("*").alias("_c")))
    ranked = running_totals(counts, g, "_v", ["_c"])
    start, end = F.col("_c_below"), F.col("_c_below") + F.col("_c")
    # Target ranks of every level: the floor and ceiling of q x (n - 1).
    targets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q"))
                        for i, q in enumerate(levels)])

    def pos(t):
        return t["q"] * (F.col("_c_total") - 1)

    hits = ranked.select(*g, "_v", F.explode(F.filter(
        F.transform(targets, lambda t: F.struct(
            t["i"].alias("i"), pos(t).alias("pos"),
            ((F.floor(pos(t)) >= start) & (F.floor(pos(t)) < end)).alias("is_lo"),
            ((F.ceil(pos(t)) >= start) & (F.ceil(pos(t)) < end)).alias("is_hi"))),
        lambda h: h["is_lo"] | h["is_hi"])).alias("_h"))
    per_level = hits.groupBy(*g, F.col("_h.i").alias("i")).agg(
        F.max(F.when(F.col("_h.is_lo"), F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_h.is_hi"), F.col("_v"))).alias("_hi_v"),
        F.first("_h.pos").alias("_pos"))
    frac = F.col("_pos") - F.floor("_pos")
    value = F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * frac
    return (per_level.groupBy(*g)
                     .agg(F.sort_array(F.collect_list(F.struct("i", value.alias("v")))).alias("_q"))
                     .select(*g, F.transform("_q", lambda x: x["v"]).alias("quantiles")))
