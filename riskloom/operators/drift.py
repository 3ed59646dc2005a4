"""Population stability and distribution drift between a baseline and later months.

Variables are handled in long form (one row per variable and value), so
every variable and month is measured by the same grouped aggregates in one
job. Decile edges are exact interpolated percentiles by default, or
``percentile_approx`` for very large months. Bin counts are gathered into a
fixed-length array per group with conditional sums, and PSI is evaluated with
higher-order array functions, so no bin grid is ever joined in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DRIFT_BINS, DRIFT_TIER_TOP, DRIFT_TIERS, HISTOGRAM_BUCKETS, PSI_EPSILON
from riskloom.operators.ranking import exact_quantiles

APPROX_ACCURACY = 10000


def to_long(df: DataFrame, variables, keep=("snapshot_date",), value_type: str = "double") -> DataFrame:
    """Unpivot ``variables`` into (``variable``, ``value``) rows, keeping ``keep`` columns."""
    ids = [F.col(c) for c in keep]
    return df.unpivot(ids, [F.col(v).cast(value_type).alias(v) for v in variables], "variable", "value")


def quantile_levels(bins: int = DRIFT_BINS) -> list[float]:
    return [round(i / bins, 10) for i in range(1, bins)]


def decile_edges(long_df: DataFrame, group_cols, bins: int = DRIFT_BINS, approx: bool = False,
                 accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Inner bin edges (``bins - 1`` quantiles of the non-null values) per group.

    Exact edges interpolate linearly at position q x (n - 1); approximate
    ones come from ``percentile_approx`` with relative rank error
    ``1 / accuracy``. Groups without a value get null edges.
    """
    if approx:
        levels = F.array(*[F.lit(q) for q in quantile_levels(bins)])
        edges = F.percentile_approx("value", levels, accuracy)
        return long_df.groupBy(*group_cols).agg(edges.cast("array<double>").alias("edges"))
    # Exact edges come from distributed ranks, so no group's values are held
    # in one task; groups without a value keep a null edge list.
    groups = long_df.select(*group_cols).distinct()
    exact = exact_quantiles(long_df, group_cols, quantile_levels(bins)).withColumnRenamed("quantiles", "edges")
    return groups.join(exact, list(group_cols), "left")


def bin_of(value: str | F.Column, edges: str | F.Column, bins: int = DRIFT_BINS) -> F.Column:
    """1 + number of edges strictly below the value; null values go to the top bin.

    Bins are right-closed, so a value equal to an edge stays in the lower bin.
    """
    value = F.col(value) if isinstance(value, str) else value
    edges = F.col(edges) if isinstance(edges, str) else edges
    below = F.size(F.filter(edges, lambda e: e < value)) + 1
    return F.when(value.isNull() | edges.isNull(), F.lit(bins)).otherwise(below).cast("int")


def bin_count_array(bin_col: str, bins: int) -> F.Column:
    """Array of ``bins`` counts gathered by conditional sums."""
    return F.array(*[F.sum(F.when(F.col(bin_col) == k, 1).otherwise(0)) for k in range(1, bins + 1)])


def psi_expr(expected: str, actual: str, eps: float = PSI_EPSILON) -> F.Column:
    """sum over bins of (a - e) x ln((a + eps) / (e + eps)) for two count arrays."""
    e_tot = F.aggregate(F.col(expected), F.lit(0).cast("long"), lambda acc, x: acc + x)
    a_tot = F.aggregate(F.col(actual), F.lit(0).cast("long"), lambda acc, x: acc + x)
    terms = F.zip_with(F.col(expected), F.col(actual),
                       lambda e, a: (a / a_tot - e / e_tot)
                       * F.ln((a / a_tot + F.lit(eps)) / (e / e_tot + F.lit(eps))))
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def binned_counts(long_df: DataFrame, edges: DataFrame, key_cols, group_cols, bins: int = DRIFT_BINS) -> DataFrame:
    """Per group: array of row counts in each bin of the matching edges (nulls in the top bin)."""
    joined = long_df.join(F.broadcast(edges), list(key_cols), "inner")
    return (joined.withColumn("_bin", bin_of("value", "edges", bins))
                  .groupBy(*group_cols).agg(bin_count_array("_bin", bins).alias("counts")))


def psi_numeric(long_df: DataFrame, baseline: str, bins: int = DRIFT_BINS, approx: bool = False,
                accuracy: int = APPROX_ACCURACY, with_edges: bool = False) -> DataFrame:
    """PSI of every variable for every month after ``baseline``.

    ``long_df`` has ``variable``, ``snapshot_date``, ``value``. Edges come
    from the baseline month's non-null values; nulls fall in the top bin on
    both sides; shares are over all rows. Edges are one small row per
    variable and are broadcast.
    """
    base_month = F.to_date(F.lit(baseline))
    base_rows = long_df.where(F.col("snapshot_date") == base_month)
    edges = decile_edges(base_rows, ["variable"], bins, approx, accuracy)
    counts = binned_counts(long_df.where(F.col("snapshot_date") >= base_month), edges,
                           ["variable"], ["variable", "snapshot_date"], bins)
    base = counts.where(F.col("snapshot_date") == base_month).select(
        "variable", F.col("counts").alias("_expected"))
    cur = counts.where(F.col("snapshot_date") > base_month)
    out = (cur.join(base, "variable", "inner").join(edges, "variable", "inner")
              .select("variable", F.col("snapshot_date").alias("curr_snapshot"),
                      base_month.alias("ref_snapshot"), "edges",
                      psi_expr("_expected", "counts").alias("psi")))
    if not with_edges:
        out = out.drop("edges")
    return out


def category_shares(long_df: DataFrame, group_cols) -> DataFrame:
    """Share of each non-null category within its group."""
    counts = long_df.where(F.col("value").isNotNull()).groupBy(*group_cols, "value").count()
    totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("_total"))
    return counts.join(totals, list(group_cols), "inner").select(
        *group_cols, F.col("value").alias("category"), (F.col("count") / F.col("_total")).alias("share"))


def psi_categorical(long_df: DataFrame, baseline: str, eps: float = PSI_EPSILON) -> DataFrame:
    """PSI over the categories seen on either side; an absent share is eps inside the log only."""
    base_month = F.to_date(F.lit(baseline))
    base = category_shares(long_df.where(F.col("snapshot_date") == base_month), ["variable"]) \
        .select("variable", "category", F.col("share").alias("e"))
    later = long_df.where(F.col("snapshot_date") > base_month)
    cur = category_shares(later, ["variable", "snapshot_date"]).select(
        "variable", "snapshot_date", "category", F.col("share").alias("a"))
    months = later.select("variable", "snapshot_date").distinct()
    # Baseline categories repeated for each later month of the same variable.
    base_by_month = months.join(base, "variable", "inner")
    both = cur.join(base_by_month, ["variable", "snapshot_date", "category"], "full_outer")
    a = F.coalesce(F.col("a"), F.lit(0.0))
    e = F.coalesce(F.col("e"), F.lit(0.0))
    term = (a - e) * F.ln(F.when(a > 0, a).otherwise(F.lit(eps)) / F.when(e > 0, e).otherwise(F.lit(eps)))
    return (both.groupBy("variable", "snapshot_date").agg(F.sum(term).alias("psi"))
                .join(months, ["variable", "snapshot_date"], "left_semi")
                .select("variable", F.col("snapshot_date").alias("curr_snapshot"),
                        base_month.alias("ref_snapshot"), "psi"))


def mean_shift(long_df: DataFrame, baseline: str, eps: float = PSI_EPSILON) -> DataFrame:
    """|mean_current - mean_baseline| / (population std of the baseline + eps), nulls left out."""
    base_month = F.to_date(F.lit(baseline))
    stats = long_df.where(F.col("snapshot_date") >= base_month).groupBy("variable", "snapshot_date").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))
    base = stats.where(F.col("snapshot_date") == base_month).select(
        "variable", F.col("_mean").alias("_bmean"), F.col("_std").alias("_bstd"))
    cur = stats.where(F.col("snapshot_date") > base_month)
    csi = F.abs(F.col("_mean") - F.col("_bmean")) / (F.col("_bstd") + F.lit(eps))
    return (cur.join(base, "variable", "left")
               .select("variable", F.col("snapshot_date").alias("curr_snapshot"),
                       base_month.alias("ref_snapshot"), csi.alias("csi")))


def compare_months(store: DataFrame, numerics, categoricals, pairs: DataFrame) -> DataFrame:
    """PSI and CSI of every variable for several months, each against its own baseline month.

    ``pairs`` holds distinct rows (curr_snapshot, ref_snapshot); those with a
    month that ``store`` lacks are left out. A month is counted once for each
    baseline that it is compared with, all in one pass over the store. The
    measures are those of ``psi_numeric``, ``mean_shift`` and ``psi_categorical``.
    """
    have = store.select("snapshot_date").distinct()
    pairs = (pairs.join(have.withColumnRenamed("snapshot_date", "curr_snapshot"), "curr_snapshot", "left_semi")
             .join(have.withColumnRenamed("snapshot_date", "ref_snapshot"), "ref_snapshot", "left_semi"))
    refs = pairs.select("ref_snapshot").distinct()
    uses = pairs.select(F.col("curr_snapshot").alias("snapshot_date"), "ref_snapshot").union(
        refs.select("ref_snapshot", "ref_snapshot")).distinct()
    key = ["ref_snapshot", "variable"]

    numeric = to_long(store, numerics)
    edges = decile_edges(numeric.withColumnRenamed("snapshot_date", "ref_snapshot").join(refs, "ref_snapshot"), key)
    sides = (numeric.join(uses, "snapshot_date").join(edges, key).withColumn("_bin", bin_of("value", "edges"))
             .groupBy(*key, "snapshot_date").agg(bin_count_array("_bin", DRIFT_BINS).alias("counts"),
                                                 F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")))
    base = sides.where("snapshot_date = ref_snapshot").select(
        *key, F.col("counts").alias("base_counts"), F.col("mean").alias("base_mean"), "std")
    shifts = (sides.drop("std").withColumnRenamed("snapshot_date", "curr_snapshot").join(base, key)
              .join(pairs, ["curr_snapshot", "ref_snapshot"], "left_semi")
              .select("curr_snapshot", *key, F.lit("numeric").alias("type"), psi_expr("base_counts", "counts").alias("psi"),
                      (F.abs(F.col("mean") - F.col("base_mean")) / (F.col("std") + PSI_EPSILON)).alias("csi")))

    shares = category_shares(to_long(store, categoricals, value_type="string"), ["variable", "snapshot_date"])
    none = F.lit(None).cast("double")
    current = pairs.join(shares.withColumnRenamed("snapshot_date", "curr_snapshot"), "curr_snapshot").select(
        "curr_snapshot", *key, "category", F.col("share").alias("a"), none.alias("e"))
    baseline = pairs.join(shares.withColumnRenamed("snapshot_date", "ref_snapshot"), "ref_snapshot").select(
        "curr_snapshot", *key, "category", none.alias("a"), F.col("share").alias("e"))
    both = current.union(baseline).groupBy("curr_snapshot", *key, "category").agg(F.max("a").alias("a"), F.max("e").alias("e"))
    a, e = F.coalesce("a", F.lit(0.0)), F.coalesce("e", F.lit(0.0))
    term = (a - e) * F.ln(F.coalesce("a", F.lit(PSI_EPSILON)) / F.coalesce("e", F.lit(PSI_EPSILON)))
    moves = both.groupBy("curr_snapshot", *key).agg(F.sum(term).alias("psi")).select(
        "curr_snapshot", *key, F.lit("categorical").alias("type"), "psi", F.abs("psi").alias("csi"))
    return shifts.union(moves)


def drift_tier(value: str | F.Column) -> F.Column:
    """Stable below 0.10, Moderate below 0.25, otherwise Significant (null and NaN too)."""
    value = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, name in DRIFT_TIERS:
        cond = value.isNotNull() & ~F.isnan(value) & (value < F.lit(bound))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DRIFT_TIER_TOP))


def equal_width_histogram(long_df: DataFrame, sides_col: str = "side",
                          buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Share of non-null values per equal-width bucket on a range shared by both sides.

    Buckets are closed on the left, the last also on the right; a constant
    variable puts everything in bucket 1. Empty buckets appear with share 0.
    """
    vals = long_df.where(F.col("value").isNotNull())
    rng = vals.groupBy("variable").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("_lo")) / width * buckets) + 1,
                                        F.lit(buckets))).otherwise(F.lit(1)).cast("int")
    counts = (vals.join(rng, "variable", "inner").withColumn("_bucket", bucket)
                  .groupBy("variable", sides_col)
                  .agg(bin_count_array("_bucket", buckets).alias("_counts"), F.count("*").alias("_n")))
    sides = long_df.select("variable", sides_col).distinct()
    counts = sides.join(counts, ["variable", sides_col], "left")
    return counts.select("variable", sides_col, F.posexplode(
        F.coalesce(F.col("_counts"), F.array_repeat(F.lit(0).cast("long"), buckets))).alias("_pos", "_c"),
        "_n").select("variable", sides_col, (F.col("_pos") + 1).cast("int").alias("bucket"),
                     F.coalesce(F.try_divide(F.col("_c"), F.col("_n")), F.lit(0.0)).alias("share"))
