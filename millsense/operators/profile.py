"""Exploratory profile of telemetry: failure rates, medians, box plots,
correlations, histograms, kernel densities and operating maps.

Charts become the tables behind them. Every statistic is an aggregation;
per-group statistics reach the row level through scalar subqueries or a
broadcast of a table whose size is fixed by the number of columns and
labels, never by the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from millsense.functions.features import power_w, temp_diff
from millsense.operators.common import counted_once, inline_rows, to_long
from millsense.schema import LABEL, SENSORS, TYPE
from millsense.session import ensure_rdd_checkpoint_dir, ship_package

PRODUCT_TYPES = ["L", "M", "H"]
CORRELATION_COLUMNS = [*SENSORS, LABEL]


def _long_values(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Unpivot named value expressions to ``(column, value)`` rows, NULLs dropped."""
    keep = keep or []
    structs = [F.struct(F.lit(name).alias("column"), expr.cast("double").alias("value")) for name, expr in columns.items()]
    return (
        df.select(*[F.col(k) for k in keep], F.inline(F.array(*structs)))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


# ---------------------------------------------------------------- rates per type


def _type_rate_aggs() -> list[Column]:
    label = F.col(LABEL)
    aggs = []
    for t in PRODUCT_TYPES:
        is_t = F.col(TYPE) == t
        aggs.append(F.count_if(is_t & label.isNotNull()).alias(f"_r_{t}"))
        aggs.append(F.count_if(is_t & (label == 1)).alias(f"_f_{t}"))
    return aggs


def failure_rate_by_type(df: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    """Readings with a label, failures and failure percentage for L, M and H."""
    wide = df.agg(*_type_rate_aggs()) if wide is None else wide
    rows = [
        {
            "type": F.lit(t),
            "readings": F.col(f"_r_{t}").cast("bigint"),
            "failures": F.col(f"_f_{t}").cast("bigint"),
            "failure_pct": F.try_divide(F.col(f"_f_{t}") * F.lit(100.0), F.col(f"_r_{t}").cast("double")),
        }
        for t in PRODUCT_TYPES
    ]
    return inline_rows(wide, rows)


def type_condition_breaches(df: DataFrame) -> DataFrame:
    """Per product type: readings, failures, and heat, power and overstrain breaches."""
    gap = temp_diff(F.col("process_temp_k"), F.col("air_temp_k"))
    kw = power_w(F.col("torque_nm"), F.col("speed_rpm")) / F.lit(1000.0)
    strain = F.col("torque_nm") * F.col("tool_wear_min")
    aggs = []
    for t in PRODUCT_TYPES:
        is_t = F.col(TYPE) == t
        aggs += [
            F.count_if(is_t).alias(f"_n_{t}"),
            F.count_if(is_t & (F.col(LABEL) == 1)).alias(f"_f_{t}"),
            F.count_if(is_t & (gap < 8.9)).alias(f"_h_{t}"),
            F.count_if(is_t & ~kw.between(2.0, 9.0)).alias(f"_p_{t}"),
            F.count_if(is_t & (strain > 9000)).alias(f"_o_{t}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        {
            "type": F.lit(t),
            "readings": F.col(f"_n_{t}").cast("bigint"),
            "failures": F.col(f"_f_{t}").cast("bigint"),
            "heat": F.col(f"_h_{t}").cast("bigint"),
            "power": F.col(f"_p_{t}").cast("bigint"),
            "overstrain": F.col(f"_o_{t}").cast("bigint"),
        }
        for t in PRODUCT_TYPES
    ]
    return inline_rows(wide, rows)


def condition_indicators(df: DataFrame) -> DataFrame:
    """Per reading: thermal gap, spindle kW and overstrain with their dashboard status."""
    gap = temp_diff(F.col("process_temp_k"), F.col("air_temp_k"))
    kw = power_w(F.col("torque_nm"), F.col("speed_rpm")) / F.lit(1000.0)
    strain = F.col("torque_nm") * F.col("tool_wear_min")
    return df.select(
        F.col("udi"),
        F.col("machine_id"),
        F.col("read_at"),
        gap.alias("gap_k"),
        F.when(gap < 8.9, "critical").when(gap.isNotNull(), "normal").alias("gap_status"),
        kw.alias("power_kw"),
        F.when(kw.between(2.0, 9.0), "safe").when(kw.isNotNull(), "breach").alias("power_status"),
        strain.alias("overstrain"),
        F.when(strain > 9000, "critical").when(strain.isNotNull(), "nominal").alias("overstrain_status"),
    )


# ---------------------------------------------------------------- medians and box plots


def _median_aggs() -> list[Column]:
    aggs = []
    for s in SENSORS:
        for lab in (0, 1):
            aggs.append(F.median(F.when(F.col(LABEL) == lab, F.col(s))).alias(f"_m_{s}_{lab}"))
    return aggs


def medians_by_label(df: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    """Median of each sensor for labels 0 and 1, 2 dp; NULL when a group is empty."""
    wide = df.agg(*_median_aggs()) if wide is None else wide
    rows = [
        {
            "sensor": F.lit(s),
            "label": F.lit(lab).cast("int"),
            "median": F.round(F.col(f"_m_{s}_{lab}").cast("double"), 2),
        }
        for s in SENSORS
        for lab in (0, 1)
    ]
    return inline_rows(wide, rows)


def box_stats(df: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the count beyond them, per sensor and label.

    Equal values are counted per sensor and label first (one scan, combined
    map-side); quartiles use ``percentile`` with those counts as frequencies.
    Values below the lower whisker are exactly those below the lower fence
    (no value lies between them), so one pass over the counted values gives
    whiskers and outlier counts together.
    """
    values = _long_values(
        df.where(F.col(LABEL).isin(0, 1)),
        {s: F.col(s) for s in SENSORS},
        keep=[LABEL],
    ).withColumnRenamed("column", "sensor")
    ensure_rdd_checkpoint_dir(df.sparkSession)
    counted = values.groupBy("sensor", LABEL, "value").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True)
    quartiles = counted.groupBy("sensor", LABEL).agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("q")
    ).select(
        "sensor",
        LABEL,
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"lo_fence": F.col("q1") - 1.5 * F.col("iqr"), "hi_fence": F.col("q3") + 1.5 * F.col("iqr")}
    )
    # One row per sensor and label: at most 10 rows, safe to broadcast.
    joined = counted.join(F.broadcast(quartiles), on=["sensor", LABEL])
    v = F.col("value")
    fences = joined.groupBy("sensor", LABEL).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("lo_fence")) | (v > F.col("hi_fence")), F.col("cnt")).otherwise(0)).alias("beyond"),
    )
    return fences.select(
        "sensor",
        F.col(LABEL).cast("int").alias("label"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("beyond").cast("bigint"),
    )


# ---------------------------------------------------------------- correlations


def _pearson(x: Column, y: Column) -> Column:
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    cols = {c: F.col(c).cast("double") for c in columns}
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            aggs.append(_pearson(cols[a], cols[b]).alias(f"_r_{a}__{b}"))
    return df.agg(*aggs)


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of every ordered pair, over pairwise-complete rows, diagonal included."""
    columns = columns or CORRELATION_COLUMNS
    wide = _pairwise_correlations(df, columns)
    index = {c: i for i, c in enumerate(columns)}

    def name(a: str, b: str) -> str:
        return f"_r_{a}__{b}" if index[a] <= index[b] else f"_r_{b}__{a}"

    rows = [
        {"x": F.lit(a), "y": F.lit(b), "r": F.col(name(a, b)).cast("double")}
        for a in columns
        for b in columns
    ]
    return inline_rows(wide, rows)


def _target_aggs(columns: list[str]) -> list[Column]:
    label = F.col(LABEL).cast("double")
    return [_pearson(F.col(c).cast("double"), label).alias(f"_t_{c}") for c in columns]


def target_correlations(df: DataFrame, columns: list[str] | None = None, wide: DataFrame | None = None) -> DataFrame:
    """Correlation of each column with the label, 4 dp, ranked by signed value."""
    columns = columns or CORRELATION_COLUMNS
    wide = df.agg(*_target_aggs(columns)) if wide is None else wide
    rows = [
        {"feature": F.lit(c), "r_raw": F.col(f"_t_{c}").cast("double"), "pos": F.lit(i)}
        for i, c in enumerate(columns)
    ]
    # Six rows: ranking them in one partition is bounded by the column list.
    order = Window.orderBy(F.col("r_raw").desc_nulls_last(), F.col("pos"))
    return inline_rows(wide, rows).select(
        "feature",
        F.round("r_raw", 4).alias("r"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def eda_profile(df: DataFrame) -> DataFrame:
    """Class balance, failure rate per type, medians per label and label correlations, long form.

    Reads the table twice: to count labels, and for all single-row statistics together.
    """
    from millsense.operators.quality import class_balance

    wide = counted_once(df.agg(*_type_rate_aggs(), *_median_aggs(), *_target_aggs(CORRELATION_COLUMNS)))
    parts = [
        to_long(class_balance(df), "class_balance", ["label"], ["count", "percentage", "imbalance_ratio"]),
        to_long(failure_rate_by_type(df, wide), "failure_rate_by_type", ["type"], ["readings", "failures", "failure_pct"]),
        to_long(medians_by_label(df, wide), "medians_by_label", ["sensor", "label"], ["median"]),
        to_long(target_correlations(df, wide=wide), "target_correlations", ["feature"], ["r", "rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- histograms


def _profile_columns() -> dict[str, Column]:
    cols = {s: F.col(s) for s in SENSORS}
    cols["temp_diff_k"] = temp_diff(F.col("process_temp_k"), F.col("air_temp_k"))
    return cols


def equal_width_bins(
    values: DataFrame,
    key_cols: list[str],
    spec: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Count ``value`` into the equal-width bins described per key by ``spec``.

    ``spec`` has one row per key with ``lo``, ``width``, ``k`` (bin count) and
    ``hi_edge`` (upper edge of the last bin). A value lies in the bin with
    lower <= value < upper; the top edge belongs to the last bin. Empty bins
    are kept. With ``weight``, each row counts that many times. Returns key,
    bin (from 1), lower, upper, count.
    """
    # ``spec`` holds one row per key (a handful of columns or groups).
    b = F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("bigint") + 1
    b = F.least(F.greatest(b, F.lit(1)), F.col("k"))
    lower = F.col("lo") + (b - 1) * F.col("width")
    upper = F.when(b == F.col("k"), F.col("hi_edge")).otherwise(F.col("lo") + b * F.col("width"))
    # Floating rounding can put a value next to its true bin; step it back.
    b = F.when((F.col("value") < lower) & (b > 1), b - 1).when(
        (F.col("value") >= upper) & (b < F.col("k")), b + 1
    ).otherwise(b)
    tally = F.sum(weight) if weight else F.count(F.lit(1))
    counts = (
        values.join(F.broadcast(spec), on=key_cols)
        .select(*key_cols, b.alias("bin"), *([F.col(weight)] if weight else []))
        .groupBy(*key_cols, "bin")
        .agg(tally.alias("count"))
    )
    grid = spec.select(*key_cols, "lo", "width", "k", "hi_edge", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k"))).alias("bin"))
    grid = grid.select(
        *key_cols,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(F.col("bin") == F.col("k"), F.col("hi_edge"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("width"))
        .alias("upper"),
    )
    return grid.join(counts, on=[*key_cols, "bin"], how="left").select(
        *key_cols,
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def histogram(df: DataFrame) -> DataFrame:
    """Density histograms of the sensors and the gap with the automatic bin width.

    Width is the smaller of Sturges' range / (log2 n + 1) and Freedman-Diaconis'
    2 IQR n^(-1/3) (Sturges alone when IQR is 0). Density is count / (n x width).
    The input is scanned once: equal values are counted per column first, and
    the quartiles (``percentile`` with a frequency), range, mean and bin counts
    all come from that table.
    """
    values = _long_values(df, _profile_columns()).withColumnRenamed("column", "key")
    distinct = distinct_counts(values)
    stats = distinct.groupBy("key").agg(
        F.sum("cnt").alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        (F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("mean"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("q"),
    )
    rng = F.col("vmax") - F.col("vmin")
    iqr = F.col("q")[2] - F.col("q")[0]
    sturges = rng / (F.log2(F.col("n").cast("double")) + 1)
    fd = 2 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    w = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    k = F.when(rng > 0, F.greatest(F.lit(1), F.ceil(rng / w))).otherwise(F.lit(1)).cast("bigint")
    spec = stats.select(
        F.col("key").alias("column"),
        "n",
        "mean",
        F.col("q")[1].alias("median"),
        F.when(rng > 0, F.col("vmin")).otherwise(F.col("vmin") - 0.5).alias("lo"),
        F.when(rng > 0, F.col("vmax")).otherwise(F.col("vmax") + 0.5).alias("hi_edge"),
        k.alias("k"),
    ).withColumn("width", (F.col("hi_edge") - F.col("lo")) / F.col("k"))
    # One row per column; checkpointed so its three uses do not recompute it.
    spec = spec.checkpoint(eager=True)
    counted = distinct.select(F.col("key").alias("column"), "value", "cnt")
    bins = equal_width_bins(counted, ["column"], spec.select("column", "lo", "width", "k", "hi_edge"), weight="cnt")
    return bins.join(F.broadcast(spec.select("column", "n", "mean", "median", "width")), on="column").select(
        "column",
        "bin",
        "lower",
        "upper",
        "count",
        (F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
        "mean",
        "median",
    )


# ---------------------------------------------------------------- kernel densities

_KDE_PARTIAL = StructType(
    [
        StructField("key", StringType()),
        StructField("point", IntegerType()),
        StructField("partial", DoubleType()),
    ]
)


def _kde_partial_sums(batches):
    """Per Arrow batch: sum of count x exp(-z^2/2) on each key's grid points."""
    for pdf in batches:
        if pdf.empty:
            continue
        out = []
        for key, g in pdf.groupby("key", sort=False):
            lo, step, h, points = g["lo"].iloc[0], g["step"].iloc[0], g["h"].iloc[0], int(g["points"].iloc[0])
            grid = lo + np.arange(points) * step
            v = g["value"].to_numpy()
            w = g["cnt"].to_numpy(dtype=float)
            acc = np.zeros(points)
            for start in range(0, len(v), 4096):
                z = (grid[None, :] - v[start:start + 4096, None]) / h
                acc += (w[start:start + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0)
            out.append(pd.DataFrame({"key": key, "point": np.arange(points, dtype=np.int32), "partial": acc}))
        if out:
            yield pd.concat(out, ignore_index=True)


def distinct_counts(values: DataFrame) -> DataFrame:
    """``(key, value, cnt)``: equal values counted once per key (map-side combined), checkpointed.

    Kernel sums and their bandwidths both read this table, so the source is
    scanned once; for sensor readings it is far smaller than the input.
    """
    ensure_rdd_checkpoint_dir(values.sparkSession)
    counted = values.groupBy("key", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.checkpoint(eager=True)


def gaussian_kde(distinct: DataFrame, spec: DataFrame, points: int = 200) -> DataFrame:
    """Exact Gaussian kernel density on an evenly spaced grid per key.

    ``distinct`` holds ``(key, value, cnt)`` and ``spec`` per key ``lo``,
    ``step``, ``h`` and ``n``. Each task sums its values' kernels on the grid
    in NumPy (a dense 200-point inner product that SQL could only do by
    copying every row 200 times), and one aggregation adds the partial sums.
    """
    ship_package(distinct.sparkSession)
    # One row per key (columns x groups): a fixed, small table.
    joined = distinct.join(F.broadcast(spec.select("key", "lo", "step", "h")), on="key").withColumn(
        "points", F.lit(points)
    )
    partial = joined.mapInPandas(_kde_partial_sums, _KDE_PARTIAL)
    summed = partial.groupBy("key", "point").agg(F.sum("partial").alias("s"))
    return summed.join(F.broadcast(spec), on="key").select(
        "key",
        "point",
        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.col("s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def kde_spec(distinct: DataFrame, points: int = 200, pad_bandwidths: float = 0.0) -> DataFrame:
    """Bandwidth sd x n^(-1/5) and grid per key; keys with n < 2 or sd = 0 drop out.

    n, min and max come straight from the counted values; the sample
    deviation is a two-pass sum of squared deviations from the mean, so it
    stays accurate for readings like 300 K with a spread of a few kelvin.
    """
    first = distinct.groupBy("key").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    )
    dev = F.col("value") - F.col("mean")
    stats = distinct.join(F.broadcast(first), on="key").groupBy("key", "n", "vmin", "vmax").agg(
        F.sum(F.col("cnt") * dev * dev).alias("ss")
    )
    sd = F.sqrt(F.col("ss") / (F.col("n") - 1))
    stats = stats.withColumn("sd", sd).where((F.col("n") >= 2) & (F.col("sd") > 0))
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    lo = F.col("vmin") - F.lit(pad_bandwidths) * F.col("h")
    hi = F.col("vmax") + F.lit(pad_bandwidths) * F.col("h")
    spec = stats.withColumn("h", h).select(
        "key", "n", "h", lo.alias("lo"), ((hi - lo) / F.lit(points - 1)).alias("step")
    )
    # One row per key; checkpointed so its two uses do not recompute it.
    return spec.checkpoint(eager=True)


def kernel_density(df: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian KDE of the sensors and the gap, overall and per label, on 200 points."""
    base = _long_values(df, _profile_columns(), keep=[LABEL])
    grp = F.explode(
        F.array_compact(
            F.array(
                F.lit("all"),
                F.when(F.col(LABEL) == 0, F.lit("label_0")),
                F.when(F.col(LABEL) == 1, F.lit("label_1")),
            )
        )
    )
    values = base.select("column", grp.alias("grp"), "value").select(
        F.concat_ws("\u0001", "column", "grp").alias("key"), "value"
    )
    distinct = distinct_counts(values)
    spec = kde_spec(distinct, points)
    dens = gaussian_kde(distinct, spec, points)
    parts = F.split(F.col("key"), "\u0001")
    return dens.select(
        parts[0].alias("column"),
        parts[1].alias("grp"),
        F.col("point").cast("int").alias("point"),
        "x",
        "density",
    )


# ---------------------------------------------------------------- operating maps


def operating_envelope(df: DataFrame) -> DataFrame:
    """Cell counts of normal and failed readings on three sensor planes, with torque p99 per label."""
    views = {
        "speed_torque": (F.col("speed_rpm"), 50.0, F.col("torque_nm"), 1.0),
        "air_gap": (F.col("air_temp_k"), 0.5, temp_diff(F.col("process_temp_k"), F.col("air_temp_k")), 0.2),
        "wear_torque": (F.col("tool_wear_min"), 10.0, F.col("torque_nm"), 1.0),
    }
    labelled = df.where(F.col(LABEL).isin(0, 1))
    p99 = labelled.agg(
        F.percentile(F.when(F.col(LABEL) == 0, F.col("torque_nm")), F.lit(0.99)).alias("p0"),
        F.percentile(F.when(F.col(LABEL) == 1, F.col("torque_nm")), F.lit(0.99)).alias("p1"),
    )
    cells = cell_counts(labelled, views, LABEL)
    return cells.select(
        "view",
        F.col(LABEL).cast("int").alias("label"),
        "x_bin",
        "y_bin",
        "count",
        F.when(F.col(LABEL) == 0, p99.select("p0").scalar())
        .otherwise(p99.select("p1").scalar())
        .alias("torque_p99"),
    )


def cell_counts(df: DataFrame, views: dict, group_col: str) -> DataFrame:
    """Counts per view, group and 2-D cell; ``views`` maps a name to (x, x width, y, y width).

    Each row is unpivoted into one (view, x, y) row per plane and cells are
    floor(value / width); rows with a missing coordinate drop out.
    """
    structs = [
        F.struct(
            F.lit(name).alias("view"),
            x.cast("double").alias("x"),
            y.cast("double").alias("y"),
            F.lit(wx).alias("wx"),
            F.lit(wy).alias("wy"),
        )
        for name, (x, wx, y, wy) in views.items()
    ]
    long = df.select(F.col(group_col), F.inline(F.array(*structs))).where(
        F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y")
    )
    return long.groupBy(
        "view",
        group_col,
        F.floor(F.col("x") / F.col("wx")).cast("bigint").alias("x_bin"),
        F.floor(F.col("y") / F.col("wy")).cast("bigint").alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))
