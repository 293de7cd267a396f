"""Data-quality audit of raw telemetry.

Each check is a standalone query. :func:`data_quality_audit` reads the table
three times: for all single-row checks together, for the mix of types and
labels, and for the repeats. It then reshapes everything into long form
``(section, item, metric, value)``.

Inputs are curated telemetry (see :mod:`millsense.sources.telemetry`) unless
a function says it takes the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from millsense.functions.numeric import pct
from millsense.operators.common import counted_once, inline_rows, to_long
from millsense.schema import FLAGS, KEY, LABEL, PRODUCT_ID, SENSOR_BOUNDS, SENSORS, TYPE

# ---------------------------------------------------------------- missing values


def _missing_aggs(df: DataFrame) -> list[Column]:
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    aggs = [F.count(F.lit(1)).alias("_mv_rows")]
    for i, name in enumerate(df.columns):
        c = F.col(name)
        missing = (c.isNull() | F.isnan(c)) if name in floats else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_mv_{i}"))
    return aggs


def _missing_rows(wide: DataFrame, columns: list[str]) -> DataFrame:
    per_col = [F.col(f"_mv_{i}") for i in range(len(columns))]
    total = per_col[0]
    for c in per_col[1:]:
        total = total + c
    rows = [
        {"item": F.lit("rows"), "value": F.col("_mv_rows").cast("bigint")},
        {"item": F.lit("columns"), "value": F.lit(len(columns)).cast("bigint")},
        *[
            {"item": F.lit(name), "value": per_col[i].cast("bigint")}
            for i, name in enumerate(columns)
        ],
        {"item": F.lit("total"), "value": total.cast("bigint")},
    ]
    return inline_rows(wide, rows)


def missing_values(df: DataFrame) -> DataFrame:
    """Rows, stored columns, missing values per column (NaN counts) and in total."""
    return _missing_rows(df.agg(*_missing_aggs(df)), df.columns)


# ---------------------------------------------------------------- duplicates


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Surplus copies of whole rows, of udi and of product_id.

    Three equal rows count 2. NULL equals NULL and NaN equals NaN, as in a
    GROUP BY. Takes the raw table so NaN is compared as stored.
    """
    def distinct_with_null(name: str) -> Column:
        return F.count_distinct(F.col(name)) + F.max(F.col(name).isNull().cast("bigint"))

    wide = raw.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.struct(*[F.col(c) for c in raw.columns])).alias("_rows"),
        distinct_with_null(KEY).alias("_udi"),
        distinct_with_null(PRODUCT_ID).alias("_pid"),
    )
    return wide.select(
        (F.col("_n") - F.coalesce(F.col("_rows"), F.lit(0))).cast("bigint").alias("exact_duplicates"),
        (F.col("_n") - F.coalesce(F.col("_udi"), F.lit(0))).cast("bigint").alias("udi_duplicates"),
        (F.col("_n") - F.coalesce(F.col("_pid"), F.lit(0))).cast("bigint").alias("product_id_duplicates"),
    )


# ---------------------------------------------------------------- category mix


def reading_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Readings per combination of values as ``n``, counted once for the reports below."""
    return counted_once(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))


def category_distribution(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count and percentage of each stored type value; case and spaces matter."""
    counts = reading_counts(df, TYPE) if counts is None else counts
    types = counts.where(F.col(TYPE).isNotNull()).groupBy(F.col(TYPE).alias("type")).agg(F.sum("n").alias("count"))
    total = counts.where(F.col(TYPE).isNotNull()).agg(F.sum("n")).scalar()
    return types.select("type", F.col("count").cast("bigint").alias("count"), pct(F.col("count"), total, 2).alias("percentage"))


# ---------------------------------------------------------------- class balance


def class_balance(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count and percentage per label value, with the n0 / max(n1, 1) imbalance ratio."""
    counts = reading_counts(df, LABEL) if counts is None else counts
    labels = counts.where(F.col(LABEL).isNotNull()).groupBy(F.col(LABEL).cast("int").alias("label")).agg(F.sum("n").alias("count"))
    of = lambda value: F.coalesce(F.sum(F.when(F.col(LABEL) == value, F.col("n"))), F.lit(0))
    total = counts.agg(F.sum(F.when(F.col(LABEL).isNotNull(), F.col("n")))).scalar()
    ratio = counts.agg(F.round(of(0).cast("double") / F.greatest(of(1), F.lit(1)).cast("double"), 2)).scalar()
    return labels.select(
        "label",
        F.col("count").cast("bigint").alias("count"),
        pct(F.col("count"), total, 2).alias("percentage"),
        ratio.alias("imbalance_ratio"),
    )


# ---------------------------------------------------------------- failure modes


def _flag_sum(flags: list[str]) -> Column:
    total = F.lit(0)
    for flag in flags:
        total = total + F.coalesce(F.col(flag), F.lit(0))
    return total


def _failure_mode_aggs() -> list[Column]:
    aggs = []
    for flag in FLAGS:
        aggs.append(F.sum(F.col(flag)).cast("bigint").alias(f"_fm_{flag}_n"))
        aggs.append(F.round(F.avg(F.col(flag).cast("double")) * 100.0, 2).alias(f"_fm_{flag}_r"))
    aggs.append(F.count_if(_flag_sum(FLAGS) > 0).alias("_fm_any"))
    aggs.append(F.count_if(F.col(LABEL) == 1).alias("_fm_label"))
    return aggs


def _failure_mode_rows(wide: DataFrame) -> DataFrame:
    null = F.lit(None).cast("double")
    rows = [
        {
            "item": F.lit(flag),
            "count": F.coalesce(F.col(f"_fm_{flag}_n"), F.lit(0)).cast("bigint"),
            "rate_pct": F.col(f"_fm_{flag}_r").cast("double"),
        }
        for flag in FLAGS
    ]
    rows.append({"item": F.lit("any_mode"), "count": F.col("_fm_any").cast("bigint"), "rate_pct": null})
    rows.append(
        {"item": F.lit("machine_failure"), "count": F.col("_fm_label").cast("bigint"), "rate_pct": null}
    )
    return inline_rows(wide, rows)


def failure_mode_summary(df: DataFrame) -> DataFrame:
    """Sum and rate of each failure-mode flag, rows with any mode, rows labelled failed."""
    return _failure_mode_rows(df.agg(*_failure_mode_aggs()))


# ---------------------------------------------------------------- label consistency


def _label_consistency_aggs() -> list[Column]:
    label = F.col(LABEL)
    return [
        F.count_if((label == 0) & (F.col("rnf") == 1) & (_flag_sum(FLAGS[:4]) == 0)).alias(
            "rnf_only_no_failure"
        ),
        F.count_if((label == 1) & (_flag_sum(FLAGS) == 0)).alias("failure_no_mode"),
    ]


def label_consistency(df: DataFrame) -> DataFrame:
    """Normal rows whose only flag is a random failure, and failed rows with no flag."""
    return df.agg(*_label_consistency_aggs())


# ---------------------------------------------------------------- bounds and inversions


def violates_bounds(sensor: str) -> Column:
    """True when a sensor value lies outside its inclusive plausibility bounds."""
    low, high = SENSOR_BOUNDS[sensor]
    c = F.col(sensor)
    return (c < F.lit(low)) | (c > F.lit(high))


def _bound_aggs() -> list[Column]:
    return [F.count_if(violates_bounds(s)).alias(f"_bv_{s}") for s in SENSORS]


def _bound_rows(wide: DataFrame) -> DataFrame:
    rows = [
        {
            "sensor": F.lit(s),
            "low": F.lit(SENSOR_BOUNDS[s][0]).cast("double"),
            "high": F.lit(SENSOR_BOUNDS[s][1]).cast("double"),
            "violations": F.col(f"_bv_{s}").cast("bigint"),
        }
        for s in SENSORS
    ]
    return inline_rows(wide, rows)


def bound_violations(df: DataFrame) -> DataFrame:
    """Per sensor, readings outside the inclusive plausibility bounds; NULL never counts."""
    return _bound_rows(df.agg(*_bound_aggs()))


def is_inversion() -> Column:
    """True when process temperature does not exceed air temperature."""
    return F.col("process_temp_k") <= F.col("air_temp_k")


def temperature_inversions(df: DataFrame) -> DataFrame:
    """Readings whose process temperature does not exceed the air temperature."""
    return df.agg(F.count_if(is_inversion()).alias("inversions"))


# ---------------------------------------------------------------- numeric summary


def _summary_aggs(approx: bool, accuracy: int) -> list[Column]:
    aggs = []
    for s in SENSORS:
        c = F.col(s)
        if approx:
            quartiles = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
        else:
            quartiles = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs += [
            F.count(c).alias(f"_ns_{s}_count"),
            F.avg(c).alias(f"_ns_{s}_mean"),
            F.stddev_samp(c).alias(f"_ns_{s}_std"),
            F.min(c).alias(f"_ns_{s}_min"),
            quartiles.alias(f"_ns_{s}_q"),
            F.max(c).alias(f"_ns_{s}_max"),
        ]
    return aggs


def _summary_rows(wide: DataFrame, approx: bool) -> DataFrame:
    def r(col: Column) -> Column:
        return F.round(col.cast("double"), 4)

    def q(s: str, i: int) -> Column:
        value = F.col(f"_ns_{s}_q")[i].cast("double")
        return value if approx else r(value)

    rows = [
        {
            "sensor": F.lit(s),
            "count": F.col(f"_ns_{s}_count").cast("bigint"),
            "mean": r(F.col(f"_ns_{s}_mean")),
            "std": r(F.col(f"_ns_{s}_std")),
            "min": r(F.col(f"_ns_{s}_min")),
            "p25": q(s, 0),
            "median": q(s, 1),
            "p75": q(s, 2),
            "max": r(F.col(f"_ns_{s}_max")),
        }
        for s in SENSORS
    ]
    return inline_rows(wide, rows)


def numeric_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per sensor.

    ``percentile`` is exact and keeps one counter per distinct value; sensor
    readings come in whole tenths, so the state stays small at any row count.
    """
    return _summary_rows(df.agg(*_summary_aggs(False, 0)), approx=False)


def approx_numeric_summary(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_summary` with sketch quartiles (rank error at most 1/accuracy)."""
    return _summary_rows(df.agg(*_summary_aggs(True, accuracy)), approx=True)


# ---------------------------------------------------------------- full audit


def data_quality_audit(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """All checks in long form plus a pass verdict.

    The verdict passes when every bound-violation count and the inversion
    count are zero; nulls and duplicates do not affect it.
    """
    aggs = (
        _missing_aggs(curated)
        + _failure_mode_aggs()
        + _label_consistency_aggs()
        + _bound_aggs()
        + [F.count_if(is_inversion()).alias("inversions")]
        + _summary_aggs(False, 0)
    )
    wide = counted_once(curated.agg(*aggs))
    counts = reading_counts(curated, TYPE, LABEL)
    bounds = _bound_rows(wide)
    inversions = wide.select("inversions")
    verdict = wide.select(
        F.lit("verdict").alias("section"),
        F.lit("all").alias("item"),
        F.lit("passed").alias("metric"),
        F.when(
            sum((F.col(f"_bv_{s}") for s in SENSORS), F.lit(0)) + F.col("inversions") == 0, 1.0
        )
        .otherwise(0.0)
        .alias("value"),
    )
    parts = [
        to_long(_missing_rows(wide, curated.columns), "missing_values", ["item"], ["value"]),
        to_long(
            duplicate_counts(raw),
            "duplicate_counts",
            [],
            ["exact_duplicates", "udi_duplicates", "product_id_duplicates"],
        ),
        to_long(category_distribution(curated, counts), "category_distribution", ["type"], ["count", "percentage"]),
        to_long(class_balance(curated, counts), "class_balance", ["label"], ["count", "percentage", "imbalance_ratio"]),
        to_long(_failure_mode_rows(wide), "failure_mode_summary", ["item"], ["count", "rate_pct"]),
        to_long(
            wide.select("rnf_only_no_failure", "failure_no_mode"),
            "label_consistency",
            [],
            ["rnf_only_no_failure", "failure_no_mode"],
        ),
        to_long(bounds, "bound_violations", ["sensor"], ["low", "high", "violations"]),
        to_long(inversions, "temperature_inversions", [], ["inversions"]),
        to_long(
            _summary_rows(wide, approx=False),
            "numeric_summary",
            ["sensor"],
            ["count", "mean", "std", "min", "p25", "median", "p75", "max"],
        ),
        verdict,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
