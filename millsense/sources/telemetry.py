"""Telemetry ingest: require the fourteen reading columns, cast by name, clean NaN.

The curated table is the raw one with three changes only: speed and wear
widen to double, every NaN in a sensor becomes NULL, and columns are bound
by name (never by position). Rows are never dropped, trimmed or deduplicated
here; that is the audit's and the splitter's business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.functions.features import require_columns
from millsense.functions.numeric import nan_to_null
from millsense.schema import FLAGS, KEY, LABEL, PRODUCT_ID, REQUIRED_COLUMNS, SENSORS, TYPE
from millsense.sources.tables import read_table

_CASTS = {
    KEY: "bigint",
    PRODUCT_ID: "string",
    TYPE: "string",
    LABEL: "int",
    **{flag: "int" for flag in FLAGS},
}


def curate_telemetry(raw: DataFrame) -> DataFrame:
    """Cast the fourteen required reading columns by name; extra columns pass through."""
    require_columns(raw, REQUIRED_COLUMNS, "telemetry")
    out = []
    for name in raw.columns:
        if name in SENSORS:
            out.append(nan_to_null(F.col(name)).alias(name))
        elif name in _CASTS:
            out.append(F.col(name).cast(_CASTS[name]).alias(name))
        else:
            out.append(F.col(name))
    ordered = [c for c in REQUIRED_COLUMNS] + [c for c in raw.columns if c not in REQUIRED_COLUMNS]
    by_name = dict(zip(raw.columns, out))
    return raw.select(*[by_name[c] for c in ordered])


def read_telemetry(spark: SparkSession, tables_dir: str, curated: bool = True) -> DataFrame:
    """The telemetry table of a data folder, curated unless asked otherwise."""
    raw = read_table(spark, tables_dir, "telemetry")
    return curate_telemetry(raw) if curated else raw
