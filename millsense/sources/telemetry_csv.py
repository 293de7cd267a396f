"""Telemetry delivered as CSV with the headings of the machine export."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.schema import REQUIRED_COLUMNS
from millsense.sources.telemetry import curate_telemetry

#: Heading of each reading column in the export.
HEADINGS = {
    "udi": "UDI",
    "product_id": "Product ID",
    "type": "Type",
    "air_temp_k": "Air temperature [K]",
    "process_temp_k": "Process temperature [K]",
    "speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "machine_failure": "Machine failure",
    "twf": "TWF",
    "hdf": "HDF",
    "pwf": "PWF",
    "osf": "OSF",
    "rnf": "RNF",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, grouped by their first line; one group that is ``path`` itself where all agree."""
    place = F.col("_metadata.file_path").alias("file")
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
    first = lines.select(place, "value", F.monotonically_increasing_id().alias("line")).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    # One short row per file, as many as Spark lists to plan the read.
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [list(map(unquote, group["files"])) for group in groups] if len(groups) > 1 else [[path]]


def read_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings of the CSV files at ``path``, one row per delivered row.

    Columns bind by exact heading, in any order, which may differ between
    files; a missing one raises a ``ValueError`` that names all missing ones.
    Empty fields and empty text become NULL, all other text is kept as it is.
    Quoted fields may hold line breaks, so a file is read by one task: deliver
    large exports in parts.
    """
    parts = [spark.read.csv(files, header=True, multiLine=True, quote='"', escape='"') for files in _files_by_header(spark, path)]
    missing = [HEADINGS[c] for c in REQUIRED_COLUMNS if any(HEADINGS[c] not in part.columns for part in parts)]
    if missing:
        raise ValueError(f"telemetry CSV lacks the columns: {', '.join(missing)}")
    columns = [F.nullif(F.col(f"`{HEADINGS[c]}`"), F.lit("")).alias(c) for c in REQUIRED_COLUMNS]
    return curate_telemetry(reduce(DataFrame.union, [part.select(*columns) for part in parts]))
