"""Streams survive a stop and restart: no lost or repeated rows, and they match the batch jobs."""

import os
import posixpath
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from table_checks import tables_dir
from millsense.sources.tables import read_table
from millsense.streaming.machine_state import run_until_caught_up
from millsense.streaming.quality_counts import latest_counts, quality_counts, start_quality_stream


def _chunks(table_path, folder, parts):
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_quality_stream_restarts_without_double_counting(spark):
    folder = tables_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    chunks = _chunks(f"{folder}/telemetry.parquet", staged, 4)
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    shutil.copy(chunks[0], source)
    run_until_caught_up((start_quality_stream(spark, source, out, chk, max_files=1),))
    for path in chunks[1:]:
        shutil.copy(path, source)
    run_until_caught_up((start_quality_stream(spark, source, out, chk, max_files=1),))
    streamed = latest_counts(spark, out)
    batch = quality_counts(read_table(spark, folder, "telemetry")).select(
        "machine_id", *[F.col(c).cast("bigint") for c in ("readings", "failures", "missing", "bound_violations", "inversions")]
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
