"""A registry of derived tables and fitted models below the shared checkpoint folder.

Entries are keyed by a fingerprint of the input table's files, the package's
source and the job's own settings, so a changed input, operator or setting gets
a new entry and never a stale one. Entries are written once and
only read afterwards.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millsense.session import shared_dir
from millsense.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the path's file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


@cache
def code_fingerprint() -> str:
    """A hash of this package's source, so entries written by older code are not reused."""
    return source_fingerprint(Path(__file__).resolve().parents[1])


def source_fingerprint(package: Path) -> str:
    """A hash of a package's modules, leaving out the text operators, which keep nothing here."""
    digest = hashlib.sha256()
    for source in sorted(package.rglob("*.py")):
        place = source.relative_to(package)
        if place.parts[0] != "llm":
            digest.update(str(place).encode() + source.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, tables_dir: str, extra: str, table: str = "telemetry") -> str:
    """A short key for an input table: every file's path, size and time, the package's source, and extra text."""
    p, fs = _fs(spark, table_path(tables_dir, table))
    digest = hashlib.sha256(f"{code_fingerprint()}|{extra}".encode())
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


REGISTRY_CONF = "millsense.registry.dir"


def registry_root(spark: SparkSession) -> str:
    """``millsense.registry.dir`` when set, else ``<spark.checkpoint.dir>/millsense/registry``."""
    root = spark.conf.get(REGISTRY_CONF, None)
    return root.rstrip("/") if root else shared_dir(spark, "millsense", "registry")


def registry_dir(spark: SparkSession, tables_dir: str, extra: str) -> str:
    """The registry folder for an input table and a job's own settings."""
    return posixpath.join(registry_root(spark), input_fingerprint(spark, tables_dir, extra))


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The first attempt folder below ``base`` whose write was completed."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return status.getPath().toString()
    return None


def materialize(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read a registry table, writing it first if no finished copy exists.

    Each write goes to its own attempt folder, so a write cut short by a lost
    driver leaves an unfinished folder that is simply never read; nothing is
    deleted or overwritten.
    """
    base = posixpath.join(folder, name)
    done = finished_attempt(spark, base)
    if done is None:
        done = posixpath.join(base, f"attempt-{uuid.uuid4().hex[:12]}")
        build().write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def _mark_complete(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, posixpath.join(path, "_COMPLETE"))
    fs.create(p, False).close()


def saved_model(
    spark: SparkSession, folder: str, name: str, loader, fit: Callable[[], object], save: Callable[[str], None] | None = None
):
    """(model, path): an ML model from the registry, fitted and saved first if no complete save exists.

    ``save``, where given, takes the place of ``fit``: it fits a model and saves it at a path by itself.

    Every save goes to its own attempt folder and is marked complete only
    after the writer returns (a pipeline writes its metadata before its
    stages, so the writer's own markers do not prove a whole save).
    """
    base = posixpath.join(folder, name)
    p, fs = _fs(spark, base)
    if fs.exists(p):
        for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            path = status.getPath().toString()
            if status.isDirectory() and path_exists(spark, posixpath.join(path, "_COMPLETE")):
                return loader(path), path
    path = posixpath.join(base, f"attempt-{uuid.uuid4().hex[:12]}")
    if save:
        save(path)
        model = loader(path)
    else:
        model = fit()
        model.write().save(path)
    _mark_complete(spark, path)
    return model, path
