"""Where jobs keep the tables they write and the lineage cuts they take.

Jobs write under the session's ``spark.checkpoint.dir``, which on a cluster names
shared storage that every executor and a restarted driver can reach. When the
session has none, one is set under the warehouse folder, which is shared too.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``). When the session has
    none, the context's checkpoint folder is used, and when that is unset too, one is
    set under the warehouse folder (the setting itself cannot change at run time)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # The context adds one random sub-folder per application.
            return current.rstrip("/").rsplit("/", 1)[0]
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, run: str | None = None, inputs: str | None = None) -> str:
    """A folder for one job's outputs: ``<checkpoint root>/gridcast/<application>/<name>``.

    ``inputs`` (the input folder) adds a sub-folder per input, so checkpoints and
    stores of different inputs never mix; ``run`` gives a fresh sub-folder, so
    repeated runs in one application never read each other's partial output.
    """
    app = spark.sparkContext.applicationId
    base = f"{checkpoint_root(spark)}/gridcast/{app}/{name}"
    if inputs:
        base = f"{base}/{hashlib.sha1(inputs.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{base}/{run}" if run else base


def inputs_print(spark: SparkSession, tables_dir: str, tables: Iterable[str] = ("*",)) -> str:
    """Tells apart the states of a folder's tables, by path, size and time of change of their files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [f"{tables_dir.rstrip('/')}/{table}.parquet" for table in tables])
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{found[0]}-{hashlib.sha1(str(found[1]).encode()).hexdigest()[:12]}"


def lasting_folder(spark: SparkSession, name: str, tables_dir: str, tables: Iterable[str] = ("*",)) -> str:
    """A folder for state that later applications go on from: ``<checkpoint root>/gridcast/lasting/<name>/<inputs>``.

    State never outlives the tables it was built from (see ``inputs_print``)."""
    return f"{checkpoint_root(spark)}/gridcast/lasting/{name}/{inputs_print(spark, tables_dir, tables)}"


def fresh_run() -> str:
    return uuid.uuid4().hex[:12]
