"""A folder of CSV exports, told apart by their headers.

Each file's header is read from its start. Files that name all columns of the readings are
taken, whatever the order of their columns; others, such as weather, are left out. Fields may
be quoted and hold commas, quotes (doubled) and line breaks; an empty field is null, a quoted
empty one is an empty text. As a line break may lie within a field, a file is read by one task.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.readings import READINGS_SCHEMA, union_by_name

#: Bytes at the start of a file within which its header ends.
HEADER_BYTES = 1 << 16
#: How fields are quoted; spaces around them belong to them.
DIALECT = dict(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
#: What the parser gives for an empty field, to tell it from a quoted one: a character without a meaning.
NO_VALUE = "\ue000"


@dataclass
class ExportFile:
    """One CSV file and the column names in its header."""

    path: str
    columns: tuple[str, ...]

    def holds(self, schema: T.StructType) -> bool:
        return set(schema.fieldNames()) <= set(self.columns)


def export_files(spark: SparkSession, folder: str) -> list[ExportFile]:
    """The ``*.csv`` files directly in ``folder``, by name; a file without a header is skipped."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in files.globStatus(pattern) or ():
        stream = files.open(status.getPath())
        start = bytes(stream.readNBytes(HEADER_BYTES)).decode("utf-8-sig", "replace")
        stream.close()
        header = next(csv.reader(io.StringIO(start, newline="")), None)
        if header:
            found.append(ExportFile(status.getPath().toString(), tuple(header)))
    return found


def read_exports(files: list[ExportFile], spark: SparkSession, schema: T.StructType = READINGS_SCHEMA) -> DataFrame:
    """The rows of all files that hold the columns of ``schema``, bound by name.

    Files with equal headers are read together, as Spark binds CSV columns by position."""
    types = {f.name: f.dataType for f in schema.fields}
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        if file.holds(schema):
            layouts.setdefault(file.columns, []).append(file.path)
    frames = []
    for columns, paths in layouts.items():
        # Names by position, as other columns may share a name.
        layout = T.StructType([T.StructField(f"_{i}", types.get(c, T.StringType())) for i, c in enumerate(columns)])
        rows = spark.read.schema(layout).options(multiLine=True, nullValue=NO_VALUE, **DIALECT).csv(paths)
        frames.append(rows.select([F.col(f"_{columns.index(c)}").alias(c) for c in schema.fieldNames()]))
    return union_by_name(frames) if frames else spark.createDataFrame([], schema)
