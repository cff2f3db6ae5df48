"""Read and write the planning system's CSV exports, which use RFC 4180 quoting and a header in each file.

An empty field is null and ``""`` is an empty string. Fields may contain line breaks, so the files are
not splittable; a large export should consist of many files so Spark can read it in parallel. For the
same reason, gzip compression does not reduce parallelism.
"""

from __future__ import annotations

import uuid
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from millrace.sources.schemas import Layout

CORRUPT_RECORD_COLUMN = "broken_record"
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str | PathLike, **options: str) -> None:
    """Write ``df`` to a new directory in the export format, with Spark CSV ``options`` such as ``compression``.

    Files are capped at `ROWS_PER_FILE` rows, so the export can be read in parallel however ``df`` is partitioned.
    """
    defaults = {
        **_CSV_OPTIONS,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**{**defaults, **options}).csv(str(path))


def read_export(
    spark: SparkSession, path: str | PathLike, layout: Layout, **options: str
) -> DataFrame:
    """Read the columns of ``layout`` as strings, plus `CORRUPT_RECORD_COLUMN` for records with the wrong field count.

    Fails if a declared column is missing or if headers differ between files. ``options`` are
    Spark CSV options, such as ``sep`` or ``lineSep``.
    """
    # Spark reads any field equal to nullValue as null. A sentinel that cannot occur keeps "" distinct from null.
    read_options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        **options,
    }
    headers = spark.read.options(**read_options).csv(str(path)).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*headers, CORRUPT_RECORD_COLUMN)]
    )
    reader = spark.read.schema(schema).options(
        **read_options,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return layout.rename(reader.csv(str(path)), keep=(CORRUPT_RECORD_COLUMN,))
