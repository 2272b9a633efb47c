"""CSV exports of weighings and orders.

The dialect: a header line; commas; double quotes around fields that need them, doubled
inside; line breaks allowed inside quotes; nothing at all for null and ``""`` for an empty
text; time stamps with microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark would read an empty text as null.  Reading it as noncharacters, which no text
# holds, keeps the two apart.
_EMPTY = "\uffff\uffff"


def write_csv_export(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a table as CSV files of at most ``rows_per_file`` rows to a new folder.

    A file whose quoted fields hold line breaks is read whole by one task, so the size of
    the files bounds what a task reads.
    """
    df.write.options(**_DIALECT, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with declared columns; null and empty texts stay apart."""
    raw = spark.read.options(**_DIALECT, multiLine="true", emptyValue=_EMPTY, mode="FAILFAST").schema(schema).csv(path)
    return raw.select(
        *(
            F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema
        )
    )
