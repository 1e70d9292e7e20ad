"""Lossless CSV export and import.

An export is a directory of part files, each with a header and RFC 4180 quoting. Null is written as
an empty field and an empty string as a pair of quotes.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from downfield.columns import keep
from downfield.runtime import files
from downfield.runtime.sizing import get_shuffle_partitions
from downfield.runtime.workspace import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Values may contain newlines, so part files are not splittable and each is read by a single task.
_ROWS_PER_PART = 200_000

# A part file's name contains its partition ID, padded to five digits, and a per-task file counter,
# padded to three. If either exceeds its padding, the names no longer sort in row order.
_MAX_ORDERED_PARTS = 100_000
_FIRST_UNORDERED_PART_MARKER = "-c1000."


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as CSV, overwriting existing output, and read it back with the same schema.

    With `order_by`, rows are globally sorted when the part files are read in file name order.
    Each file has at most 200,000 rows, unless the session sets `spark.sql.files.maxRecordsPerFile`.
    """
    spark = df.sparkSession
    rows_per_file = (
        max(int(spark.conf.get("spark.sql.files.maxRecordsPerFile")), 0)
        or _ROWS_PER_PART
    )
    if order_by and get_shuffle_partitions(spark) > _MAX_ORDERED_PARTS:
        partitioned_df = df.repartitionByRange(_MAX_ORDERED_PARTS, *order_by)
        df = partitioned_df.sortWithinPartitions(*order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    writer = (
        files.create_overwrite_writer(df, path).format("csv").options(**_CSV_OPTIONS)
    )
    writer.save(maxRecordsPerFile=rows_per_file)
    while order_by and any(
        _FIRST_UNORDERED_PART_MARKER in name
        for name in files.list_directory(spark, path)
    ):
        rows_per_file *= 10
        writer.save(maxRecordsPerFile=rows_per_file)
    return read_csv(spark, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema."""
    # Spark replaces empty fields with `nullValue`, then converts all strings equal to it to null.
    # The default is the empty string, so use a unique marker to tell nulls from empty strings.
    null_marker = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .options(
            multiLine=True, nullValue=null_marker, mode="FAILFAST", enforceSchema=False
        )
        .csv(str(path))
    )


def add_record_numbers(csv_df: DataFrame) -> DataFrame:
    """Prepend `record_number` to a freshly read export, ordered by file name and position in file.

    Relies on each part file being read in full and in order. Only one row per file passes through
    the single-partition window.
    """
    position_cols = {
        "_part": col("_metadata.file_name"),
        "_read": monotonically_increasing_id(),
    }
    records_df = materialize(csv_df.withColumns(position_cols))
    file_stats_df = records_df.groupBy("_part").agg(
        count("*").alias("size"), F.max("_read").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_part")) - col("last")
    with_offset_df = records_df.join(
        file_stats_df.select("_part", offset.alias("_shift")), "_part"
    )
    numbered_df = with_offset_df.withColumn(
        "record_number", col("_read") + col("_shift")
    )
    return keep(numbered_df, ["record_number", *csv_df.columns])
