"""Readers and writers for the formats shared with agents and dashboards: JSON Lines and CSV fallback files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.files import Folder
from wattledger.sources.schemas import Schema, to_ddl
from wattledger.sources.versioned import next_version

RECORDS_PER_CSV_FILE = 50

# Quotes are escaped by doubling (RFC 4180), backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_json(df: DataFrame, path: str) -> str:
    """Write JSON Lines, including null fields, to a new version directory under ``path`` and return its path."""
    export_dir = _next_export_path(df, path)
    options = {"ignoreNullFields": False, "timeZone": "UTC"}
    df.write.options(**options).json(export_dir)
    return export_dir


def export_csv(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_CSV_FILE
) -> str:
    """Write small CSV files with headers to a new version directory under ``path`` and return its path."""
    export_dir = _next_export_path(df, path)
    df.write.options(**_CSV_DIALECT, maxRecordsPerFile=records_per_file).csv(export_dir)
    return export_dir


def read_exported_csv(
    spark: SparkSession, export_dir: str, schema: Schema
) -> DataFrame:
    """Read files written by ``export_csv``, failing if a file does not match the schema."""
    reader = spark.read.schema(to_ddl(schema)).options(**_CSV_DIALECT)
    return reader.options(multiLine=True, mode="FAILFAST").csv(export_dir)


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the physical lines of ``*.csv`` files. Tasks read file splits rather than whole files.

    Each ``line`` comes with its ``file`` metadata, the split's byte offset ``range_start`` and a
    ``line_no`` that increases within the split.
    """
    lines_df = spark.read.text(
        input_dir, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    metadata_fields = {
        "path": "file_path",
        "size": "file_size",
        "file_name": "file_name",
        "uploaded_at": "file_modification_time",
    }
    return lines_df.select(
        F.struct(
            *(
                F.col(f"_metadata.{field}").alias(alias)
                for alias, field in metadata_fields.items()
            )
        ).alias("file"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def _next_export_path(df: DataFrame, path: str) -> str:
    return f"{path}/{next_version(Folder(df.sparkSession, path))}"
