"""Parsing of the agents' CSV fallback files.

Spark's CSV reader cannot handle these files: their contents are stored in a table column, column order
varies by file, and quoted fields contain line breaks. They are split with regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import case_when_sql, once
from wattledger.functions.numbers import parse_decimal, parse_integer
from wattledger.operators.csv_records import split_fields, split_records
from wattledger.operators.requests import out_of_range_sql
from wattledger.session import get_shuffle_partitions
from wattledger.sources.schemas import (
    AGENT_FIELD_NAMES,
    HARDWARE_FIELDS,
    MEASUREMENTS,
    PAYLOAD_FIELDS,
    SAMPLE_FIELDS,
)

_SOURCE_FILE_COLUMNS = ("file_id", "file_name", "uploaded_at")
_RECORDS_PER_BLOCK = 1000


def agent_name(field: str) -> str:
    """Return the name that agents use for a payload field."""
    return AGENT_FIELD_NAMES.get(field, field)


def parse_backup_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into one row per record, with typed payload fields and a ``reason`` if it is invalid.

    The output also includes ``file_id``, ``file_name``, ``uploaded_at``, ``record_no`` and the raw ``record``.
    """
    lines = F.col("_lines")
    records = (
        files.withColumn("_lines", once(split_records(F.col("csv_text"))))
        .withColumn("_header", once(split_fields(F.get(lines, 0))))
        .select(*_SOURCE_FILE_COLUMNS, lines, *_header_layout_columns())
        .select(
            *_SOURCE_FILE_COLUMNS,
            "_width",
            "_places",
            F.posexplode(lines).alias("record_no", "record"),
        )
        .where(F.col("record_no") > 0)
    )
    # Field parsing is the expensive step, so repartition first to avoid skew from very large files.
    block_no = F.floor(F.col("record_no") / _RECORDS_PER_BLOCK)
    return _parse_payload_fields(
        records.repartition(
            get_shuffle_partitions(files.sparkSession), "file_id", block_no
        )
    )


def parse_backup_records(records: DataFrame) -> DataFrame:
    """Like ``parse_backup_files``, for files already split into records. Record 0 of each file is its header."""
    is_header = F.col("record_no") == 0
    headers = records.where(is_header).withColumn(
        "_header", once(split_fields(F.col("record")))
    )
    return _parse_payload_fields(
        records.where(~is_header).join(
            headers.select("file_id", *_header_layout_columns()), "file_id"
        )
    )


def distinct_samples(records: DataFrame) -> DataFrame:
    """Deduplicate valid records on the sample fields, counting occurrences in ``copies``.

    The hardware fields, ``first_file_id`` and the arrival time ``created_at`` come from the first occurrence.
    """
    metadata = F.struct(
        F.col("file_id").alias("first_file_id"),
        F.col("uploaded_at").alias("created_at"),
        *HARDWARE_FIELDS,
    )
    return (
        records.where(F.isnull("reason"))
        .groupBy(*SAMPLE_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min_by(metadata, F.struct("file_id", "record_no")).alias("first"),
        )
        .select(*SAMPLE_FIELDS, "copies", "first.*")
    )


def _header_layout_columns() -> list[Column]:
    """Return the size of the ``_header`` array as ``_width`` and the payload fields' positions in it as ``_places``."""
    header = F.col("_header")
    names = F.lit([agent_name(field) for field in PAYLOAD_FIELDS])
    # Positions count from the end, so a duplicate column name resolves to its last occurrence. 0 means missing.
    positions = F.transform(
        names, lambda name: F.array_position(F.reverse(header), name).cast("int")
    )
    return [F.size(header).alias("_width"), positions.alias("_places")]


def _parse_payload_fields(records: DataFrame) -> DataFrame:
    field_exprs = [
        f"{_build_cast_expr(f'get(_fields, _width - _places[{index}])', name)} AS {name}"
        for index, name in enumerate(PAYLOAD_FIELDS)
    ]
    validation_rules = {
        "size(_fields) <> _width": "'not as many fields as the header'",
        **{
            f"_places[{index}] = 0": f"'{name}: missing'"
            for index, name in enumerate(SAMPLE_FIELDS)
        },
        **{f"{name} IS NULL": f"'{name}: type'" for name in MEASUREMENTS},
        **{out_of_range_sql(name): f"'{name}: range'" for name in MEASUREMENTS},
    }
    reason = once(F.expr(case_when_sql(validation_rules))).alias("reason")
    typed_df = records.withColumn(
        "_fields", once(split_fields(F.col("record")))
    ).selectExpr("*", *field_exprs)
    return typed_df.select(
        *_SOURCE_FILE_COLUMNS, "record_no", "record", *PAYLOAD_FIELDS, reason
    )


def _build_cast_expr(raw_expr: str, name: str) -> str:
    data_type = PAYLOAD_FIELDS[name]
    if data_type == "string":
        return raw_expr if name in SAMPLE_FIELDS else f"nullif({raw_expr}, '')"
    return (
        parse_decimal(raw_expr)
        if data_type == "double"
        else parse_integer(raw_expr, data_type)
    )
