"""Tests that large CSV files are parsed in parallel into the same records as Python's CSV reader produces."""

import csv
import io
from random import Random

from pyspark.sql import functions as F

from tests.odd_fleet import EDGE_CASE_TEXTS, csv_text, payload
from tests.support import collect_rows, spark_conf, collect_column
from wattledger.operators.backups import parse_backup_records
from wattledger.operators.csv_records import assemble_records_from_lines, split_fields
from wattledger.sources.exchange import read_csv_lines
from wattledger.sources.schemas import SAMPLE_FIELDS


def file_split_conf(spark, split_bytes):
    return spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        },
    )


def test_large_file_with_quoted_line_breaks_is_split_across_tasks(spark, tmp_path):
    # The long value in the middle is itself CSV text, and spans several input splits.
    texts = [
        *EDGE_CASE_TEXTS * 150,
        csv_text([payload()] * 600, list(SAMPLE_FIELDS)),
        *EDGE_CASE_TEXTS,
    ]
    content = csv_text(
        [payload(location=text) for text in texts], list(SAMPLE_FIELDS), "\r\n"
    )
    (tmp_path / "large.csv").write_text(content, newline="")
    with file_split_conf(spark, 16_000):
        lines_df = read_csv_lines(spark, str(tmp_path))
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 15
        records_df = parse_backup_records(assemble_records_from_lines(lines_df))
        assert (
            collect_column(records_df.where("reason IS NULL"), "location", "record_no")
            == texts
        )
        assert collect_column(records_df, "record_no", "record_no") == list(
            range(1, len(texts) + 1)
        )
    assert (
        records_df.first().file_id
        == assemble_records_from_lines(read_csv_lines(spark, str(tmp_path)))
        .first()
        .file_id
    )


def test_random_quotes_and_line_breaks_match_python_csv_reader(spark, tmp_path):
    # Synthetic test data, intentionally malformed.
    rng, expected = Random(4), []
    for file_no in range(60):
        text = "".join(
            rng.choices(
                ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "é"], k=2 * file_no
            )
        )
        (tmp_path / f"{file_no:02d}.csv").write_text(
            text, "utf-8-sig" if file_no % 3 == 1 else "utf-8", newline=""
        )
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (f"{file_no:02d}.csv", record_no, fields)
            for record_no, fields in enumerate(records)
        ]

    for lines_per_block in (1, 3, 1000):
        records = assemble_records_from_lines(
            read_csv_lines(spark, str(tmp_path)), lines_per_block
        )
        actual = collect_rows(
            records.select("file_name", "record_no", split_fields(F.col("record")))
        )
        assert sorted(tuple(row.values()) for row in actual) == expected
