"""Splitting of CSV text into records and fields, including files too large for a single task.

A line break inside quotes does not end a record, so a task that starts mid-file cannot tell where its
first record begins. However, a line can start in only two states, inside or outside quotes:

1. Parse each block of lines speculatively from both start states, and summarize how it ends in each case.
2. Run a prefix scan over these summaries, one small row per block, to resolve each block's actual start state.
3. Split each block from its resolved state, and reassemble the few records that span block boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import let, once, fill_null
from wattledger.session import materialize, get_shuffle_partitions

# A quote is special only at the start of a field. An unclosed quote extends to the end of the file.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_CAPTURE_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}[^,]*+|[^,]*+)'

_BLOCK_KEY = ["file", "range_start", "block_no"]


def split_records(text: Column) -> Column:
    """Split CSV text that starts outside quotes into records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted field values."""

    def unquote(field: Column) -> Column:
        quoted_pattern = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        content = F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2))
        return F.when(field.startswith('"'), content).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_CAPTURE_PATTERN), 1
    )
    return F.transform(fields, unquote)


def assemble_records_from_lines(
    lines: DataFrame, lines_per_block: int = 2000
) -> DataFrame:
    """Assemble the output of ``read_csv_lines`` into records, as if each file had been parsed whole.

    Returns ``file_id``, ``file_name``, ``uploaded_at``, a zero-based ``record_no`` and ``record``. The ID is
    a hash of the file's path and lines, and does not depend on the input split boundaries.
    """
    blocks = materialize(_summarize_blocks(lines, lines_per_block))
    text = F.col("text")
    begins_inside = F.col("begins_inside")
    records = F.col("records")
    original_text = F.when(
        F.col("adds_line_end"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    fragments_df = (
        blocks.join(materialize(_resolve_block_states(blocks.drop("text"))), _BLOCK_KEY)
        .withColumn(
            "records",
            once(
                split_records(
                    F.when(begins_inside, _prepend_quote(original_text)).otherwise(
                        original_text
                    )
                )
            ),
        )
        .withColumn("pieces", F.size(records))
        .select("*", F.posexplode(records).alias("place", "piece"))
    )
    position = F.col("place")
    fragment = F.col("piece")
    is_continuation = begins_inside & (position == 0)
    is_unterminated = F.col("ends_inside") & (position == F.col("pieces") - 1)
    numbered_df = fragments_df.select(
        "file_id",
        "file.file_name",
        "file.uploaded_at",
        (F.col("first_record") + position).cast("int").alias("record_no"),
        F.when(is_continuation, F.substr(fragment, F.lit(2)))
        .otherwise(fragment)
        .alias("record"),
        F.when(
            is_continuation | is_unterminated, F.struct("range_start", "block_no")
        ).alias("part"),
    )
    complete_df = numbered_df.where(F.isnull("part")).drop("part")
    partial_df = numbered_df.where(F.isnotnull("part"))
    return complete_df.union(
        partial_df.groupBy(*complete_df.columns[:-1]).agg(
            _joined("part", "record").alias("record")
        )
    )


def _summarize_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Return each block's ``text`` and a parse summary for each start state, ``outside`` and ``inside`` quotes."""

    def summarize(text: Column) -> Column:
        # The last record includes the block's trailing line break only if a quote is still open.
        return let(
            split_records(text),
            lambda records: F.struct(
                F.size(records).alias("records"),
                fill_null(
                    F.try_element_at(records, F.lit(-1)).endswith("\n"), False
                ).alias("ends_inside"),
            ),
        )

    line_columns = {
        "block_no": F.expr(f"line_no DIV {lines_per_block}"),
        "line": F.concat("line", F.lit("\n")),
    }
    return (
        lines.withColumns(line_columns)
        .repartition(get_shuffle_partitions(lines.sparkSession), *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .agg(
            _joined("line_no", "line").alias("text"),
            F.bit_xor(F.xxhash64("line")).alias("line_hashes"),
        )
        .withColumn("text", once(F.col("text")))
        .withColumn("bytes", F.octet_length("text"))
        .withColumns(
            {
                "outside": summarize(F.col("text")),
                "inside": summarize(_prepend_quote(F.col("text"))),
            }
        )
    )


def _resolve_block_states(summaries: DataFrame) -> DataFrame:
    """Compute each block's start and end quote state and its first record number.

    A block either preserves the state, flips it, or resets it to a fixed value. The state after a block
    is therefore the most recent reset value, flipped once for each flipping block since that reset.
    """
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("range_start", "block_no")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    from_outside = F.col("outside.ends_inside")
    from_inside = F.col("inside.ends_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(running_window)
    begins_inside = F.col("begins_inside")
    records_started = F.when(begins_inside, F.col("inside.records") - 1).otherwise(
        F.col("outside.records")
    )
    # A line break was appended to every line, even a final line that had none. Spark strips the 3-byte BOM.
    extra_bytes = F.sum("bytes").over(file_window) - F.col("file.size")
    return (
        summaries.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", fill_null(last_reset, False) != flipped)
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(ordered_window)
        )
        .select(
            *_BLOCK_KEY,
            F.xxhash64(
                "file.path", "file.size", F.bit_xor("line_hashes").over(file_window)
            ).alias("file_id"),
            "begins_inside",
            "ends_inside",
            (
                F.sum(records_started).over(running_window)
                - records_started
                - begins_inside.cast("int")
            ).alias("first_record"),
            (
                F.lead("block_no").over(ordered_window).isNull()
                & extra_bytes.isin(1, 1 - 3)
            ).alias("adds_line_end"),
        )
    )


def _prepend_quote(text: Column) -> Column:
    return F.concat(F.lit('"'), text)


def _joined(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )
