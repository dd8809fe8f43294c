"""Parallel execution of state machines, where a row's output depends on the outputs for earlier rows.

Window functions cannot express this logic, so it runs over sorted Arrow batches. The slices of a hot
key are still processed in parallel, with exact results:

1. Reduce each slice to a digest of its effect on any possible initial state.
2. Scan each key's digests in order to compute the actual initial state of each slice.
3. Run every slice from its initial state.

A task holds only one batch in memory at a time, regardless of slice size.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import Any, NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattledger.operators.ordered import SLICE_COL, Ordering

Rows = list[tuple]

_INITIAL_STATE_COLUMN = "_entry_state"


class SliceSummarizer(Protocol):
    """Summarises a slice's state transition independently of the preceding slices."""

    def digest(self, hint: Any, chunks: Iterable[Rows]) -> Any:
        """Reduce a slice to a digest. ``hint`` is the initial state computed by the previous summarizer."""

    def leap(self, state: Any, digest: Any) -> Any:
        """Apply a slice's digest to its initial state and return its final state."""


class StateMachine(Protocol):
    """A state machine over the rows of a key. The state before the first row is ``None``."""

    inputs: Sequence[str]
    outputs: pa.Schema

    @property
    def shortcuts(self) -> Sequence[SliceSummarizer]:
        """The summarizers to apply, in order. The last one must produce exact states."""

    def run(self, state: Any, rows: Rows) -> tuple[Any, Rows]:
        """Process the input tuples and return the new state and one output tuple per input."""


def run_state_machine(
    df: DataFrame, ordering: Ordering, machine: StateMachine
) -> DataFrame:
    """Run a state machine per key and append its output columns. The ordering must have exactly one key."""
    (key,) = ordering.keys
    sliced, initial_states = ordering.mark(df), None
    if ordering.is_cut:
        required_columns = dict.fromkeys(
            [key, SLICE_COL, *ordering.order, *machine.inputs]
        )
        hot_key_rows = ordering.hot_part(df).select(*required_columns)
        for summarizer in machine.shortcuts:
            initial_states = _compute_initial_states(
                _partition_and_sort_slices(hot_key_rows, ordering, initial_states),
                key,
                machine.inputs,
                summarizer,
            )
    original_columns = df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_slice, state = None, None
        for batch, chunks in _read_chunks(batches, key, machine.inputs):
            output_rows = []
            for chunk in chunks:
                if chunk.slice != current_slice:
                    current_slice, state = chunk.slice, chunk.entry
                state, outputs = machine.run(state, chunk.rows)
                output_rows += outputs
            output_arrays = map(pa.array, zip(*output_rows), machine.outputs.types)
            yield pa.record_batch(
                [*batch.select(original_columns).columns, *output_arrays],
                original_columns + machine.outputs.names,
            )

    schema = StructType([*df.schema, *from_arrow_schema(machine.outputs)])
    return _partition_and_sort_slices(sliced, ordering, initial_states).mapInArrow(
        process_batches, schema
    )


class _Chunk(NamedTuple):
    """The rows of one slice within one Arrow batch."""

    slice: tuple[Any, int]
    entry: Any
    rows: Rows


def _partition_and_sort_slices(
    sliced: DataFrame, ordering: Ordering, initial_states: DataFrame | None
) -> DataFrame:
    """Repartition by key and slice, then sort each slice with its initial-state row, if any, first."""
    df = sliced.withColumn(_INITIAL_STATE_COLUMN, F.lit(None).cast("binary"))
    if initial_states is not None:
        df = df.unionByName(initial_states, allowMissingColumns=True)
    partition_keys = [*ordering.keys, SLICE_COL]
    return df.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, F.isnull(_INITIAL_STATE_COLUMN), *ordering.order
    )


def _compute_initial_states(
    sorted_slices: DataFrame,
    key: str,
    input_columns: Sequence[str],
    summarizer: SliceSummarizer,
) -> DataFrame:
    """Compute the initial state of each slice. Each key's pandas group holds only one row per slice."""
    schema = sorted_slices.select(key, SLICE_COL, _INITIAL_STATE_COLUMN).schema
    column_names = schema.names

    def summarize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunked_batches = _read_chunks(batches, key, input_columns)
        chunks = (
            (batch.schema, chunk)
            for batch, batch_chunks in chunked_batches
            for chunk in batch_chunks
        )
        for slice_key, slice_chunks in groupby(chunks, lambda pair: pair[1].slice):
            arrow_schema, first_chunk = next(slice_chunks)
            row_chunks = chain(
                [first_chunk.rows], (chunk.rows for _, chunk in slice_chunks)
            )
            values = (
                *slice_key,
                cloudpickle.dumps(summarizer.digest(first_chunk.entry, row_chunks)),
            )
            yield pa.record_batch(
                [[value] for value in values],
                pa.schema(map(arrow_schema.field, column_names)),
            )

    def scan_digests(digests: pd.DataFrame) -> pd.DataFrame:
        digests = digests.sort_values(SLICE_COL)
        state = None
        initial_states = []
        for pickled_digest in digests[_INITIAL_STATE_COLUMN]:
            initial_states.append(cloudpickle.dumps(state))
            state = summarizer.leap(state, cloudpickle.loads(pickled_digest))
        return digests.assign(**{_INITIAL_STATE_COLUMN: initial_states})

    return (
        sorted_slices.mapInArrow(summarize_slices, schema)
        .groupBy(key)
        .applyInPandas(scan_digests, schema)
    )


def _read_chunks(
    batches: Iterable[pa.RecordBatch], key: str, input_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[_Chunk]]]:
    """Yield each batch without its initial-state rows, along with its input tuples grouped by slice."""
    initial_states = {}
    for batch in batches:
        if batch[_INITIAL_STATE_COLUMN].null_count < len(batch):
            state_rows = batch.select([key, SLICE_COL, _INITIAL_STATE_COLUMN]).filter(
                batch[_INITIAL_STATE_COLUMN].is_valid()
            )
            for row in state_rows.to_pylist():
                initial_states[row[key], row[SLICE_COL]] = cloudpickle.loads(
                    row[_INITIAL_STATE_COLUMN]
                )
            batch = batch.filter(batch[_INITIAL_STATE_COLUMN].is_null())
        if not len(batch):
            continue
        keys, slices = batch[key], batch[SLICE_COL]
        is_boundary = pc.or_(
            pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(slices[1:], slices[:-1])
        )
        starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        slice_keys = zip(keys.take(starts).to_pylist(), slices.take(starts).to_pylist())
        rows = list(
            zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in input_columns
                )
            )
        )
        bounds = pairwise([*starts, len(batch)])
        yield batch, [
            _Chunk(slice_key, initial_states.get(slice_key), rows[start:stop])
            for slice_key, (start, stop) in zip(slice_keys, bounds)
        ]
