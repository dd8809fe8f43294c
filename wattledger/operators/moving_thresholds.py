"""Compute exact load thresholds at every tick as readings are added and removed.

The input is a changelog: each row adds ``weight`` readings with the given ``watts`` from ``tick``
onward, or retracts them if the weight is negative. Readings are never duplicated per tick.

Percentiles for all ticks are found together by radix selection. Cumulative histograms with 1 W cells
locate the cell that contains each target rank. Only the changes in those cells go on to histograms
that are 1,024 times finer, until every rank is in a cell with a single value. Readings with two
decimal places take two passes. Each task holds one matrix of a block's ticks by a histogram's cells,
regardless of the number of readings.
"""

from functools import reduce
from math import ulp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.ordered import Ordering, RunningSum
from wattledger.operators.series import BLOCK_STEPS
from wattledger.operators.thresholds import PERCENTILE_FRACTIONS
from wattledger.session import materialize

_CELLS_PER_BAND = 1024
_HISTOGRAM_KEY = ["band", "block"]
_SEARCH_SCHEMA = "tick bigint, fraction double, position double, band double, rank bigint, watts double"


def compute_thresholds_at_ticks(changes: DataFrame, ticks: range) -> DataFrame:
    """Return the interpolated ``p20`` and ``p80`` for each ``tick`` with at least one active reading.

    ``changes`` should be materialized and must fall within ``ticks``. Readings that were active
    before the first tick must be passed as changes at that tick.
    """
    all_ticks = changes.sparkSession.range(ticks.start, ticks.stop).selectExpr(
        "id AS tick", "0L AS weight"
    )
    net_weights = (
        all_ticks.union(changes.select("tick", "weight"))
        .groupBy("tick")
        .agg(F.sum("weight").alias("weight"))
    )
    running_totals = Ordering([], ["tick"], _block()).with_columns(
        net_weights, {"total": RunningSum(F.col("weight"))}
    )
    position = F.col("position")
    watts = F.col("watts")
    searches = (
        running_totals.where("total > 0")
        .withColumn("fraction", F.explode(F.lit(list(PERCENTILE_FRACTIONS.values()))))
        .select(
            "tick",
            "fraction",
            (F.col("fraction") * (F.col("total") - 1)).alias("position"),
        )
        .withColumn("rank", F.explode(F.sequence(F.floor(position), F.ceil(position))))
    )

    def interpolate_percentile(fraction: float) -> Column:
        matches_fraction = F.col("fraction") == fraction
        lower = F.min(F.when(matches_fraction, watts))
        upper = F.max(F.when(matches_fraction, watts))
        return lower + (upper - lower) * F.max(
            F.when(matches_fraction, position - F.floor(position))
        )

    resolved = _find_watts_at_ranks(changes, searches, ticks[-1] // BLOCK_STEPS)
    return resolved.groupBy("tick").agg(
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in PERCENTILE_FRACTIONS.items()
        )
    )


def _find_watts_at_ranks(
    changes: DataFrame, searches: DataFrame, last_block: int
) -> DataFrame:
    """Add to each search the ``watts`` of the reading with its zero-based ``rank`` at its tick.

    Bands and cells are keyed by their lower bound, which is exact because their widths are powers of two.
    """
    changes, searches = (
        rows.withColumn("band", F.lit(0.0)) for rows in (changes, searches)
    )
    watts = F.col("watts")
    cell_width = 1.0
    resolved_dfs = []
    while True:
        changes, searches = changes.withColumn(
            "cell", watts - watts % cell_width
        ), searches.withColumn("block", _block())
        histograms = _build_histograms(changes, last_block)
        if resolved_dfs:
            histograms = histograms.join(
                searches.select(*_HISTOGRAM_KEY).distinct(), _HISTOGRAM_KEY, "left_semi"
            )
        combined = histograms.unionByName(searches, allowMissingColumns=True)
        narrowed = materialize(
            combined.groupBy(*_HISTOGRAM_KEY).applyInArrow(
                _narrow_searches, _SEARCH_SCHEMA
            )
        )
        resolved_dfs.append(narrowed.where(watts.isNotNull()))
        searches = narrowed.where(watts.isNull())
        if searches.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        unresolved_bands = searches.select("band").distinct()
        changes = changes.withColumn("band", F.col("cell")).join(
            unresolved_bands, "band", "left_semi"
        )
        cell_width = max(cell_width / _CELLS_PER_BAND, ulp(0.0))


def _build_histograms(changes: DataFrame, last_block: int) -> DataFrame:
    """Aggregate changes by cell and tick, carrying each cell's running total to the start of later blocks."""
    agg_funcs = {"weight": F.sum, "least": F.min, "greatest": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    with_bounds = changes.withColumns(
        {"block": _block(), "least": F.col("watts"), "greatest": F.col("watts")}
    )
    per_tick = with_bounds.groupBy(*_HISTOGRAM_KEY, "cell", "tick").agg(*agg_exprs)
    cell_window = Window.partitionBy("band", "cell").orderBy("block")
    block = F.col("block")
    carried_forward = (
        per_tick.groupBy(*_HISTOGRAM_KEY, "cell")
        .agg(*agg_exprs)
        .withColumns(
            {
                name: agg_func(name).over(cell_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn("until", F.lead(block, default=last_block).over(cell_window))
        .where("weight <> 0 AND block < until")
        .withColumn("block", F.explode(F.sequence(block + 1, "until")))
        .withColumn("tick", block * BLOCK_STEPS)
    )
    return per_tick.unionByName(carried_forward.drop("until"))


def _narrow_searches(rows: pa.Table) -> pa.Table:
    """Narrow each search in one band and block to the cell that contains its rank."""
    changes = rows.filter(rows["rank"].is_null())
    searches = rows.filter(rows["rank"].is_valid())
    cells, cell_idx = np.unique(changes["cell"].to_numpy(), return_inverse=True)
    counts = np.zeros((BLOCK_STEPS, len(cells)), np.int64)
    min_watts = np.full(len(cells), np.inf)
    max_watts = np.full(len(cells), -np.inf)
    np.add.at(
        counts,
        (changes["tick"].to_numpy() % BLOCK_STEPS, cell_idx),
        changes["weight"].to_numpy(),
    )
    np.minimum.at(min_watts, cell_idx, changes["least"].to_numpy())
    np.maximum.at(max_watts, cell_idx, changes["greatest"].to_numpy())

    # Flatten the per-tick histograms so that one vectorized binary search handles all ranks.
    prefix_sums = np.concatenate([[0], counts.cumsum(axis=0).cumsum()])
    flat_ranks = (
        prefix_sums[searches["tick"].to_numpy() % BLOCK_STEPS * len(cells)]
        + searches["rank"].to_numpy()
    )
    flat_idx = np.searchsorted(prefix_sums, flat_ranks, side="right") - 1
    target_idx = flat_idx % len(cells)
    watts = pa.array(
        min_watts[target_idx], mask=min_watts[target_idx] < max_watts[target_idx]
    )
    passthrough_columns = {
        name: searches[name] for name in ("tick", "fraction", "position")
    }
    return pa.table(
        passthrough_columns
        | {
            "band": cells[target_idx],
            "rank": flat_ranks - prefix_sums[flat_idx],
            "watts": watts,
        }
    )


def _block() -> Column:
    return F.floor(F.col("tick") / BLOCK_STEPS)
