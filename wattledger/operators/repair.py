"""Score new samples incrementally, and recompute stored ratings affected by late-arriving samples.

A rating depends on the previous five samples and on which of them were rated high risk. A late sample
can therefore change any later rating, but changes stop propagating once five consecutive samples keep
the same high-risk flag.

A device's history is divided into *sections*, one per day for well-formed timestamps. The device's
*summary* holds its section sizes and most recent samples. New samples that follow all stored ones are
scored from the summary alone. For late samples, the affected sections are read with a few samples on
either side, and the range is expanded only where a change propagates to its boundary.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.identity import fingerprint, device_attributes
from wattledger.functions.times import parse_date
from wattledger.operators.fingerprints import (
    HISTORY_LENGTH,
    SAMPLE_ORDER,
    score_in_time_order,
)
from wattledger.operators.fleet import DEVICE_ATTRIBUTES, latest_per_device
from wattledger.operators.ordered import Ordering
from wattledger.session import broadcast_if_small, materialize
from wattledger.settings import RiskPolicy
from wattledger.sources.schemas import POWER_READINGS

RATING_COLUMNS = {
    "status": "string",
    "similarity_score": "double",
    "risk_level": "string",
}
RECENT_SAMPLE_COUNT = 10

# Matches a timestamp string's date prefix or, if malformed, everything through the first character that
# breaks the date format. Either way, sections sort in the same order as their samples.
_SECTION_PATTERN = (
    r"(?s)^(?:\d{4}-\d\d-\d\d|(?:\d{4}-\d\d-\d?|\d{4}-\d{0,2}|\d{0,4}).?)"
)
_DEVICE_SECTION_KEY = ["device_id", "section"]
_RECENT_SAMPLE_COLUMNS = (
    *SAMPLE_ORDER,
    "fingerprint",
    *RATING_COLUMNS,
    *DEVICE_ATTRIBUTES,
    *POWER_READINGS,
)
_FIRST_REACH, _REACH_GROWTH = 32, 16


def to_history_rows(samples: DataFrame) -> DataFrame:
    """Project samples to the risk report columns, with ``section``, ``section_date`` and null ratings."""
    return samples.select(
        "device_id",
        *SAMPLE_ORDER,
        "created_at",
        *DEVICE_ATTRIBUTES,
        *POWER_READINGS,
        F.when(F.isnotnull("device_id"), fingerprint(device_attributes())).alias(
            "fingerprint"
        ),
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in RATING_COLUMNS.items()
        ),
        F.regexp_extract(fill_null("timestamp_utc", ""), _SECTION_PATTERN, 0).alias(
            "section"
        ),
    ).withColumn("section_date", parse_date("section"))


def score_incremental_load(
    new_samples: DataFrame,
    summaries: DataFrame | None,
    read_sections: Callable[[DataFrame], DataFrame],
    policy: RiskPolicy = RiskPolicy(),
) -> Iterator[DataFrame]:
    """Yield batches of scored new samples from known devices, and of stored samples whose ratings changed.

    ``summaries`` holds the summaries of the devices in ``new_samples``, or is None on the initial load.
    ``read_sections`` takes rows of ``device_id``, ``section`` and ``section_date``, and must return at
    least the stored samples in those sections.
    """
    single_segment = {"stretch": F.lit(0), "is_context": F.isnotnull("risk_level")}
    if summaries is None:
        yield _filter_changed_ratings(
            _rescore_segments(new_samples.withColumns(single_segment), policy),
            new_samples,
        )
        return
    earliest_new = new_samples.groupBy("device_id").agg(
        F.min(F.struct(*SAMPLE_ORDER)).alias("earliest")
    )
    latest_stored = F.struct(
        *(F.col("recent")[0][name].alias(name) for name in SAMPLE_ORDER)
    )
    late_devices = _select_device_ids(
        summaries.join(earliest_new, "device_id").where(
            F.col("earliest") < latest_stored
        )
    )

    context = summaries.select(
        "device_id", F.inline(F.slice("recent", 1, HISTORY_LENGTH))
    )
    in_order = new_samples.unionByName(context, allowMissingColumns=True).join(
        late_devices, "device_id", "left_anti"
    )
    yield _filter_changed_ratings(
        _rescore_segments(in_order.withColumns(single_segment), policy), new_samples
    )

    sizes = summaries.select("device_id", F.inline("sections"))
    affected, lookahead = new_samples.select(*_DEVICE_SECTION_KEY), _FIRST_REACH
    while not late_devices.isEmpty():
        new_samples, sizes, affected = (
            df.join(late_devices, "device_id", "left_semi")
            for df in (new_samples, sizes, affected)
        )
        to_read = materialize(
            select_sections_to_read(sizes, affected.distinct(), lookahead)
        )
        samples = read_sections(to_read.where("size > 0")).unionByName(new_samples)
        segmented = materialize(
            samples.join(
                broadcast_if_small(to_read.drop("section_date", "size")),
                _DEVICE_SECTION_KEY,
            )
        )
        changed = materialize(
            _rescore_segments(segmented, policy).where(
                F.struct(*RATING_COLUMNS) != F.col("stored")
            )
        )
        high_risk_changes = changed.where(
            _is_high_risk("risk_level") != _is_high_risk("stored.risk_level")
        )
        late_devices = _select_device_ids(high_risk_changes.where("is_edge"))
        yield _filter_changed_ratings(
            changed.join(late_devices, "device_id", "left_anti"), new_samples
        )
        affected, lookahead = (
            affected.union(high_risk_changes.select(*_DEVICE_SECTION_KEY)),
            lookahead * _REACH_GROWTH,
        )


def select_sections_to_read(
    section_sizes: DataFrame, affected_sections: DataFrame, lookahead: int
) -> DataFrame:
    """Select the affected sections, plus those covering ``lookahead`` samples after and five before each.

    Lookback sections only provide context and keep their ratings. Consecutive sections form a segment,
    identified by ``stretch``. ``is_edge`` flags sections containing any of the five samples before a
    section that is not rescored. Each window partition has one row per section of a device, so its
    size is bounded by the date range.
    """
    by_device = Window.partitionBy("device_id")
    start = F.col("start")
    end = F.col("end")
    is_affected = F.col("is_upset")
    preceding = by_device.orderBy("section").rowsBetween(Window.unboundedPreceding, 0)
    following = by_device.orderBy(F.desc("section")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    in_lookahead = fill_null(
        start < F.max(F.when(is_affected, end)).over(preceding) + lookahead, False
    )
    in_lookback = fill_null(
        end + HISTORY_LENGTH > F.min(F.when(is_affected, start)).over(following), False
    )
    is_context = F.col("is_context")
    is_selected = F.col("is_wanted")
    return (
        section_sizes.join(
            affected_sections.withColumn("is_upset", F.lit(True)),
            _DEVICE_SECTION_KEY,
            "full",
        )
        .fillna({"size": 0})
        .withColumn("end", F.sum("size").over(preceding))
        .withColumn("start", end - F.col("size"))
        .withColumns(
            {"is_context": ~in_lookahead, "is_wanted": in_lookahead | in_lookback}
        )
        .withColumn("stretch", F.count_if(~is_selected).over(preceding))
        .withColumn(
            "is_edge",
            end + HISTORY_LENGTH > F.min(F.when(is_context, start)).over(following),
        )
        .where(is_selected)
        .select(
            *_DEVICE_SECTION_KEY,
            parse_date("section").alias("section_date"),
            "size",
            "stretch",
            is_context,
            "is_edge",
        )
    )


def update_device_summaries(
    summaries: DataFrame | None, changes: DataFrame, is_new: Column
) -> DataFrame:
    """Return each changed device's updated ``total_records``, ``sections`` and ``recent`` samples (latest first)."""
    sizes = changes.where(is_new & F.isnotnull("device_id")).select(
        *_DEVICE_SECTION_KEY, F.lit(1).alias("size")
    )
    recent = latest_per_device(changes, RECENT_SAMPLE_COUNT).select(
        "device_id", *_RECENT_SAMPLE_COLUMNS
    )
    if summaries is not None:
        sizes = sizes.unionByName(summaries.select("device_id", F.inline("sections")))
        unchanged = summaries.select("device_id", F.inline("recent")).join(
            recent, ["device_id", "id"], "left_anti"
        )
        recent = recent.unionByName(unchanged)
    sections = sizes.groupBy(*_DEVICE_SECTION_KEY).agg(F.sum("size").alias("size"))
    device_totals = sections.groupBy("device_id").agg(
        F.sum("size").alias("total_records"),
        F.sort_array(F.collect_list(F.struct("section", "size"))).alias("sections"),
    )
    latest = F.slice(
        F.sort_array(F.collect_list(F.struct(*_RECENT_SAMPLE_COLUMNS)), asc=False),
        1,
        RECENT_SAMPLE_COUNT,
    )
    return device_totals.join(
        recent.groupBy("device_id").agg(latest.alias("recent")), "device_id"
    )


def _select_device_ids(df: DataFrame) -> DataFrame:
    """Return the distinct device IDs, broadcast if small so that filtering samples avoids a shuffle."""
    return broadcast_if_small(materialize(df.select("device_id").distinct()))


def _rescore_segments(samples: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Rescore each segment, starting from its context rows. Previous ratings are kept in ``stored``."""
    keyed = samples.withColumns(
        {
            "stretch": F.concat_ws(":", "stretch", "device_id"),
            "stored": F.struct(*RATING_COLUMNS),
        }
    )
    was_high_risk = F.when(F.col("is_context"), _is_high_risk("stored.risk_level"))
    ordering = Ordering.balanced(keyed, ["stretch"], SAMPLE_ORDER)
    return score_in_time_order(
        keyed.drop(*RATING_COLUMNS), ordering, policy, was_high_risk
    )


def _filter_changed_ratings(scored: DataFrame, template: DataFrame) -> DataFrame:
    return scored.where(
        ~F.col("is_context") & (F.struct(*RATING_COLUMNS) != F.col("stored"))
    ).select(*template.columns)


def _is_high_risk(level_column: str) -> Column:
    return F.col(level_column) == "high"
