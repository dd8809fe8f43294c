"""Process ingest and admin registry requests as a single stream against a shared, mutable whitelist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identity import normalize_mac
from wattledger.jobs.registry import assign_entry_ids
from wattledger.jobs.samples import (
    IngestTables,
    validate_requests,
    store_validated_requests,
)
from wattledger.models.isolation_forest import IsolationForest
from wattledger.operators.registry import (
    validate_registry_requests,
    check_whitelist_as_of,
    get_latest_contacts,
    replay,
    apply_latest_contacts,
)
from wattledger.session import materialize, run_concurrently, repartition_if_small
from wattledger.sources.appended import AppendTable
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed


def ingest_with_calls(
    posts: DataFrame,
    calls: DataFrame,
    batch_id: int,
    tables: IngestTables,
    refused_calls: AppendTable,
    key: str,
    compatibility_mode: bool = True,
    detector: IsolationForest | None = None,
) -> None:
    """Process a micro-batch of ingest requests (``posts``) and registry requests (``calls``) in arrival order.

    Registry requests update the whitelist in ``tables.registry``, and each ingest request is validated
    against the whitelist as of its arrival.

    The whitelist is written last and marks the batch as committed, which makes retries idempotent: a retry
    reads the same whitelist, produces the same validation results, and appends only the missing rows.
    """
    registry = tables.registry
    if is_batch_committed(registry, batch_id):
        return
    raw_macs = posts.select("mac_address").union(calls.select("mac_address"))
    normalized_macs = raw_macs.select(normalize_mac("mac_address").alias("mac_address"))
    validated_calls = validate_registry_requests(calls)
    history = materialize(replay(registry.matching(normalized_macs), validated_calls))
    validated_posts = validate_requests(
        check_whitelist_as_of(repartition_if_small(posts), history),
        key,
        compatibility_mode,
    )
    run_concurrently(
        posts.sparkSession,
        lambda: store_validated_requests(validated_posts, tables, detector),
        lambda: refused_calls.append_new(
            validated_calls.where(F.isnotnull("reason")), "request_id"
        ),
    )
    entries = assign_entry_ids(history, registry.read())
    registry.upsert(
        apply_latest_contacts(entries, get_latest_contacts(validated_posts)),
        batch_commit_marker(batch_id),
    )
