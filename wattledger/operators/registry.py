"""Device whitelist operations: admin requests, last-seen tracking and lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.identity import (
    device_id_to_mac,
    normalize_mac,
    device_id_to_scrambled_mac,
)
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.ordered import Ordering, PreviousValue
from wattledger.operators.requests import is_signed, sender

_REQUEST_ORDER = ("requested_at", "request_id")
_ENTRY_WRITE_OUTCOMES = ("stored", "inserted", "reactivated")


def validate_registry_requests(requests: DataFrame) -> DataFrame:
    """Normalise MAC addresses and add a rejection ``reason``, which is null for valid requests."""
    request_type = F.col("request_type")
    is_name_missing = F.isnull("device_name") | F.isnull("user_name")
    reason = (
        F.when(F.isnull("mac_address"), "no address")
        .when(
            ~fill_null(request_type, "").isin("add", "remove", "get"),
            "unknown request type",
        )
        .when((request_type == "add") & is_name_missing, "no device name or user name")
    )
    return requests.withColumns(
        {"mac_address": normalize_mac("mac_address"), "reason": reason}
    )


def replay(registry: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Replay valid requests against the registry in chronological order.

    Returns the history of each MAC address: its existing entry, with outcome ``stored``, followed by
    its requests. Each row holds the entry's ``device_name`` and ``is_active`` after that request.

    No iteration is needed: an entry is always active after an add and inactive after a remove, so
    the most recent add or remove determines its state.
    """
    request_type = F.col("request_type")
    outcome = F.col("outcome")
    valid_requests = validated_requests.where(F.isnull("reason")).withColumns(
        {"registered_date": F.col("requested_at"), "is_active": request_type == "add"}
    )
    stored_entries = registry.withColumn("request_type", F.lit("stored"))
    ordering = Ordering.balanced(valid_requests, ["mac_address"], _REQUEST_ORDER)
    history = ordering.with_columns(
        valid_requests.drop("reason").unionByName(
            stored_entries, allowMissingColumns=True
        ),
        {
            "_known": PreviousValue(F.when(request_type.isin("stored", "add"), True)),
            "_before": PreviousValue(
                F.when(request_type != "get", F.struct("is_active"))
            ),
        },
    )
    is_unregistered = F.isnull("_known")
    was_active = F.col("_before.is_active")
    with_outcome = history.withColumns(
        {
            "outcome": F.when(request_type == "stored", "stored")
            .when(
                is_unregistered,
                F.when(request_type == "add", "inserted").otherwise("not_found"),
            )
            .when(
                request_type == "add",
                F.when(was_active, "already_active").otherwise("reactivated"),
            )
            .when(request_type == "remove", "removed")
            .otherwise("found"),
            "is_active": F.when(request_type == "get", was_active).otherwise(
                F.col("is_active")
            ),
        }
    ).drop("_known", "_before")
    new_name = F.when(outcome.isin(*_ENTRY_WRITE_OUTCOMES), F.col("device_name"))
    with_previous_name = ordering.with_columns(
        with_outcome, {"_name": PreviousValue(new_name)}
    )
    return with_previous_name.withColumns(
        {
            "device_name": F.coalesce(new_name, "_name"),
            "is_active": F.when(outcome != "not_found", F.col("is_active")),
        }
    ).drop("_name")


def build_audit_log(history: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Return one row per request with its outcome. Invalid requests have no effect and include a ``reason``."""
    processed = history.where(F.col("outcome") != "stored").select(
        "request_id", "mac_address", "outcome", "device_name", "is_active"
    )
    invalid = validated_requests.where(F.isnotnull("reason")).select(
        "request_id", "mac_address", F.lit("invalid").alias("outcome"), "reason"
    )
    return processed.unionByName(invalid, allowMissingColumns=True)


def get_final_entries(history: DataFrame) -> DataFrame:
    """Return the registry state after all requests. Newly inserted entries have no ``id`` yet."""
    sort_key = F.struct(*_REQUEST_ORDER)
    registration = F.struct("device_name", "user_name", "registered_date", "notes")
    registration_sort_key = F.when(
        F.col("outcome").isin(*_ENTRY_WRITE_OUTCOMES), sort_key
    )
    entries = (
        history.where(F.col("outcome") != "not_found")
        .groupBy("mac_address")
        .agg(
            F.max("id").alias("id"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("is_active", sort_key).alias("is_active"),
            F.max_by(registration, registration_sort_key).alias("registration"),
        )
    )
    return entries.select("*", "registration.*").drop("registration")


def update_last_seen(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Advance each active entry's ``last_seen`` to its latest signed request, and count its ``contacts``."""
    contact_stats = (
        requests.where(is_signed())
        .groupBy(normalize_mac("mac_address").alias("mac_address"))
        .agg(F.count("*").alias("contacts"), F.max("received_at").alias("_latest"))
    )
    is_active = F.col("is_active")
    updated = registry.join(contact_stats, "mac_address", "left").withColumns(
        {
            "contacts": fill_null(F.when(is_active, F.col("contacts")), 0),
            "last_seen": F.greatest("last_seen", F.when(is_active, F.col("_latest"))),
        }
    )
    return updated.select(*registry.columns, "contacts")


def check_whitelist_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``sender`` and ``whitelisted`` to POST requests, using the ``replay`` history as of their arrival.

    A registry request with the same timestamp is applied before the POST.
    """
    sort_columns = ("arrival", "is_post", "request_id")
    with_sender = requests.withColumn("sender", sender())
    posts = with_sender.where(is_signed()).selectExpr(
        "sender", "received_at AS arrival", "true AS is_post", "request_id"
    )
    states = history.selectExpr(
        "mac_address", "requested_at", "false", "request_id", "is_active <=> true"
    )
    states = states.toDF(*posts.columns, "open")
    timeline = Ordering.balanced(posts, ["sender"], sort_columns).with_columns(
        states.unionByName(posts, allowMissingColumns=True),
        {"whitelisted": PreviousValue(F.col("open"))},
    )
    whitelisted_posts = timeline.where("is_post AND whitelisted").select(
        "request_id", "whitelisted"
    )
    return with_sender.join(whitelisted_posts, "request_id", "left").fillna(
        False, "whitelisted"
    )


def get_latest_contacts(requests: DataFrame) -> DataFrame:
    """Return the time of the latest whitelisted request per MAC address as ``contacted_at``."""
    by_address = requests.where("whitelisted").groupBy(
        F.col("sender").alias("mac_address")
    )
    return by_address.agg(F.max("received_at").alias("contacted_at"))


def apply_latest_contacts(entries: DataFrame, contacts: DataFrame) -> DataFrame:
    """Advance each entry's ``last_seen`` to its ``contacted_at`` from ``get_latest_contacts``."""
    joined = entries.join(contacts, "mac_address", "left")
    return joined.withColumn(
        "last_seen", F.greatest("last_seen", "contacted_at")
    ).select(*entries.columns)


def lookup_entries(registry: DataFrame, addresses: Sequence[str]) -> DataFrame:
    """Return the entries for the given MAC addresses, which are case-insensitive and may use dashes."""
    normalized_addresses = [normalize_mac(F.lit(address)) for address in addresses]
    return registry.where(F.col("mac_address").isin(*normalized_addresses))


def count_active_entries(registry: DataFrame) -> Column:
    """Return the number of active entries as a scalar subquery for use in any report."""
    return registry.agg(F.count_if("is_active")).scalar()


def whitelist_status(samples: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each reporting device's registry status, joining on the MAC address derived from its ID."""
    devices = (
        filter_known_devices(samples)
        .groupBy("device_id")
        .agg(F.count("*").alias("sample_count"))
        .withColumn("mac_address", device_id_to_mac("device_id"))
        .withColumn("scrambled_mac", device_id_to_scrambled_mac("device_id"))
    )
    entries = registry.select(
        "mac_address",
        F.when(F.col("is_active"), "active").otherwise("inactive").alias("status"),
        "device_name",
        "user_name",
    )
    unmatched_status = F.when(F.isnull("mac_address"), "no_address").otherwise(
        "unregistered"
    )
    return devices.join(entries, "mac_address", "left").select(
        *devices.columns,
        F.coalesce("status", unmatched_status).alias("status"),
        "device_name",
        "user_name"
    )
