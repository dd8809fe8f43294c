"""Authentication and payload validation for posted samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import case_when_sql, once
from wattledger.functions.identity import certificate, normalize_mac
from wattledger.functions.json_values import (
    cast_json_field,
    coerce_to_double,
    is_missing_or_null,
    parse_json_fields,
)
from wattledger.sources.schemas import (
    ACCEPTED_RANGES,
    MEASUREMENTS,
    PAYLOAD_FIELDS,
    SAMPLE_FIELDS,
)

ERRORS_TYPE = "array<struct<field_name: string, error_kind: string>>"

_VALIDATED_FIELDS = PAYLOAD_FIELDS | {"confidence_score": "double"}


def is_signed() -> Column:
    """Return whether a request has both a MAC address and a certificate."""
    return (
        (F.col("mac_address") != "") & (F.col("device_certificate") != "")
    ).eqNullSafe(True)


def has_invalid_certificate(secret_key: str) -> Column:
    """Return whether a request is signed with a certificate that does not match its MAC address."""
    return is_signed() & (
        F.col("device_certificate") != certificate("mac_address", secret_key)
    )


def sender() -> Column:
    """Return the normalised MAC address for signed requests, or ``legacy-<client_ip>`` for unsigned ones."""
    return F.when(is_signed(), normalize_mac("mac_address")).otherwise(
        F.concat(F.lit("legacy-"), "client_ip")
    )


def check_whitelist(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``sender`` and ``whitelisted``, which is true for signed requests matching an active registry entry."""
    whitelist = registry.where("is_active").select(
        F.col("mac_address").alias("sender"), F.lit(True).alias("whitelisted")
    )
    joined = requests.withColumn("sender", sender()).join(whitelist, "sender", "left")
    return joined.withColumn("whitelisted", is_signed() & F.isnotnull("whitelisted"))


def auth_method(secret_key: str, compatibility_mode: bool = True) -> Column:
    """Return a request's authentication method. Requires the ``whitelisted`` column.

    A valid certificate gives ``whitelist_auth`` for an active registry entry and
    ``fingerprint_auth`` for any other address. Unsigned requests from legacy agents are accepted as
    ``legacy_mode`` in compatibility mode. All others are ``rejected``.
    """
    return (
        F.when(~is_signed(), "legacy_mode" if compatibility_mode else "rejected")
        .when(has_invalid_certificate(secret_key), "rejected")
        .when(F.col("whitelisted"), "whitelist_auth")
        .otherwise("fingerprint_auth")
    )


def authenticate(
    requests: DataFrame,
    registry: DataFrame,
    secret_key: str,
    compatibility_mode: bool = True,
) -> DataFrame:
    """Add ``sender``, ``whitelisted`` and ``auth_method`` to requests."""
    return check_whitelist(requests, registry).withColumn(
        "auth_method", auth_method(secret_key, compatibility_mode)
    )


def out_of_range_sql(field: str) -> str:
    """Return a Spark SQL predicate that is true when a typed field is outside its accepted range, if any."""
    if field not in ACCEPTED_RANGES:
        return "false"
    min_value, max_value = ACCEPTED_RANGES[field]
    return f"{field} NOT BETWEEN {min_value} AND {max_value}"


def validate(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into typed payload columns and add an ``errors`` array of validation failures.

    Field errors are ``missing``, ``type`` or ``range``. A body that is not a JSON object gets a
    single ``malformed`` error. Unknown fields are dropped.
    """
    field_exprs = [
        f"{cast_json_field(f'_members.{name}', data_type)} AS {name}"
        for name, data_type in _VALIDATED_FIELDS.items()
    ]
    parsed = _with_json_fields(requests, _VALIDATED_FIELDS).selectExpr(
        "*", *field_exprs
    )
    field_errors = ", ".join(map(_field_errors_sql, _VALIDATED_FIELDS))
    errors = F.expr(
        f"if(_members IS NULL, {_error_array_sql('body', 'malformed')}, concat({field_errors}))"
    )
    return parsed.withColumn("errors", once(errors)).drop(
        "_members", "confidence_score"
    )


def get_valid_samples(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation, with their typed payload fields."""
    return validate(requests).where(F.size("errors") == 0).drop("errors")


def classify_requests(
    requests: DataFrame, secret_key: str, compatibility_mode: bool = True
) -> DataFrame:
    """Authenticate, then validate requests, setting ``outcome`` to ``unauthorized``, ``invalid`` or ``stored``.

    Requires the ``whitelisted`` column. Unauthorized and invalid requests keep their ``body`` and get a ``reason``.
    """
    is_rejected = F.col("auth_method") == "rejected"
    is_invalid = F.size("errors") > 0
    error_messages = F.transform(
        "errors", lambda error: F.concat_ws(": ", error.field_name, error.error_kind)
    )
    validated = validate(
        requests.withColumn("auth_method", auth_method(secret_key, compatibility_mode))
    )
    return validated.withColumns(
        {
            "outcome": F.when(is_rejected, "unauthorized")
            .when(is_invalid, "invalid")
            .otherwise("stored"),
            "reason": F.when(is_rejected & is_signed(), "wrong certificate")
            .when(is_rejected, "missing address or certificate")
            .when(is_invalid, F.array_join(error_messages, ", ")),
            "body": F.when(is_rejected | is_invalid, F.col("body")),
        }
    ).drop("device_certificate")


def coerce_sample_fields(requests: DataFrame) -> DataFrame:
    """Leniently parse the sample fields of each body that is a JSON object, without validating them.

    Non-numeric measurements become 0, and text fields that are not JSON strings become null.
    """
    field_exprs = [f"{_coerce_field_sql(name)} AS {name}" for name in SAMPLE_FIELDS]
    parsed = _with_json_fields(requests, SAMPLE_FIELDS).where(F.isnotnull("_members"))
    return parsed.selectExpr("*", *field_exprs).drop("_members")


def _with_json_fields(requests: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse the given fields of ``body`` into ``_members``.

    Sets a session config, as that is the only way to stop Spark dropping nested objects with duplicate keys.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return requests.withColumn("_members", once(parse_json_fields("body", fields)))


def _coerce_field_sql(name: str) -> str:
    field_path = f"_members.{name}"
    return (
        coerce_to_double(field_path)
        if name in MEASUREMENTS
        else cast_json_field(field_path, "string")
    )


def _field_errors_sql(name: str) -> str:
    """Return SQL for an array holding a field's error, if any. Expects its typed value in column ``name``."""
    cases = {
        out_of_range_sql(name): _error_array_sql(name, "range"),
        f"{name} IS NOT NULL": "array()",
        is_missing_or_null(f"_members.{name}"): (
            _error_array_sql(name, "missing") if name in SAMPLE_FIELDS else "array()"
        ),
    }
    return case_when_sql(cases, otherwise=_error_array_sql(name, "type"))


def _error_array_sql(field_name: str, error_kind: str) -> str:
    return f"array(named_struct('field_name', '{field_name}', 'error_kind', '{error_kind}'))"
