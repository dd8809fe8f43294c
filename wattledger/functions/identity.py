"""Column expressions for MAC addresses, device certificates and fingerprints."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, to_column, fill_null
from wattledger.settings import RiskPolicy

# Fields included in a fingerprint, in hashing order.
FINGERPRINT_FIELDS = ("agent_version", "gpu_model", "os_type", "os_version")
FINGERPRINT_DIGITS = 16

_SHA256_BLOCK_BYTES = 64
_JSON_TOKEN = r"(?:\\u....)++|\\.|[^\\]++"


def normalize_mac(mac_address: ColumnOrName) -> Column:
    """Normalize a MAC address to the registry format: uppercase, with dashes replaced by colons."""
    return F.replace(F.upper(mac_address), F.lit("-"), F.lit(":"))


def device_id_to_mac(device_id: ColumnOrName) -> Column:
    """Convert a decimal device id to a MAC address; null if the id is not an unsigned 48-bit integer."""
    return _format_mac_octets(device_id, shifts=(40, 32, 24, 16, 8, 0))


def device_id_to_scrambled_mac(device_id: ColumnOrName) -> Column:
    """Reproduce the MAC address sent by buggy agents, which shift two bits per octet instead of eight."""
    return _format_mac_octets(device_id, shifts=(10, 8, 6, 4, 2, 0))


def certificate(mac_address: ColumnOrName, key: str) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) of the normalized MAC address, as lowercase hex."""
    key_bytes = key.encode()
    if len(key_bytes) > _SHA256_BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    padded_key = key_bytes.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ mask for byte in padded_key)) for mask in (0x36, 0x5C)
    )
    inner_hash = F.sha2(
        F.concat(inner_pad, normalize_mac(mac_address).cast("binary")), 256
    )
    return F.sha2(F.concat(outer_pad, F.unhex(inner_hash)), 256)


def device_attributes() -> Column:
    """Build a struct of the sample's fingerprint fields, replacing nulls with ``unknown``."""
    return F.struct(
        *(fill_null(field, "unknown").alias(field) for field in FINGERPRINT_FIELDS)
    )


def fingerprint(attributes: ColumnOrName) -> Column:
    """Compute the truncated SHA-256 hex digest of the device attributes serialized as JSON.

    The JSON matches Python's ``json.dumps``: ASCII only, lowercase escapes, and a space after each separator.
    """
    values = [to_column(attributes)[field] for field in FINGERPRINT_FIELDS]
    key_value_pairs = [
        F.concat(F.lit(f'"{field}": "'), value, F.lit('"'))
        for field, value in zip(FINGERPRINT_FIELDS, values)
    ]
    unescaped_json = F.concat(
        F.lit("{"), F.concat_ws(", ", *key_value_pairs), F.lit("}")
    )
    all_values = F.concat(*values)
    is_json_safe = (
        all_values.rlike(r"^[ -~]*\z")
        & ~all_values.contains('"')
        & ~all_values.contains("\\")
    )
    json_text = F.when(is_json_safe, unescaped_json).otherwise(
        _to_python_json(attributes)
    )
    return F.substring(F.sha2(json_text, 256), 1, FINGERPRINT_DIGITS)


def fingerprint_similarity(left: str, right: str) -> Column:
    """Compute the fraction of positions at which two fingerprint columns match (Hamming similarity)."""
    match_count_sql = " + ".join(
        f"int(substr({left}, {position}, 1) = substr({right}, {position}, 1))"
        for position in range(1, FINGERPRINT_DIGITS + 1)
    )
    return F.expr(match_count_sql) / FINGERPRINT_DIGITS


def risk_level(score: ColumnOrName, policy: RiskPolicy = RiskPolicy()) -> Column:
    """Map a similarity score to a risk level. Fingerprints are hashes, so almost any change is ``high``."""
    return (
        F.when(to_column(score) > policy.low_risk_above, "low")
        .when(to_column(score) > policy.medium_risk_above, "medium")
        .otherwise("high")
    )


def _format_mac_octets(device_id: ColumnOrName, shifts: Sequence[int]) -> Column:
    numeric_id = to_column(device_id).try_cast("bigint")
    octets = [
        F.lpad(F.hex(F.shiftright(numeric_id, shift).bitwiseAND(255)), 2, "0")
        for shift in shifts
    ]
    return F.when(
        (numeric_id < 2**48) & to_column(device_id).rlike(r"^\d+\z"),
        F.concat_ws(":", *octets),
    )


def _to_python_json(attributes: ColumnOrName) -> Column:
    """Serialize device attributes with ``to_json``, then adjust the output to match Python's ``json.dumps``."""
    compact_json = F.to_json(attributes, {"writeNonAsciiCharacterAsCodePoint": "true"})
    tokens = F.transform(
        F.regexp_extract_all(compact_json, F.lit(_JSON_TOKEN), 0),
        lambda token: F.when(token.startswith("\\u"), F.lower(token)).otherwise(token),
    )
    first_field, *remaining_fields = FINGERPRINT_FIELDS
    replacements = {
        f'{{"{first_field}":': f'{{"{first_field}": ',
        **{f',"{field}":': f', "{field}": ' for field in remaining_fields},
        "\x7f": "\\u007f",
    }
    json_text = F.array_join(tokens, "")
    for old, new in replacements.items():
        json_text = F.replace(json_text, F.lit(old), F.lit(new))
    return json_text
