"""DuckDB reference queries for the device registry plans."""

from wattledger.plans import example
from wattledger.plans.common_sql import (
    NORMALIZED_MAC,
    HAS_CREDENTIALS,
    hmac_sha256,
    device_id_to_mac,
    to_utc,
)

_ENTRY_COLUMNS = f"""mac_address, device_name, user_name, {to_utc("registered_date")} AS registered_date,
             {to_utc("last_seen")} AS last_seen"""

# Replays each MAC address's requests in order, starting from its existing registry entry, if any.
CALL_REPLAY_CTES = f"""
calls AS (
    SELECT * REPLACE ({NORMALIZED_MAC} AS mac_address),
           mac_address IS NOT NULL AND (request_type IN ('remove', 'get') OR request_type = 'add'
               AND device_name IS NOT NULL AND user_name IS NOT NULL) AS is_valid
    FROM registry_requests),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY mac_address ORDER BY requested_at, request_id) AS place
    FROM calls WHERE is_valid),
walk AS (
    SELECT mac_address, 0::BIGINT AS place, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome,
           last_seen, is_active,
           if(id IS NULL, NULL, struct_pack(device_name, user_name, registered_date, notes)) AS entry
    FROM device_registry FULL JOIN (SELECT DISTINCT mac_address FROM numbered) USING (mac_address)
    UNION ALL
    SELECT n.mac_address, n.place, n.request_id,
           CASE WHEN w.entry IS NULL THEN if(request_type = 'add', 'inserted', 'not_found')
                WHEN request_type = 'add' THEN if(w.is_active, 'already_active', 'reactivated')
                ELSE if(request_type = 'get', 'found', 'removed') END AS answer,
           w.last_seen,
           CASE WHEN request_type = 'add' THEN true WHEN answer = 'removed' THEN false
                ELSE w.is_active END,
           if(answer IN ('inserted', 'reactivated'),
              struct_pack(device_name, user_name, registered_date := requested_at, notes), w.entry)
    FROM walk w JOIN numbered n ON n.mac_address = w.mac_address AND n.place = w.place + 1)"""

REGISTRY_MERGE_JOB = f"""
WITH RECURSIVE {CALL_REPLAY_CTES}
SELECT {_ENTRY_COLUMNS}, is_active, notes
FROM (SELECT *, unnest(entry) FROM walk WHERE entry IS NOT NULL)
QUALIFY place = max(place) OVER (PARTITION BY mac_address)
"""

REGISTRY_REQUEST_OUTCOMES = f"""
WITH RECURSIVE {CALL_REPLAY_CTES}
SELECT request_id, c.mac_address, coalesce(outcome, 'invalid') AS outcome,
       entry.device_name AS device_name, is_active
FROM calls c LEFT JOIN walk USING (request_id)
"""

REGISTRY_LAST_SEEN_JOB = f"""
SELECT mac_address, is_active, count(address) AS contacts,
       {to_utc("greatest(r.last_seen, max(received_at))")} AS last_seen
FROM device_registry r
LEFT JOIN (SELECT {NORMALIZED_MAC} AS address, received_at FROM ingest_requests WHERE {HAS_CREDENTIALS})
       ON address = mac_address AND is_active
GROUP BY mac_address, is_active, r.last_seen
"""

REGISTRY_ACTIVE_DEVICES = f"""
SELECT {_ENTRY_COLUMNS}, notes, {hmac_sha256(NORMALIZED_MAC, example.ROTATED_KEY)} AS certificate
FROM device_registry WHERE is_active
"""

REGISTRY_ENTRIES = f"SELECT {_ENTRY_COLUMNS}, is_active, notes FROM device_registry"

DEVICE_WHITELIST_STATUS = f"""
SELECT d.*, CASE WHEN mac_address IS NULL THEN 'no_address' WHEN id IS NULL THEN 'unregistered'
                 WHEN is_active THEN 'active' ELSE 'inactive' END AS status, device_name, user_name
FROM (SELECT device_id, count(*) AS sample_count, {device_id_to_mac("[40, 32, 24, 16, 8, 0]")} AS mac_address,
             {device_id_to_mac("[10, 8, 6, 4, 2, 0]")} AS scrambled_mac
      FROM telemetry_raw WHERE device_id IS NOT NULL GROUP BY device_id) d
LEFT JOIN device_registry USING (mac_address)
"""
