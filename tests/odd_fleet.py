"""A small fleet that is made up for the tests, with every oddity that the tables allow.

One device and one user have most of the rows. Times tie, lie on period bounds or cannot be read,
rows repeat or arrive late, any optional value may be null, and text needs every kind of escaping.
"""

import csv
import hmac
import io
import json
from datetime import timedelta, timezone
from random import Random

from tests.support import at, time_text
from wattledger.plans.example import FLEET_KEY
from wattledger.sources.schemas import AGENT_FIELD_NAMES, PAYLOAD_FIELDS, SAMPLE_FIELDS

HOT_ADDRESS = "02:00:5E:10:C0:DE"
DEVICES = ["2200601411806"] * 6 + ["255", "000255", "281474976710656", "bench-1", ""]
USERS = ["student"] * 4 + ["default", "Ann", "ann ", "訪客"]
ADDRESSES = [HOT_ADDRESS] * 4 + [
    "02-00-5e-10-c0-de",
    "00:00:00:00:00:ff",
    " AA",
    "aa",
    "bb",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\u00C9\\",
    "two\nlines",
    "dos\r\nline",
    "bare\rreturn",
    "#hash",
    "tab\t\x1f\x7f",
    "晨星 Ünï 🔌",
    '","os_type":"',
]

# Session start offsets in minutes, chosen so that samples fall on both sides of a month end, the end of the
# initial load, the 30-day cutoff, local midnight, the start of the lookback window and the current time.
SESSION_STARTS = [-44_000, -42_730, -18_730, -10_100, -500, -260, 30, 420]


def compute_certificate(address: str, key: str = FLEET_KEY) -> str:
    return hmac.new(
        key.encode(), address.upper().replace("-", ":").encode(), "sha256"
    ).hexdigest()


def payload(**changes: object) -> dict:
    """Return a valid sample payload with the given fields overridden."""
    fields = {
        name: "text" if data_type == "string" else 10.0
        for name, data_type in SAMPLE_FIELDS.items()
    }
    return fields | {"timestamp_utc": time_text(0), "device_id": "1"} | changes


def make_ingest_request(
    request_id: int, body: dict | str | None, **headers: object
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    row = {
        "request_id": request_id,
        "received_at": at(request_id),
        "client_ip": "192.0.2.1",
    }
    return row | {"body": body_text} | headers


def csv_text(
    records: list[dict], fields: list[str], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(AGENT_FIELD_NAMES.get(name, name) for name in fields)
    writer.writerows([record.get(name) for name in fields] for record in records)
    return buffer.getvalue()


def make_backup_file(file_id: int, content: str | None) -> dict:
    return {
        "file_id": file_id,
        "file_name": "agent.csv",
        "uploaded_at": at(file_id),
        "csv_text": content,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    generator = _FleetGenerator(7)
    raw_rows = [
        generator.stored_sample(row_id) for row_id in generator.sample(range(5000), 700)
    ]
    labels = [True, True, False, False, False, None]
    return {
        "telemetry_raw": raw_rows,
        "telemetry_clean": [
            row | {"id": row_id, "is_anomaly": generator.choice(labels)}
            for row_id, row in enumerate(raw_rows[60:])
        ],
        "ingest_requests": [generator.request(request_id) for request_id in range(200)],
        "agent_polls": generator.with_copies(
            [generator.poll(poll_id) for poll_id in range(500)]
        ),
        "input_events": generator.with_copies(
            [
                {
                    "device_id": generator.choice(DEVICES),
                    "event_at": at(generator.minutes()),
                }
                for _ in range(150)
            ]
        ),
        "backup_files": generator.backup_files(raw_rows),
        "device_registry": [
            generator.blanked(
                {"registered_date": at(-9), "last_seen": at(100), "notes": "old"}, 0.3
            )
            | {
                "id": n,
                "mac_address": mac,
                "device_name": "pc",
                "user_name": "Ann",
                "is_active": is_active,
            }
            for n, (mac, is_active) in enumerate(
                [(HOT_ADDRESS, True), ("00:00:00:00:00:FF", False), ("AA", None)]
            )
        ],
        "registry_requests": [generator.call(request_id) for request_id in range(200)],
        "quota_settings": [
            {"user_id": "student", "daily_limit_kwh": 0.1, "warning_threshold": 0.5},
            {"user_id": "default", "daily_limit_kwh": 0.03, "critical_threshold": -1.0},
            {"user_id": "Ann", "daily_limit_kwh": 0.0},
        ],
        "emission_forecast": generator.forecasts({}),
        "device_forecast": [
            row
            for device in DEVICES[5:8]
            for row in generator.forecasts({"device_id": device})
        ],
        "forecast_outputs": [generator.output(output_id) for output_id in range(150)],
    }


class _FleetGenerator(Random):
    def minutes(self) -> float:
        return (
            self.choice(SESSION_STARTS)
            + self.randrange(0, 90, 2)
            + self.choice([0, 0, 0.5, 1 / 6e7])
        )

    def blanked(self, row: dict, null_rate: float = 0.04) -> dict:
        return {
            name: None if self.random() < null_rate else value
            for name, value in row.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=40)

    def text(self, default: str) -> str:
        return self.choice(EDGE_CASE_TEXTS) if self.random() < 0.06 else default

    def time_text(self) -> str:
        timestamp = at(self.minutes())
        with_offset = timestamp.astimezone(
            timezone(timedelta(hours=self.choice([8, -3.5, 0])))
        ).isoformat()
        unparseable = self.choice(
            ["", "(no clock)", "2025-02-30T00:00:00Z", "2025-04-08 01:00:00"]
        )
        return self.choices(
            [time_text(self.minutes()), with_offset, unparseable], [7, 2, 1]
        )[0]

    def payload(self) -> dict:
        return payload(
            timestamp_utc=self.time_text(),
            device_id=self.choice(DEVICES),
            user_id=self.choice(USERS),
            gpu_model=self.text(
                self.choice(["RTX 4090"] * 8 + ["UNKNOWN", " unknown"])
            ),
            os_version=self.text("10"),
            location=self.text("Unknown"),
            gpu_usage_percent=self.choice([0.0, 25.0, 100.0]),
            cpu_power_watt=self.choice([25.0] * 6 + [28.0, 30.0, 30.01, 110.0, 130.0]),
            gpu_power_watt=self.choice([10.0] * 9 + [510.0]),
            system_power_watt=self.choice(
                [0.0, 100.0, 1500.0] + [round(self.uniform(50, 400), 2)] * 4
            ),
            cpu_count=self.choice([4, 8]),
            total_memory=2**35,
        )

    def stored_sample(self, row_id: int) -> dict:
        required_fields = {
            "id": row_id,
            "timestamp_utc": self.time_text(),
            "created_at": at(self.minutes()),
        }
        return self.blanked(self.payload()) | required_fields

    def request(self, request_id: int) -> dict:
        body = self.payload()
        if self.random() < 0.4:
            edge_values = [
                None,
                " 12.5 ",
                "1e1",
                "8",
                8.0,
                7.5,
                -1,
                1e6,
                True,
                "nan",
                "1_0",
                "1.5f",
                [1],
                {},
            ]
            body[self.choice([*PAYLOAD_FIELDS, "confidence_score", "DEVICE_ID"])] = (
                self.choice(edge_values)
            )
        text = json.dumps(
            body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        text = self.choice(
            [text] * 20 + [None, "", "null", text[:50], f"[{text}]", f"{text} and more"]
        )
        address = self.choice(ADDRESSES)
        valid_cert = compute_certificate(address or "")
        certificate = self.choice(
            [valid_cert, valid_cert, valid_cert, valid_cert.upper(), "", None]
        )
        return make_ingest_request(
            request_id, text, mac_address=address, device_certificate=certificate
        )

    def poll(self, poll_id: int) -> dict:
        cpus = [
            "Intel i9",
            "INTEL Xeon",
            "Intel i7",
            "intel",
            "AMD Ryzen 9",
            "AMD Ryzen 7",
            "amd",
            "ARM",
        ]
        gpus = ["MX250 RTX", "4090 rtx", "RTX 4080", "RTX 4070", "RTX", "GTX", "4090"]
        power_draws = ["N/A", " 21.5\r\n", "20 W", "1\n2", "9e3", "-30", "1.5f"]
        readings = {
            "user_id": self.choice(USERS),
            "cpu_model": self.choice(["Intel i5"] * 30 + cpus),
            "cpu_count": 8,
            "cpu_percent": self.choice([0.0, 6.0, 12.0, 18.0]),
            "gpu_model": self.choice(gpus),
            "gpu_usage": self.choice([0.0, 100.0]),
            "gpu_power_draw": self.choice(["20"] * 25 + ["25"] * 5 + power_draws),
            "memory_used_bytes": 2**32 + self.choice([0, 0, 5 * 2**20, 5 * 2**20 + 1]),
            "disk_read_bytes": self.randrange(10**12),
            "disk_write_bytes": self.randrange(3),
            "agent_version": "v2",
            "os_type": "Linux",
            "os_version": "6",
            "city": self.choice(["Lumen Bay", "", " "]),
            "country": "Aldoria",
        }
        required_fields = {
            "poll_id": poll_id,
            "device_id": self.choice(DEVICES),
            "polled_at": at(self.minutes()),
        }
        return self.blanked(readings) | required_fields

    def backup_files(self, stored_samples: list[dict]) -> list[dict]:
        contents = [
            None,
            "",
            csv_text([], list(SAMPLE_FIELDS)),
            csv_text([payload()], list(SAMPLE_FIELDS)[1:]),
        ]
        for _ in range(10):
            records = [self.payload() for _ in range(12)] + self.choices(
                stored_samples, k=2
            )
            records[0]["cpu_power_watt"] = self.choice(
                [" 7 ", "1e2", "1.5f", "", "nan", "1000.01"]
            )
            records[1]["location"], records[2]["gpu_model"] = self.sample(
                EDGE_CASE_TEXTS, 2
            )
            fields = list(self.choice([SAMPLE_FIELDS, PAYLOAD_FIELDS]))
            content = csv_text(
                records, self.sample(fields, len(fields)), self.choice(["\n", "\r\n"])
            )
            contents.append(content[: self.choice([None, -30])])
        return [
            make_backup_file(file_id, content)
            for file_id, content in enumerate(contents + contents[-2:])
        ]

    def call(self, request_id: int) -> dict:
        return self.blanked(
            {"device_name": f"pc {request_id}", "user_name": "Bo", "notes": "new"}, 0.15
        ) | {
            "request_id": request_id,
            "requested_at": at(500 + self.randrange(40)),
            "request_type": self.choice(
                ["add", "add", "remove", "remove", "get", "get", "ADD"]
            ),
            "mac_address": self.choice([*ADDRESSES, f"new-{request_id // 20}"]),
        }

    def forecasts(self, device_fields: dict) -> list[dict]:
        levels = [
            json.dumps({"load_level": level})
            for level in ("HIGH", "MID", "LOW", "mid", None)
        ]
        strategies = [*levels, '"HIGH"', f"[{levels[0]}]", "{", None]
        return [
            self.blanked(
                {
                    "predicted_power_w": self.uniform(-5, 400),
                    "predicted_co2_kg": self.random(),
                }
            )
            | device_fields
            | {
                "timestamp_from": at(minute - 1),
                "timestamp_to": at(minute),
                "horizon_steps": 1,
            }
            | {
                "model_version": version,
                "recommended_strategy": self.choice(strategies),
            }
            for start in SESSION_STARTS[3:]
            for minute in range(start, start + 70)
            for version in ("lstm_v1", "lstm_v2")
            if self.random() < 0.7
        ]

    def output(self, output_id: int) -> dict:
        return self.blanked(
            {"predicted_power_w": self.choice([-3.0, 100.0, 250.0, 400.0, 1600.0])}
        ) | {
            "output_id": output_id,
            "produced_at": at(480 + self.randrange(6)),
            "device_id": self.choice([*DEVICES, "silent", None, None, None, None]),
            "timestamp_to": at(485 + self.randrange(10)),
            "model_version": self.choice(["lstm_v1", "lstm_v3"]),
        }
