"""Default parameters that let every plan run on the example fleet's tables without extra arguments.

Production deployments pass their own values. The CLI never falls back to these defaults.
"""

from datetime import UTC, datetime

NOW = datetime(2025, 4, 8, 8, 0, tzinfo=UTC)
HISTORY_START = datetime(2025, 2, 28, tzinfo=UTC)
REPORT_START = datetime(2025, 3, 1, tzinfo=UTC)
REPORT_END = datetime(2025, 4, 9, tzinfo=UTC)
FIRST_LOAD_END = datetime(2025, 3, 26, tzinfo=UTC)
FIRST_CLEANING_END = datetime(2025, 3, 19, tzinfo=UTC)

# Dummy keys for the example data, not real secrets.
FLEET_KEY = "example-fleet-key"
ROTATED_KEY = "example-rotated-key"
