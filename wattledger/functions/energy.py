"""Column expressions for energy, CO2 emissions, load levels and forecast errors."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, to_column, case_when
from wattledger.functions.json_values import parse_json_fields
from wattledger.settings import AccountingSettings

STRATEGY_BY_LOAD_LEVEL = {
    "HIGH": {
        "summary": "The next step is forecast in the top fifth of recent power draw.",
        "recommendations": [
            "Check the quota report for users who are close to their daily limit",
            "Put machines in rooms without a class to sleep",
            "Look for flagged devices, whose draw may come from a fault",
        ],
    },
    "MID": {
        "summary": "The next step is forecast within the usual band of power draw.",
        "recommendations": ["Follow the normal timetable"],
    },
    "LOW": {
        "summary": "The next step is forecast in the bottom fifth of recent power draw.",
        "recommendations": [
            "Release work that was held back for the sake of a quota",
            "Make sure that silent devices are off, and not just failing to report",
        ],
    },
}


def kwh(
    watts: ColumnOrName, accounting: AccountingSettings = AccountingSettings()
) -> Column:
    """Convert a power draw in watts to the kWh consumed over one time step."""
    return to_column(watts) / (60_000 / accounting.step_minutes)


def co2_kg(
    watts: ColumnOrName, accounting: AccountingSettings = AccountingSettings()
) -> Column:
    """Convert a power draw in watts to the kg of CO2 emitted over one time step."""
    return kwh(watts, accounting) * accounting.emission_factor


def load_level(
    watts: ColumnOrName, p20: ColumnOrName = "p20", p80: ColumnOrName = "p80"
) -> Column:
    """Classify a power draw as ``HIGH`` if >= ``p80``, else ``LOW`` if <= ``p20``, else ``MID``.

    Values are rounded to six decimals so that floating-point error from interpolation cannot change the level.
    """
    watts, p20, p80 = (F.round(value, 6) for value in (watts, p20, p80))
    return (
        F.when(watts >= p80, "HIGH")
        .when(watts <= p20, "LOW")
        .when(watts.isNotNull(), "MID")
    )


def strategy_json(level: ColumnOrName) -> Column:
    """Return the strategy for a load level, serialized as the JSON object stored in forecast tables."""
    return case_when(
        (
            to_column(level) == level_name,
            json.dumps({"load_level": level_name, **strategy}),
        )
        for level_name, strategy in STRATEGY_BY_LOAD_LEVEL.items()
    )


def parse_load_level(strategy: ColumnOrName) -> Column:
    """Extract ``load_level`` verbatim from a strategy; null if it is not a JSON object with that field."""
    return parse_json_fields(strategy, ["load_level"])["load_level"].cast("string")


def point_errors(predicted: ColumnOrName, actual: ColumnOrName) -> dict[str, Column]:
    """Return per-row absolute, squared and percentage errors; the percentage is null if ``actual`` is 0."""
    abs_error = F.abs(to_column(predicted) - to_column(actual))
    return {
        "abs_err": abs_error,
        "sq_err": abs_error * abs_error,
        "ape": F.try_divide(100 * abs_error, to_column(actual)),
    }


def error_metrics(predicted: ColumnOrName, actual: ColumnOrName) -> list[Column]:
    """Return the aggregate expressions ``mae_w``, ``rmse_w`` and ``mape_pct`` for a group of predictions."""
    errors = point_errors(predicted, actual)
    return [
        F.avg(errors["abs_err"]).alias("mae_w"),
        F.sqrt(F.avg(errors["sq_err"])).alias("rmse_w"),
        F.avg(errors["ape"]).alias("mape_pct"),
    ]
