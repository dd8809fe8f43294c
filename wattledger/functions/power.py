"""Column expressions for load-based power estimates, outlier capping and usage patterns.

Arguments of type ``str`` are Spark SQL expressions, such as a column name.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import (
    ColumnOrName,
    to_column,
    case_when_sql,
    case_when,
    fill_null,
)
from wattledger.functions.numbers import parse_padded_decimal

BYTES_PER_MB = 1024 * 1024

# Each row is (model keywords, idle watts, full-load watts).
# The first row whose keywords all appear in the GPU model name is used.
GPU_WATTS = (
    (("mx250",), 5, 25),
    (("rtx", "4090"), 50, 450),
    (("rtx", "4080"), 40, 320),
    (("rtx", "4070"), 30, 200),
    (("rtx",), 25, 250),
    (("gtx",), 15, 180),
    ((), 10, 75),
)

# Each row is (model keywords, base idle watts, idle watts per core, base extra watts at full load,
# extra watts per core at full load). The first row whose keywords all appear in the CPU model name is used.
CPU_WATTS = (
    (("intel", "i9"), 15, 2, 50, 5),
    (("intel", "xeon"), 15, 2, 50, 5),
    (("intel", "i7"), 12, 1.5, 35, 4),
    (("intel", "i5"), 10, 1.2, 25, 3),
    (("intel",), 8, 1, 20, 2.5),
    (("amd", "ryzen 9"), 15, 1.8, 45, 4.5),
    (("amd", "threadripper"), 15, 1.8, 45, 4.5),
    (("amd", "ryzen 7"), 12, 1.4, 30, 3.5),
    (("amd", "ryzen 5"), 10, 1.2, 25, 3),
    (("amd",), 8, 1, 20, 2.5),
    ((), 10, 1, 25, 3),
)
DEFAULT_CORE_COUNT = 4

# System overhead: memory, motherboard (including fans and drives), and power supply loss.
WATTS_PER_GB = 3.5
BOARD_WATTS = 35.0
SUPPLY_LOSS_FACTOR = 1.11

# Readings above the caps are sensor faults; the clamps bound the values an agent reports.
CPU_CAP, GPU_CAP, SYSTEM_CAP = 125.0, 500.0, 800.0
CPU_CLAMP, GPU_CLAMP = 100.0, 500.0
MIN_SYSTEM_OVERHEAD_WATTS = 20.0

# Usage patterns and their exclusive upper score bounds; all remaining scores are 'peak'.
USAGE_PATTERNS = (("idle", 20), ("normal", 50), ("intensive", 80))
USAGE_WEIGHT = 0.4


def parse_gpu_watts(tool_output: str) -> Column:
    """Parse watts from the GPU tool's output; null unless the output is a single number."""
    return F.expr(parse_padded_decimal(tool_output))


def estimated_gpu_watts(model: str, usage_percent: str) -> Column:
    """Estimate GPU watts from usage, interpolating linearly between the model's idle and full-load draw."""
    load = f"coalesce({usage_percent}, 0) / 100D"
    return _match_model_formula(
        model,
        {
            keywords: f"{idle} + {load} * {full - idle}"
            for keywords, idle, full in GPU_WATTS
        },
    )


def estimated_cpu_watts(model: str, core_count: str, load_percent: str) -> Column:
    """Estimate CPU watts from the processor family, core count and load."""
    cores = f"coalesce({core_count}, {DEFAULT_CORE_COUNT})"
    load = f"coalesce({load_percent}, 0) / 100D"
    formulas = {
        keywords: f"{idle} + {idle_per_core}D * {cores} + {load} * ({dynamic} + {dynamic_per_core}D * {cores})"
        for keywords, idle, idle_per_core, dynamic, dynamic_per_core in CPU_WATTS
    }
    return _match_model_formula(model, formulas)


def estimated_system_watts(
    cpu_watts: ColumnOrName, gpu_watts: ColumnOrName, memory_mb: ColumnOrName
) -> Column:
    """Estimate total system power draw, including power supply loss."""
    memory_watts = to_column(memory_mb) / 1024 * WATTS_PER_GB
    return (
        to_column(cpu_watts) + to_column(gpu_watts) + memory_watts + BOARD_WATTS
    ) * SUPPLY_LOSS_FACTOR


def cap_watts(watts: Column, cap: float) -> Column:
    """Limit watts to at most ``cap``, preserving nulls."""
    return F.when(watts > cap, cap).otherwise(watts)


def clamp_watts(watts: Column, max_watts: float) -> Column:
    """Clamp watts to ``[0, max_watts]``, preserving nulls."""
    return F.when(watts < 0, 0.0).when(watts > max_watts, max_watts).otherwise(watts)


def usage_pattern(cpu_watts: ColumnOrName, gpu_usage_percent: ColumnOrName) -> Column:
    """Classify a sample as ``idle``, ``normal``, ``intensive`` or ``peak``, treating nulls as 0."""
    clamped_cpu_watts = clamp_watts(fill_null(cpu_watts), CPU_CLAMP)
    score = F.round(
        USAGE_WEIGHT * clamped_cpu_watts + USAGE_WEIGHT * fill_null(gpu_usage_percent),
        6,
    )
    return case_when(
        [(score < upper_bound, name) for name, upper_bound in USAGE_PATTERNS],
        otherwise="peak",
    )


def _match_model_formula(model: str, formulas: Mapping[tuple[str, ...], str]) -> Column:
    """Evaluate the first formula whose keywords all appear in the model name."""

    def contains_all(keywords: tuple[str, ...]) -> str:
        return (
            " AND ".join(
                f"contains(lower({model}), '{keyword}')" for keyword in keywords
            )
            or "true"
        )

    return F.expr(
        case_when_sql(
            {contains_all(keywords): formula for keywords, formula in formulas.items()}
        )
    )
