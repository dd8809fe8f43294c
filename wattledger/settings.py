"""Job settings and their production defaults."""

from dataclasses import dataclass

LOCAL_TIME_ZONE = "Asia/Taipei"
EMISSION_FACTOR = 0.502  # kg of CO2 per kWh
CHANGE_THRESHOLD = 5.0  # change in watts or MB required for a reading to be sent
MODEL_VERSION = "lstm_v1"
DEFAULT_USER = "default"  # user that samples without a login name are attributed to


@dataclass(frozen=True)
class Quota:
    """A daily energy limit, with alert thresholds expressed as fractions of the limit."""

    daily_limit_kwh: float = 100.0
    warning_threshold: float = 0.8
    critical_threshold: float = 0.95

    def __post_init__(self) -> None:
        if (
            min(self.daily_limit_kwh, self.warning_threshold, self.critical_threshold)
            <= 0
        ):
            raise ValueError(f"the default quota must be positive: {self}")


@dataclass(frozen=True)
class AccountingSettings:
    """Settings for converting power to energy and CO2. Each reading covers one step of ``step_minutes``."""

    step_minutes: int = 1
    emission_factor: float = EMISSION_FACTOR

    def __post_init__(self) -> None:
        if self.step_minutes <= 0 or 60 % self.step_minutes:
            raise ValueError(
                f"step_minutes must divide an hour, got {self.step_minutes}"
            )


@dataclass(frozen=True)
class ForecastSettings(AccountingSettings):
    """Settings for forecasts, which read ``lookback_minutes`` of samples and predict from the last ``window`` steps."""

    window: int = 72
    lookback_minutes: int = 720
    model_version: str = MODEL_VERSION

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.window <= 0:
            raise ValueError(f"window must be positive, got {self.window}")
        if self.lookback_minutes <= 0 or self.lookback_minutes % self.step_minutes:
            raise ValueError(
                f"lookback_minutes must be whole steps, got {self.lookback_minutes}"
            )


@dataclass(frozen=True)
class RiskPolicy:
    """Settings for scoring a sample's fingerprint against its device's recent fingerprints.

    ``baseline`` selects the ``oldest`` or the ``latest`` trusted entry in the history. If
    ``check_fingerprints`` is false, every sample is rated low risk.
    """

    check_fingerprints: bool = True
    baseline: str = "oldest"
    low_risk_above: float = 0.9
    medium_risk_above: float = 0.7

    def __post_init__(self) -> None:
        if self.baseline not in ("oldest", "latest"):
            raise ValueError(
                f"baseline must be 'oldest' or 'latest', got {self.baseline!r}"
            )
        if not 0 <= self.medium_risk_above <= self.low_risk_above < 1:
            raise ValueError(f"risk bounds must satisfy 0 <= medium <= low < 1: {self}")
