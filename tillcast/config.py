"""Forecast configuration and business assumptions."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, timedelta
from enum import StrEnum
from typing import Any, TypeVar

_Settings = TypeVar("_Settings")


class Scope(StrEnum):
    """Whether a run uses all available plans or only those known as of the forecast date."""

    FORECAST = "forecast"
    BACKTEST = "backtest"


@dataclass(frozen=True)
class InflationPath:
    """Annual price growth over time; a rate of 1.025 means 2.5% a year.

    Prices are flat before ``near_from`` and then grow at the scope's near-term rate. From
    ``ramp_from`` the rate moves to ``long_rate`` in equal monthly steps. It is capped at
    ``long_rate``.
    """

    forecast_rate: float = 1.01
    backtest_rate: float = 1.05222
    long_rate: float = 1.025
    near_from: date = date(2025, 5, 1)
    ramp_from: date = date(2026, 1, 1)
    ramp_months: int = 12

    def near_rate(self, scope: Scope) -> float:
        return self.forecast_rate if scope == Scope.FORECAST else self.backtest_rate


@dataclass(frozen=True)
class PriceChange:
    """An announced price change, with per-location amounts given in ``price_changes``.

    Attributes:
        effective: Date the new prices take effect.
        notice_days: Number of days before the effective date that the change is known.
        hold_months: Number of months that general inflation is deferred after the change.
        realized_share: Fraction of this or any dated change that is applied to the price level.
    """

    effective: date = date(2024, 7, 1)
    notice_days: int = 90
    hold_months: int = 5
    realized_share: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.realized_share <= 1:
            raise ValueError(
                f"realized_share must lie from 0 through 1, not {self.realized_share}"
            )


@dataclass(frozen=True)
class ForecastConfig:
    """All parameters of a run other than its input tables. The system clock is never read.

    Attributes:
        as_of: Run date, which determines which history months count as reported.
        scope: Live forecast or backtest.
        horizon_months: Months to forecast, counted from the month of the forecast date.
        report_day: Day of the month on which the previous month's actuals become available.
        opening_vision_months: Months in advance that openings of nearby locations are known.
        closing_vision_months: Months in advance that a location's closing is known.
        reinvestment_vision_months: Months in advance that the effects of projects are known.
        pool_dates: Whether all forecast dates form one run, sharing the inflation delay and the
            means used to impute missing price levels. If false, each date runs independently.
    """

    as_of: date
    scope: Scope = Scope.FORECAST
    horizon_months: int = 120
    report_day: int = 16
    opening_vision_months: int = 12
    closing_vision_months: int = 12
    reinvestment_vision_months: int = 12
    pool_dates: bool = True
    inflation: InflationPath = InflationPath()
    price_change: PriceChange = PriceChange()

    def __post_init__(self) -> None:
        if self.scope not in tuple(Scope):
            raise ValueError(
                f"scope must be 'forecast' or 'backtest', not {self.scope!r}"
            )
        if self.horizon_months < 1:
            raise ValueError(
                f"horizon_months must be at least 1, not {self.horizon_months}"
            )
        if not 1 <= self.report_day <= 28:
            raise ValueError(
                f"report_day must lie from 1 through 28, not {self.report_day}"
            )

    @property
    def last_known_month(self) -> date:
        """First day of the latest month whose actuals are available on the as-of date."""
        first_unreported_month = (
            self.as_of - timedelta(days=self.report_day - 1)
        ).replace(day=1)
        return (first_unreported_month - timedelta(days=1)).replace(day=1)


def with_overrides(config: _Settings, overrides: Mapping[str, Any]) -> _Settings:
    """Return a copy of a config with overrides applied, recursing into nested mappings.

    Raises:
        ValueError: A field name is unknown, or a value's type doesn't match the one it replaces.
    """
    field_names = [field.name for field in fields(config)]
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise ValueError(
                f"Unknown assumption {name!r}; choose from {', '.join(field_names)}"
            )
        field_type = type(getattr(config, name))
        if is_dataclass(field_type) and isinstance(value, Mapping):
            value = with_overrides(getattr(config, name), value)
        elif (type(value), field_type) in ((int, float), (str, Scope)):
            value = field_type(value)
        if type(value) is not field_type:
            raise ValueError(
                f"{name} must be of type {field_type.__name__}, not {value!r}"
            )
        changes[name] = value
    return replace(config, **changes)
