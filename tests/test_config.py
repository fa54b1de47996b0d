"""Tests for forecast config validation and overrides."""

from dataclasses import replace
from datetime import date

import pytest

from tillcast import ForecastConfig, InflationPath, Scope
from tillcast.config import with_overrides

CONFIG = ForecastConfig(date(2026, 10, 10))


@pytest.mark.parametrize(
    "wrong", [{"scope": "live"}, {"horizon_months": 0}, {"report_day": 31}]
)
def test_rejects_invalid_config_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        replace(CONFIG, **wrong)


def test_overrides_change_only_specified_fields():
    updated = with_overrides(
        CONFIG, {"scope": "backtest", "inflation": {"long_rate": 1}}
    )
    assert updated == replace(
        CONFIG, scope=Scope.BACKTEST, inflation=InflationPath(long_rate=1.0)
    )


@pytest.mark.parametrize(
    ("assumptions", "culprit"),
    [
        ({"inflation": {"long_run": 1.03}}, "long_run"),
        ({"inflation": 1.03}, "inflation"),
        ({"horizon_months": 1.5}, "horizon_months"),
        ({"price_change": {"effective": "2024-07-01"}}, "effective"),
    ],
)
def test_invalid_override_error_includes_key(assumptions, culprit):
    with pytest.raises(ValueError, match=culprit):
        with_overrides(CONFIG, assumptions)
