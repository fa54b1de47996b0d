"""Forecast selling days and price levels for a chain of stores with Apache Spark."""

from tillcast.config import ForecastConfig, InflationPath, PriceChange, Scope
from tillcast.plans.forecast import make_forecast

__all__ = ["ForecastConfig", "InflationPath", "PriceChange", "Scope", "make_forecast"]
