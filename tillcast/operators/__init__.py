"""Forecast pipeline steps, each implemented as a lazy DataFrame transformation."""
