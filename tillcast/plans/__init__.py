"""Query plans that compose the operators into a forecast."""
