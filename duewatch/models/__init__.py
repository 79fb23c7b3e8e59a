"""Distributed fitting, calibration, scoring and explanation of risk models."""
