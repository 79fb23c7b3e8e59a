"""Exceptions that callers are expected to handle."""

from pyspark.sql import DataFrame


class InputRefused(ValueError):
    """The input is invalid for the requested job. No results were computed from it."""


class SizeLimitError(RuntimeError):
    """An object that must stay small, such as a model or a report, exceeds its size limit."""


class GateFailed(RuntimeError):
    """A blocking quality gate failed. ``report`` holds the full check results."""

    def __init__(self, gate: str, report: DataFrame):
        super().__init__(f"Quality gate '{gate}' failed")
        self.gate = gate
        self.report = report
