"""Monitoring and retraining thresholds, loaded from TOML, JSON or YAML policy files."""

import json
import tomllib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import SparkSession

from duewatch.errors import InputRefused
from duewatch.operators.drift import DriftThresholds
from duewatch.sources.storage import read_text


@dataclass(frozen=True)
class MonitoringPolicy:
    """Monitoring thresholds. ``worsening`` maps each metric to its ``(watch, escalate)`` degradation thresholds."""

    drift: DriftThresholds
    worsening: dict[str, tuple[float, float]]


@dataclass(frozen=True)
class RetrainingPolicy:
    minimum_new_rows: int
    validation_fraction: float
    seed: int
    minimum_roc_auc: float
    minimum_top20_capture: float
    maximum_brier: float


def _parse(path: str, text: str) -> dict:
    if path.endswith(".json"):
        return json.loads(text)
    if path.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise InputRefused(
                "YAML policies need PyYAML; TOML and JSON work without it"
            ) from error
        return yaml.safe_load(text)
    return tomllib.loads(text)


@contextmanager
def _open_policy(spark: SparkSession, path: str | None, default: str) -> Iterator[dict]:
    if path is None:
        config = _parse(
            default,
            resources.files("duewatch").joinpath("policies", default).read_text(),
        )
    else:
        config = _parse(str(path), read_text(spark, str(path)))
    try:
        yield config
    except KeyError as error:
        raise InputRefused(
            f"Policy {path or default} lacks the setting {error}"
        ) from error


def load_monitoring_policy(
    spark: SparkSession, path: str | None = None
) -> MonitoringPolicy:
    """Load the monitoring policy from ``path``, or the bundled default if no path is given."""
    with _open_policy(spark, path, "monitoring.toml") as config:
        drift = config["drift"]
        performance = config["performance"]
        levels = ("watch", "escalate")
        return MonitoringPolicy(
            DriftThresholds(
                **{name: drift[name] for name in DriftThresholds.__dataclass_fields__}
            ),
            {
                "roc_auc": tuple(
                    performance[f"roc_auc_decline_{level}"] for level in levels
                ),
                "recall": tuple(
                    performance[f"recall_decline_{level}_pp"] / 100 for level in levels
                ),
                "brier": tuple(
                    performance[f"brier_increase_{level}"] for level in levels
                ),
            },
        )


def load_retraining_policy(
    spark: SparkSession, path: str | None = None
) -> RetrainingPolicy:
    """Load the retraining policy from ``path``, or the bundled default if no path is given."""
    with _open_policy(spark, path, "retraining.toml") as config:
        evaluation = config["retraining"]["evaluation"]
        return RetrainingPolicy(
            minimum_new_rows=config["retraining"]["trigger"][
                "minimum_new_labelled_rows"
            ],
            validation_fraction=evaluation["new_batch_validation_fraction"],
            seed=evaluation["random_state"],
            minimum_roc_auc=evaluation["minimum_roc_auc"],
            minimum_top20_capture=evaluation["minimum_top20_capture"],
            maximum_brier=evaluation["maximum_brier_score"],
        )
