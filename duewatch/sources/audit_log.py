"""Append-only privacy audit log in JSON Lines format. Events with personal identifier (PII) keys are rejected."""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    to_json,
    translate,
    when,
)

from duewatch.errors import InputRefused
from duewatch.functions.json_text import object_keys
from duewatch.sources.storage import write_text

EVENT_COLUMNS = ("run_id", "timestamp_utc", "event_type", "stage", "status")
LOG_SCHEMA = "run_id string, timestamp_utc timestamp, event_type string, stage string, status string, details string"


def screen_events(events_df: DataFrame, identifier_keys: Sequence[str]) -> DataFrame:
    """Validate events, adding ``outcome`` ('appended', 'refused' or 'malformed') and ``forbidden_keys`` columns.

    Only top-level keys of ``details`` are checked; null details are treated as an empty object. The details
    of refused and malformed events are set to null so that no downstream step can persist them.
    """
    with_keys_df = events_df.fillna("{}", ["details"]).withColumn(
        "_keys", object_keys(col("details"))
    )
    forbidden_keys = array_intersect(lit(sorted(identifier_keys)), "_keys")
    has_forbidden_keys = array_size(forbidden_keys) > 0
    outcome = (
        when(col("_keys").isNull(), "malformed")
        .when(has_forbidden_keys, "refused")
        .otherwise("appended")
    )
    result_columns = {
        "details": when(outcome == "appended", col("details")),
        "outcome": outcome,
        "forbidden_keys": when(has_forbidden_keys, array_join(forbidden_keys, ",")),
    }
    return with_keys_df.withColumns(result_columns).drop("_keys")


def append_screened(screened_df: DataFrame, log_path: str) -> None:
    """Append the events accepted by :func:`screen_events` to the log, with ``details`` as a nested JSON object."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    json_prefix = regexp_replace(
        to_json(struct(*EVENT_COLUMNS), options), r"\}\z", ',"details":'
    )
    line = concat(json_prefix, translate("details", "\r\n", "  "), lit("}"))
    screened_df.filter(col("outcome") == "appended").select(line).write.mode(
        "append"
    ).text(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the logged events, with ``details`` as a JSON string."""
    return spark.read.json(log_path, LOG_SCHEMA)


class AuditTrail:
    """Audit logger for a single run. Each event is written to its own file, so it persists even if the run fails."""

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        run_id: str,
        identifier_keys: Sequence[str],
    ):
        self.spark = spark
        self.log = log_path
        self.run_id = run_id
        self.identifier_keys = set(identifier_keys)

    def record(self, event_type: str, stage: str, status: str, **details: Any) -> None:
        if forbidden_keys := sorted(self.identifier_keys & details.keys()):
            raise InputRefused(
                f"Audit details must not carry: {', '.join(forbidden_keys)}"
            )
        values = (self.run_id, datetime.now(UTC).isoformat(), event_type, stage, status)
        event = {**dict(zip(EVENT_COLUMNS, values, strict=True)), "details": details}
        write_text(
            self.spark,
            f"{self.log}/event-{uuid.uuid4().hex}.json",
            json.dumps(event) + "\n",
        )
