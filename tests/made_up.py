"""Small test tables. All loans, customer numbers and models are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa

from duewatch import portfolio as p

FIRST_DAY = date(2016, 6, 1)
INFORMATIVE_FEATURES = ("cnt_ma_rech90", "daily_decr30", "last_rech_date_ma")
CONSTANT = "cnt_da_rech30"
NEVER_FILLED = "last_rech_date_da"
HEADER = ",".join(p.SOURCE_COLUMNS)


def _random_dates(
    rng: np.random.Generator, rows: int, span_days: int, start: date = FIRST_DAY
) -> list[date]:
    return [
        start + timedelta(int(offset)) for offset in rng.integers(span_days, size=rows)
    ]


def _with_missing_values(rng: np.random.Generator, values: np.ndarray) -> pa.Array:
    """Replace about 2% of values with null and another 2% with NaN. The first row is always null."""
    draws = rng.random(len(values))
    draws[0] = 0
    return pa.array(np.where(draws > 0.98, np.nan, values), mask=draws < 0.02)


def _make_predictors_and_outcomes(
    rng: np.random.Generator, rows: int
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Generate predictors with ties, missing values and an outlier. Only ``INFORMATIVE_FEATURES`` affect outcomes."""
    top_ups = rng.poisson(rng.gamma(2, 3, rows))
    spend = rng.lognormal(7, 1, rows).round(1)
    idle_days = rng.geometric(0.12, rows)
    log_odds = (
        0.4 - 0.25 * top_ups - 1.1 * (np.log(spend) - 7) + 2.0 * (idle_days > 12) - 1.2
    )
    values = {name: rng.lognormal(4, 1, rows).round() for name in p.SOURCE_PREDICTORS}
    values |= dict(zip(INFORMATIVE_FEATURES, (top_ups, spend, idle_days), strict=True))
    values |= {
        "cnt_ma_rech30": rng.poisson(2, rows),
        "cnt_da_rech90": rng.poisson(0.1, rows),
    }
    values |= {
        "rental30": rng.normal(100, 300, rows).round(2),
        CONSTANT: np.zeros(rows),
    }
    values["aon"][5] = 400_000
    for column in values.values():
        column[2] = column[1]
    columns = {
        name: _with_missing_values(rng, column.astype(float))
        for name, column in values.items()
    }
    columns[NEVER_FILLED] = pa.nulls(rows, pa.float64())
    return columns, (rng.random(rows) < 1 / (1 + np.exp(-log_odds))).astype(np.int32)


def make_loan_features(rows: int, seed: int = 0) -> pa.Table:
    """Build a ``loan_features`` table covering the labelled weeks."""
    rng = np.random.default_rng(seed)
    predictors, outcomes = _make_predictors_and_outcomes(rng, rows)
    prior_loans = rng.poisson(0.7, rows)
    history = {
        p.PRIOR_LOANS: prior_loans,
        p.IS_REPEAT: (prior_loans > 0).astype(np.int32),
    }
    key_columns = {
        p.ROW_ID: rng.permutation(rows) * 7 - 100,
        p.DATE: _random_dates(rng, rows, 53),
    }
    return pa.table(key_columns | predictors | history | {p.TARGET: outcomes})


def new_loans(rows: int, seed: int = 1) -> pa.Table:
    """Build a ``new_loans`` table with the last 10% of loans unlabelled and the first ten rows duplicated."""
    rng = np.random.default_rng(seed)
    predictors, outcomes = _make_predictors_and_outcomes(rng, rows)
    days = _random_dates(rng, rows, 21, date(2016, 7, 25))
    loans = pa.table(
        {
            p.LOAN_ID: np.arange(rows),
            "batch_week": [day - timedelta(day.weekday()) for day in days],
            p.DATE: days,
        }
        | {name: predictors[name] for name in p.SCORING_FEATURES}
        | {p.TARGET: pa.array(outcomes, mask=np.arange(rows) >= 0.9 * rows)}
    )
    return pa.concat_tables([loans, loans.slice(0, 10)])


def make_raw_loans(rows: int, seed: int = 2) -> pa.Table:
    """Build a ``loans_raw`` table that extends past the holdout period.

    The data is skewed, with one dealer accounting for about a third of the rows. Three rows are invalid.
    """
    rng = np.random.default_rng(seed)
    predictors, outcomes = _make_predictors_and_outcomes(rng, rows)
    days = _random_dates(rng, rows, 70)
    labels = [
        1 if day > p.LABELLED.end else 1 - outcome
        for day, outcome in zip(days, outcomes.tolist(), strict=True)
    ]
    customers = [
        f"customer-{max(number, 0)}"
        for number in rng.integers(-rows // 8, rows // 4, rows)
    ]
    dates = [
        day.strftime(("%d-%m-%Y", "%d/%m/%Y", "%Y-%m-%d")[index % 3])
        for index, day in enumerate(days)
    ]
    customers[7], dates[8], labels[9] = None, "31-06-2016", 2
    columns = predictors | {
        p.LABEL: pa.array(labels, pa.int32()),
        p.CUSTOMER: customers,
        p.DATE: dates,
    }
    columns[p.AREA] = ["north"] * rows
    return pa.table(
        {p.SOURCE_ROW: np.arange(1, rows + 1)}
        | {n: columns.get(n, np.ones(rows)) for n in p.SOURCE_COLUMNS}
    )


def make_raw_loans_with_overrides(*overrides: dict) -> pa.Table:
    """Build a ``loans_raw`` table with one row per dict of overrides, using defaults for the other columns."""
    defaults = dict.fromkeys(p.MEASURES, 1.0) | {
        p.LABEL: 1,
        p.CUSTOMER: "111",
        p.AREA: "north",
        p.DATE: "01-06-2016",
    }
    rows = [
        defaults | override | {p.SOURCE_ROW: row_number}
        for row_number, override in enumerate(overrides, 1)
    ]
    return pa.Table.from_pylist(rows, make_raw_loans(10).schema)


def make_csv_line(**overrides: object) -> str:
    row = make_raw_loans_with_overrides({}).to_pylist()[0] | overrides
    return ",".join(str(row[name]) for name in p.SOURCE_COLUMNS)


def make_loan_features_with_overrides(**columns: list) -> pa.Table:
    """Build a ``loan_features`` table, overriding the defaults with ``columns``.

    By default, loans are repaid, dated ``FIRST_DAY`` and have every predictor set to 1.
    """
    row_count = len(next(iter(columns.values())))
    defaults = dict.fromkeys(p.PREDICTORS, 1) | {p.DATE: FIRST_DAY, p.TARGET: 0}
    data = (
        {name: [value] * row_count for name, value in defaults.items()}
        | {p.ROW_ID: range(row_count)}
        | columns
    )
    return pa.table(data, make_loan_features(10).schema)


def score_log(rows: int, seed: int = 3) -> pa.Table:
    """Build a score log for three models: continuous, rounded (including 0 and 1), and with no delinquent loans."""
    rng = np.random.default_rng(seed)
    model = rng.choice(["smooth", "coarse", "untested"], rows, p=[0.5, 0.4, 0.1])
    risk = rng.beta(1, 2.5, rows)
    outcomes = (rng.random(rows) < risk**1.5) & (model != "untested")
    return pa.table(
        {
            "score_id": np.arange(rows),
            "model_name": model,
            p.DATE: _random_dates(rng, rows, 60),
            "score": _with_missing_values(
                rng,
                np.where(model == "coarse", np.minimum(1.3 * risk, 1).round(1), risk),
            ),
            p.TARGET: pa.array(outcomes.astype(np.int32), mask=rng.random(rows) < 0.03),
        }
    )


def package(loans: pa.Table, trees: int = 5, max_depth: int = 4, seed: int = 4) -> dict:
    """Build a model package of unbalanced trees with non-contiguous node IDs and thresholds sampled from ``loans``.

    No tree splits on the second-to-last scoring feature.
    """
    rng = np.random.default_rng(seed)
    observed = {
        name: loans[name].to_pandas().dropna().to_numpy() for name in p.SCORING_FEATURES
    }
    split_features = [*p.INFLUENTIAL_FEATURES, "aon", "last_rech_date_ma"]
    nodes = []

    def build_subtree(tree: int, node: int, cover: float, remaining_depth: int) -> None:
        record = {"tree": tree, "node": node, "cover": cover} | dict.fromkeys(
            ("feature", "threshold", "left_node", "right_node", "probability")
        )
        nodes.append(record)
        if not remaining_depth or (node and rng.random() < 0.15):
            record["probability"] = 0.9 * rng.random() ** 2
            return
        feature = str(rng.choice(split_features))
        left_fraction = rng.uniform(0.1, 0.9)
        record.update(feature=feature, threshold=rng.choice(observed[feature]))
        record.update(left_node=3 * node + 2, right_node=3 * node + 1)
        build_subtree(
            tree, record["left_node"], cover * left_fraction, remaining_depth - 1
        )
        build_subtree(
            tree, record["right_node"], cover * (1 - left_fraction), remaining_depth - 1
        )

    for tree in range(trees):
        build_subtree(2 * tree, 0, 1_000.0, max_depth)
    knots = [(0.1, 0.0), (0.2, 0.1), (0.25, 0.1), (0.4, 0.3), (0.6, 0.9)]
    return {
        "artifact_version": p.DEPLOYED_VERSION,
        "model_name": "made_up",
        "features": [
            {"name": name, "fill_value": float(np.median(values))}
            for name, values in observed.items()
        ],
        "nodes": [nodes[index] for index in rng.permutation(len(nodes))],
        "knots": [{"raw": raw, "calibrated": calibrated} for raw, calibrated in knots],
    }


def make_stump_package(version: str = p.DEPLOYED_VERSION, threshold: float = 5) -> dict:
    """Build a decision stump package that imputes missing values with 3.

    It scores 0.4 for up to ``threshold`` top-ups in 90 days and 0.1 above that.
    """
    split = {
        "node": 0,
        "feature": "cnt_ma_rech90",
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
        "cover": 2,
    }
    leaves = [
        {"node": 1, "probability": 0.4, "cover": 1},
        {"node": 2, "probability": 0.1, "cover": 1},
    ]
    return {
        "artifact_version": version,
        "model_name": "stump",
        "features": [{"name": name, "fill_value": 3.0} for name in p.SCORING_FEATURES],
        "nodes": [node | {"tree": 0} for node in (split, *leaves)],
        "knots": [{"raw": endpoint, "calibrated": endpoint} for endpoint in (0.0, 1.0)],
    }


def write_retraining_policy(directory: Path, minimum_rows: int) -> str:
    """Write a retraining policy with an unattainable Brier score threshold and return its path."""
    gates = {
        "minimum_roc_auc": 0.8,
        "minimum_top20_capture": 0.5,
        "maximum_brier_score": 0.001,
    }
    evaluation = {"new_batch_validation_fraction": 0.3, "random_state": 42, **gates}
    policy = {
        "retraining": {
            "trigger": {"minimum_new_labelled_rows": minimum_rows},
            "evaluation": evaluation,
        }
    }
    (directory / "policy.json").write_text(json.dumps(policy))
    return str(directory / "policy.json")


def make_package_table(*packages: dict) -> pa.Table:
    int_fields = dict.fromkeys(("tree", "node", "left_node", "right_node"), pa.int32())
    float_fields = dict.fromkeys(("threshold", "cover", "probability"), pa.float64())
    table = pa.Table.from_pylist(list(packages))
    nodes = pa.array(
        [pkg["nodes"] for pkg in packages],
        pa.list_(pa.struct(int_fields | float_fields | {"feature": pa.string()})),
    )
    return table.drop_columns("nodes").append_column("nodes", nodes)
