"""Model hyperparameters and feature sets compared in the portfolio's experiments."""

from dataclasses import replace

from duewatch import portfolio as p
from duewatch.models.boosting import BoostingSettings
from duewatch.models.forest import ForestSettings
from duewatch.models.logistic import LogisticSettings

# Tree models train on a reproducible random sample of this many loans when the training set is larger.
MAX_FITTED_ROWS = 1_000_000

LOGISTIC = LogisticSettings(l2_penalty=1.0)
FOREST = ForestSettings(
    trees=300, max_depth=8, min_leaf_rows=20, seed=p.SEED, max_rows=MAX_FITTED_ROWS
)
BOOSTED = BoostingSettings(
    trees=300,
    max_depth=5,
    learning_rate=0.05,
    row_sampling=0.85,
    feature_sampling=0.85,
    min_child_weight=5.0,
    leaf_penalty=1.0,
    seed=p.SEED,
    max_rows=MAX_FITTED_ROWS,
)
# Smaller boosted model used in feature experiments.
EXPLORATORY_BOOSTED = replace(
    BOOSTED, max_depth=4, row_sampling=0.8, feature_sampling=0.8, min_child_weight=2.0
)

UNTUNED_MODELS = {
    "logistic": LOGISTIC,
    "forest": replace(FOREST, max_depth=12),
    "boosted": replace(BOOSTED, max_depth=4),
}
TREE_MODELS = {"forest": FOREST, "boosted": BOOSTED}
CHOSEN_MODELS = {"logistic": LOGISTIC, **TREE_MODELS}

TUNING_GRID = {
    "forest_1": FOREST,
    "forest_2": replace(FOREST, max_depth=12),
    "forest_3": replace(FOREST, max_depth=12, min_leaf_rows=10, features_per_split=8),
    "forest_4": replace(FOREST, max_depth=None),
    "boosted_1": replace(BOOSTED, max_depth=3),
    "boosted_2": replace(BOOSTED, max_depth=4),
    "boosted_3": BOOSTED,
    "boosted_4": replace(
        BOOSTED, max_depth=4, learning_rate=0.03, min_child_weight=10.0
    ),
}

# Model acceptance thresholds on the holdout set.
MINIMUM_ROC_AUC = 0.80
MINIMUM_TOP20_CAPTURE = 0.50
MAXIMUM_ROC_AUC_DROP = 0.03


def stable_features_with(*extra_features: str) -> tuple[str, ...]:
    """Return the stable features plus the given drift-prone features, in scoring order."""
    return tuple(
        name
        for name in p.SCORING_FEATURES
        if name in (*p.STABLE_FEATURES, *extra_features)
    )


REDUCED_FEATURE_SETS = {
    "current_12": p.SCORING_FEATURES,
    "temporal_light_10": stable_features_with(*p.ACTIVITY),
    "challenger_8": stable_features_with("daily_decr30"),
    "drift_reduced_7": p.STABLE_FEATURES,
}
BOOSTED_FEATURE_SETS = {
    "full_non_history": p.SOURCE_PREDICTORS,
    "core_plus_secondary": p.SCORING_FEATURES,
    "compact_core": p.SCORING_FEATURES[:6],
}
ADDBACK_FEATURE_SETS = {
    "base_7": p.STABLE_FEATURES,
    **{
        f"base_plus_{name}": stable_features_with(name)
        for name in p.DRIFT_PRONE_FEATURES
    },
    "base_plus_tenure_recency": stable_features_with(*p.TENURE_AND_RECENCY),
    "base_plus_activity_trio": stable_features_with(*p.ACTIVITY),
    "full_12": p.SCORING_FEATURES,
}
SPEND_FEATURE_SETS = {
    "base_7": p.STABLE_FEATURES,
    "with_decr30": stable_features_with("daily_decr30"),
    "with_decr90": stable_features_with("daily_decr90"),
    "with_both": stable_features_with("daily_decr30", "daily_decr90"),
    "full_12": p.SCORING_FEATURES,
}
