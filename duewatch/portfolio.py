"""Configuration for the airtime-loan portfolio: columns, date ranges, feature sets and operating thresholds.

Operators are portfolio-agnostic. To run the jobs on another portfolio, edit this file.
"""

from datetime import date

from duewatch.functions.dates import Period

CUSTOMER = "msisdn"
DATE = "pdate"
AREA = "pcircle"
LABEL = "label"
TARGET = "delinquent_5d"
SOURCE_ROW = "source_row"
ROW_ID = "row_id"
LOAN_ID = "loan_id"
PRIOR_LOANS = "prior_tx_count"
IS_REPEAT = "is_repeat_customer"

# The 36 columns of the source extract, in file order.
SOURCE_COLUMNS = (
    "label",
    "msisdn",
    "aon",
    "daily_decr30",
    "daily_decr90",
    "rental30",
    "rental90",
    "last_rech_date_ma",
    "last_rech_date_da",
    "last_rech_amt_ma",
    "cnt_ma_rech30",
    "fr_ma_rech30",
    "sumamnt_ma_rech30",
    "medianamnt_ma_rech30",
    "medianmarechprebal30",
    "cnt_ma_rech90",
    "fr_ma_rech90",
    "sumamnt_ma_rech90",
    "medianamnt_ma_rech90",
    "medianmarechprebal90",
    "cnt_da_rech30",
    "fr_da_rech30",
    "cnt_da_rech90",
    "fr_da_rech90",
    "cnt_loans30",
    "amnt_loans30",
    "maxamnt_loans30",
    "medianamnt_loans30",
    "cnt_loans90",
    "amnt_loans90",
    "maxamnt_loans90",
    "medianamnt_loans90",
    "payback30",
    "payback90",
    "pcircle",
    "pdate",
)


def _columns_with_prefix(*prefixes: str) -> tuple[str, ...]:
    return tuple(name for name in SOURCE_COLUMNS if name.startswith(prefixes))


def without(names: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in names if name not in excluded)


MEASURES = without(SOURCE_COLUMNS, LABEL, CUSTOMER, AREA, DATE)
DURATIONS = ("aon", "last_rech_date_ma", "last_rech_date_da")
COUNTS = _columns_with_prefix("cnt_")
AMOUNTS = _columns_with_prefix(
    "last_rech_amt_ma", "sumamnt_ma_rech", "medianamnt_ma_rech", "amnt_loans"
)

# Data cleaning rules: columns with a distinct cluster of impossible values, and counts with non-integer values.
CONTAMINATED_FIELDS = (*DURATIONS, "fr_ma_rech30", "fr_da_rech30")
CONTAMINATION_BOUND = 500_000
FRACTIONAL_COUNTS = ("cnt_da_rech30", "cnt_loans90")
MINIMUM_ROWS = 5_000

# Measures available for both lookback windows, and the two loan sizes offered.
WINDOWED_MEASURES = (
    "cnt_ma_rech",
    "sumamnt_ma_rech",
    "cnt_da_rech",
    "cnt_loans",
    "amnt_loans",
)
SMALL_LOAN, LARGE_LOAN = 6, 12

# Source columns approved for modelling. Frequency and prior-loan columns are excluded.
SOURCE_PREDICTORS = (
    "aon",
    "daily_decr30",
    "daily_decr90",
    "rental30",
    "rental90",
    "last_rech_date_ma",
    "last_rech_date_da",
    "last_rech_amt_ma",
    "cnt_ma_rech30",
    "sumamnt_ma_rech30",
    "medianamnt_ma_rech30",
    "medianmarechprebal30",
    "cnt_ma_rech90",
    "sumamnt_ma_rech90",
    "medianamnt_ma_rech90",
    "medianmarechprebal90",
    "cnt_da_rech30",
    "cnt_da_rech90",
)
HISTORY_PREDICTORS = (PRIOR_LOANS, IS_REPEAT)
PREDICTORS = (*SOURCE_PREDICTORS, *HISTORY_PREDICTORS)
DISCRETE_PREDICTORS = tuple(
    name for name in PREDICTORS if name in (*COUNTS, *HISTORY_PREDICTORS)
)
CONTINUOUS_PREDICTORS = without(PREDICTORS, *DISCRETE_PREDICTORS)
MODEL_READY_COLUMNS = (DATE, *PREDICTORS, TARGET)
SPEND_AND_BALANCES = ("daily_decr30", "daily_decr90", "rental30", "rental90")

# The selected model's features, in scoring order, with the display names shown to analysts.
FEATURE_TITLES = {
    "cnt_ma_rech90": "Top-ups, last 90 days",
    "daily_decr30": "Spend per day, last 30 days",
    "last_rech_date_ma": "Days since the last top-up",
    "sumamnt_ma_rech90": "Amount topped up, last 90 days",
    "aon": "Days on the network",
    "last_rech_amt_ma": "Size of the last top-up",
    "daily_decr90": "Spend per day, last 90 days",
    "sumamnt_ma_rech30": "Amount topped up, last 30 days",
    "medianamnt_ma_rech30": "Typical top-up, last 30 days",
    "medianmarechprebal90": "Typical balance before a top-up, last 90 days",
    "rental30": "Mean balance, last 30 days",
    "cnt_ma_rech30": "Top-ups, last 30 days",
}
SCORING_FEATURES = tuple(FEATURE_TITLES)

# Drift-prone scoring features, grouped by category, and the seven remaining stable features.
TENURE_AND_RECENCY = ("aon", "last_rech_date_ma")
ACTIVITY = ("daily_decr30", "daily_decr90", "rental30")
DRIFT_PRONE_FEATURES = (*TENURE_AND_RECENCY, *ACTIVITY)
STABLE_FEATURES = without(SCORING_FEATURES, *DRIFT_PRONE_FEATURES)

# Features perturbed in what-if analyses.
INFLUENTIAL_FEATURES = (
    "cnt_ma_rech90",
    "sumamnt_ma_rech90",
    "sumamnt_ma_rech30",
    "cnt_ma_rech30",
    "daily_decr30",
)

# Terms that suggest a protected attribute when they occur in a feature name.
PROTECTED_TERMS = (
    "age",
    "disability",
    "ethnicity",
    "gender",
    "marital",
    "nationality",
    "pregnancy",
    "race",
    "religion",
    "sex",
)

# Keys that indicate a personal identifier (PII) in the details of an audit event.
IDENTIFIER_KEYS = ("msisdn", "original_value", "raw_identifier", "customer_id")

TRAINING = Period("training", end=date(2016, 7, 6))
CALIBRATION = Period("calibration", date(2016, 7, 7), date(2016, 7, 13))
DEVELOPMENT = Period("development", end=CALIBRATION.end)
HOLDOUT = Period("holdout", date(2016, 7, 14), date(2016, 7, 23))
# Every loan after the holdout is labelled "repaid", so only earlier labels are reliable.
LABELLED = Period("labelled", end=HOLDOUT.end)
LATE = HOLDOUT.everything_after("late")

CALENDAR_FOLDS = (
    Period("june_early", date(2016, 6, 1), date(2016, 6, 13)),
    Period("june_late", date(2016, 6, 14), date(2016, 6, 30)),
    Period("july_early", date(2016, 7, 1), date(2016, 7, 13)),
    Period("july_late", date(2016, 7, 14), date(2016, 7, 23)),
)
FORWARD_FOLDS = CALENDAR_FOLDS[1:]
DEVELOPMENT_FOLDS = (
    Period("late_june", date(2016, 6, 14), date(2016, 6, 23)),
    Period("turn_of_month", date(2016, 6, 24), date(2016, 7, 3)),
    Period("early_july", date(2016, 7, 4), date(2016, 7, 13)),
)
PAIRED_MONTHS = {"june": "2016-06", "july": "2016-07"}

CALIBRATION_DAYS = 7
CALIBRATION_WINDOW_DAYS = (3, 5, 7, 10)
REPAYMENT_DAYS = 5

DEPLOYED_VERSION = "1.0.0"
OPERATING_THRESHOLD = 0.175141
# An operating threshold should meet both targets on development scores.
TARGET_PRECISION, TARGET_RECALL = 0.45, 0.50
SEED = 42
