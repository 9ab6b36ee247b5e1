"""Default settings and column roles for the patient tables.

The operators work on any flat table; only the built-in jobs assume these columns.
"""

SEED = 42
UNKNOWN = "Unknown"
EPSILON = 1.0
TRAIN_FRACTION = 0.8
EPOCHS = 300
BATCH_SIZE = 500
SAMPLE_ROWS = 1000
MOCK_ROWS = 2000

CORE_COLUMNS = (
    "age",
    "gender",
    "race",
    "ethnicity",
    "marital",
    "healthcare_expenses",
    "healthcare_coverage",
)
CONDITION_COLUMNS = tuple(f"condition_{index}" for index in range(1, 6))
PATIENT_COLUMNS = CORE_COLUMNS + CONDITION_COLUMNS
NUMERIC_COLUMNS = ("age", "healthcare_expenses", "healthcare_coverage")
CATEGORICAL_COLUMNS = tuple(
    name for name in PATIENT_COLUMNS if name not in NUMERIC_COLUMNS
)

LABEL_COLUMN = "gender"
SENSITIVE_COLUMNS = ("race", "gender")

# Patterns that identify condition columns in upper-cased headers. The fallback applies when no
# header matches the primary pattern.
CONDITION_PATTERN = r"^CONDITION_[0-9]"
CONDITION_FALLBACK_PATTERN = r"REASON|CODE"
