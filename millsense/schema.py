"""Column names, roles and physical constants of the telemetry data model."""

from __future__ import annotations

import math

# Raw telemetry: the fourteen columns every reading table must carry.
KEY = "udi"
PRODUCT_ID = "product_id"
TYPE = "type"
SENSORS = ["air_temp_k", "process_temp_k", "speed_rpm", "torque_nm", "tool_wear_min"]
LABEL = "machine_failure"
FLAGS = ["twf", "hdf", "pwf", "osf", "rnf"]
REQUIRED_COLUMNS = [KEY, PRODUCT_ID, TYPE, *SENSORS, LABEL, *FLAGS]

# Columns that carry provenance but are not part of the reading itself.
MACHINE_ID = "machine_id"
READ_AT = "read_at"

# Derived physical features, in model order.
DERIVED = ["temp_diff_k", "temp_ratio", "power_w", "overstrain"]

# Product quality variants, in the order of the indicator columns.
TYPE_LEVELS = ["H", "L", "M"]
TYPE_INDICATORS = ["type_h", "type_l", "type_m"]

# Numeric model inputs (scaled in the linear variant) and the full classifier vector.
NUMERIC_FEATURES = [*SENSORS, *DERIVED]
CLASSIFIER_FEATURES = [*TYPE_INDICATORS, *NUMERIC_FEATURES]

# The Isolation Forest sees only physics: five sensors and four derived values.
OUTLIER_FEATURES = [*SENSORS, *DERIVED]

# Physical plausibility bounds per sensor, inclusive (kelvin, rpm, Nm, minutes).
SENSOR_BOUNDS = {
    "air_temp_k": (273.15, 373.15),
    "process_temp_k": (273.15, 373.15),
    "speed_rpm": (100.0, 10000.0),
    "torque_nm": (0.1, 500.0),
    "tool_wear_min": (0.0, 1000.0),
}

# Angular speed of one rpm in rad/s, bracketed as (2 pi / 60).
RAD_PER_SEC_PER_RPM = 2 * math.pi / 60

# Columns whose value leaks the outcome or identifies a reading.
LEAKAGE_COLUMNS = [KEY, PRODUCT_ID, LABEL, *FLAGS]
