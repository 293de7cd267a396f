"""Physical features of a reading, as native column expressions.

* ``temp_diff_k``  - process minus air temperature: the heat-dissipation gap.
* ``temp_ratio``   - process over air temperature; NULL when air is 0.
* ``power_w``      - spindle power, torque x angular speed.
* ``overstrain``   - torque x tool wear, the overstrain index.

All four stay inside whole-stage code generation; none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millsense.schema import DERIVED, RAD_PER_SEC_PER_RPM, SENSORS, TYPE


def temp_diff(process: Column, air: Column) -> Column:
    """Process minus air temperature (kelvin)."""
    return process - air


def temp_ratio(process: Column, air: Column) -> Column:
    """Process over air temperature; NULL when air is 0."""
    return F.try_divide(process, air)


def power_w(torque: Column, speed_rpm: Column) -> Column:
    """Spindle power in watts: torque x angular speed."""
    return torque * (speed_rpm * F.lit(RAD_PER_SEC_PER_RPM))


def overstrain(torque: Column, wear: Column) -> Column:
    """Overstrain index: torque x tool wear."""
    return torque * wear


def feature_columns(
    air: Column | None = None,
    process: Column | None = None,
    speed: Column | None = None,
    torque: Column | None = None,
    wear: Column | None = None,
) -> dict[str, Column]:
    """The four derived features over the given (or default-named) sensor columns."""
    air = F.col("air_temp_k") if air is None else air
    process = F.col("process_temp_k") if process is None else process
    speed = F.col("speed_rpm") if speed is None else speed
    torque = F.col("torque_nm") if torque is None else torque
    wear = F.col("tool_wear_min") if wear is None else wear
    return {
        "temp_diff_k": temp_diff(process, air),
        "temp_ratio": temp_ratio(process, air),
        "power_w": power_w(torque, speed),
        "overstrain": overstrain(torque, wear),
    }


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job requires."""

    def __init__(self, missing: list[str], what: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{what} is missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail naming every required column the DataFrame lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing, what)


def with_features(df: DataFrame) -> DataFrame:
    """Append the four derived features; the six base columns must be present."""
    require_columns(df, [TYPE, *SENSORS], "readings")
    return df.withColumns(feature_columns())


__all__ = [
    "DERIVED",
    "MissingColumnsError",
    "feature_columns",
    "overstrain",
    "power_w",
    "require_columns",
    "temp_diff",
    "temp_ratio",
    "with_features",
]
