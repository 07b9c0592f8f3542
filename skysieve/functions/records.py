"""Aggregate and grid cell expressions shared by the reports on validated records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skysieve.functions.health import signal_is_degraded
from skysieve.schema import FIELD_BY_NAME

CELL_DEGREES = 5


def latest(field_name: str) -> Column:
    """Aggregate a satellite's records to the latest value of a field.

    The mode is encoded as an index because a string in the aggregation buffer forces a sort
    aggregate instead of a hash aggregate.
    """
    allowed_values = FIELD_BY_NAME[field_name].allowed
    if not allowed_values:
        return F.max_by(field_name, "timestamp")
    allowed_array = F.lit(list(allowed_values))
    latest_position = F.max_by(
        F.array_position(allowed_array, F.col(field_name)), "timestamp"
    )
    return F.get(allowed_array, latest_position.cast("int") - 1)


def varies(value: Column | str) -> Column:
    """Check whether a group's values differ. Computed variance can be nonzero for equal values."""
    return F.min(value) < F.max(value)


def degraded_signal_count() -> Column:
    """Count the records whose ground link is weak or lost."""
    is_degraded = signal_is_degraded(F.col("signal_strength_db"))
    return F.count_if(is_degraded).alias("degraded_signal_count")


def latitude_cell() -> Column:
    """Return the latitude cell index, clamping the north pole to the northernmost cell."""
    cell_index = F.floor(F.col("latitude") / CELL_DEGREES).cast("int")
    return F.least(cell_index, F.lit(90 // CELL_DEGREES - 1))


def longitude_cell() -> Column:
    """Return the longitude cell index; +180 and -180 degrees map to the same cell."""
    return wrap_longitude_cell(F.floor(F.col("longitude") / CELL_DEGREES))


def wrap_longitude_cell(cell_index: Column) -> Column:
    """Wrap a longitude cell index around the antimeridian into the valid range."""
    hemisphere_cells = 180 // CELL_DEGREES
    return (
        F.pmod(cell_index + hemisphere_cells, F.lit(2 * hemisphere_cells))
        - hemisphere_cells
    ).cast("int")
