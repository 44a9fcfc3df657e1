"""Column expressions shared by the operators; all run JVM-side inside whole-stage codegen."""

from meterflow.functions.columns import (
    add_seconds,
    appliance_key,
    clip_negative,
    epoch_micros,
    floor_time,
    log_positive,
    nan_to_null,
    ntz_from_epoch_seconds,
    ntz_literal,
    week_ending_sunday,
)
