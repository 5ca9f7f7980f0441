"""Column functions (JVM-side expressions only) used by the trace jobs."""

from cloudtrace.functions.masking import Masker, mask_column, masker_preset
from cloudtrace.functions.payload import json_flag, json_int
from cloudtrace.functions.racks import extract_rack
from cloudtrace.functions.timeparse import (
    as_naive_time,
    epoch_literal,
    iso_time,
    machine_event_seconds,
    parse_time,
    seconds_between,
)

__all__ = [
    "Masker",
    "mask_column",
    "masker_preset",
    "json_flag",
    "json_int",
    "extract_rack",
    "as_naive_time",
    "epoch_literal",
    "iso_time",
    "machine_event_seconds",
    "parse_time",
    "seconds_between",
]
