"""Rack extraction from hypervisor names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_RACK = "UNKNOWN"


def extract_rack(host: Column, regex: str | None, group: int | None) -> Column:
    """The regex group of the first match in the host name; ``UNKNOWN`` with no match, regex or group.

    Spark regexes are Java regexes, where ``\\w`` is an ASCII letter, digit or underscore.
    """
    if not regex or not group:
        return F.lit(UNKNOWN_RACK)
    return F.when(host.rlike(regex), F.regexp_extract(host, regex, group)).otherwise(F.lit(UNKNOWN_RACK))
