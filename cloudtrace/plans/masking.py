"""Masking jobs: the mask dictionaries of host names, as the published traces apply them.

The salt of the default preset is a run parameter. When none is passed, the session setting
``cloudtrace.masking.salt`` is used; without it a random salt is drawn once per session and stored there,
so every trace of the session masks equal values equally.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.functions.masking import Masker, mask_column, masker_preset
from cloudtrace.sources import changelog as cl

SALT_SETTING = "cloudtrace.masking.salt"


def session_masker(spark: SparkSession, salt: str | None = None, preset: str = "sha2-salted") -> Masker:
    """The masker of a run: the given salt, else the session's salt, else one drawn now for the session."""
    if salt is None and preset == "sha2-salted":
        salt = spark.conf.get(SALT_SETTING, None)
        if salt is None:
            salt = secrets.token_hex(32)
            spark.conf.set(SALT_SETTING, salt)
    return masker_preset(preset, salt)


def hash_mask_hosts(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """Every distinct event host name with its salted SHA-256 mask (32 hex digits)."""
    hosts = cl.changes(spark, data_dir, cl.ACTION_EVENTS, ["host"]).select("host").where(F.col("host").isNotNull()).distinct()
    masker = session_masker(spark, salt)
    return hosts.select("host", mask_column(F.col("host"), masker).alias("mask"))


def hash_mask_sha1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct hypervisor name with its legacy unsalted SHA-1 mask (40 hex digits)."""
    names = (
        cl.changes(spark, data_dir, cl.COMPUTE_NODES, ["hypervisor_hostname"])
        .select("hypervisor_hostname")
        .where(F.col("hypervisor_hostname").isNotNull())
        .distinct()
    )
    return names.select("hypervisor_hostname", mask_column(F.col("hypervisor_hostname"), masker_preset("sha1-raw")).alias("mask"))
