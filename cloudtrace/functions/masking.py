"""Salted-hash masking of identifiers.

A masked value is the lower-case hex digest of ``H(salt || utf8(value))``, optionally truncated.
The salt is a prefix, not an HMAC key: anyone holding it can test guesses, so keep it private.
The salt becomes a literal in the Spark plan (visible in ``explain`` output and event logs).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preset name -> (hash method, digits kept, salted by default)
PRESETS = {
    "none": ("raw", None, False),
    "sha1-raw": ("sha1", None, False),
    "sha2-salted": ("sha256", 32, True),
}


@dataclass(frozen=True)
class Masker:
    """A masking rule: ``method`` is ``sha256``, ``sha1`` or ``raw`` (identity, debugging only)."""

    method: str = "sha256"
    salt: bytes = b""
    truncate: int | None = None

    def __call__(self, col: Column) -> Column:
        return mask_column(col, self)


def masker_preset(name: str, salt: str | bytes | None = None) -> Masker:
    """Build a masker from a preset.

    ``sha2-salted`` (the default for published traces) draws 32 random bytes when no salt is given; draw
    once and pass the same masker to every trace of a run so that equal hosts get equal masks.
    ``sha1-raw`` is unsalted unless a salt is passed.
    """
    if name not in PRESETS:
        raise ValueError(f"unknown masking preset {name!r}; choose one of {sorted(PRESETS)}")
    method, truncate, salted = PRESETS[name]
    if salt is None:
        salt_bytes = os.urandom(32) if salted else b""
    elif isinstance(salt, str):
        salt_bytes = salt.encode("utf-8")
    else:
        salt_bytes = bytes(salt)
    return Masker(method=method, salt=salt_bytes, truncate=truncate)


def _digest(col: Column, masker: Masker) -> Column:
    data = F.concat(F.lit(bytearray(masker.salt)), F.encode(col, "UTF-8"))
    if masker.method == "sha256":
        hexed = F.sha2(data, 256)
    elif masker.method == "sha1":
        hexed = F.sha1(data)
    elif masker.method == "raw":
        hexed = col
    else:
        raise ValueError(f"unknown masking method {masker.method!r}")
    if masker.truncate is not None:
        hexed = F.substring(hexed, 1, masker.truncate)
    return hexed


def mask_column(col: Column, masker: Masker) -> Column:
    """Mask a text column; NULL and ``''`` become ``''`` (as the published traces write them)."""
    return F.when(col.isNull() | (col == F.lit("")), F.lit("")).otherwise(_digest(col, masker))
