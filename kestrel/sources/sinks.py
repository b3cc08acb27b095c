"""Saving result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Save ``df`` at ``path``.

    Modes: ``overwrite`` replaces existing data, ``append`` adds rows,
    ``ignore`` leaves an existing table untouched, ``error`` fails when the
    path exists.  The default format is Parquet.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    df.write.mode(mode).format(fmt).save(path)
