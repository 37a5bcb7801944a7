"""Bounded samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, chosen by a hash of the key; all rows of rarer labels.

    Labels must be few. The choice is the same on every run. Rows with a null label are left out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    share = F.lit(0)
    for value, count in labelled.groupBy(label).count().collect():
        share = F.when(F.col(label) == value, min(_STEPS, _STEPS * per_label // count)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS)) < share)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a key's CRC-32, taken of its text, falls in one of `folds` parts."""
    return F.crc32(F.col(key).cast("string")) % folds == fold
