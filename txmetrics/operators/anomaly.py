"""High-amount threshold and the FRAUD / HIGH flags of the activity panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions.schema import FRAUD_LABEL
from txmetrics.operators.quantiles import approx_percentile, exact_percentile

QUANTILE = 0.95
SMALL_SAMPLE = 5


def anomaly_threshold(transfers: DataFrame, exact: bool = True) -> tuple[float | None, int]:
    """``(threshold, row_count)`` of a table of transfers.

    With more than five rows (NaN amounts counted) the threshold is the 95th
    percentile of the non-NaN amounts, otherwise their maximum.  Exact by
    distributed selection, or approximate with ``exact=False``.
    """
    amounts = transfers.select("amount")
    rows = amounts.count()
    if rows <= SMALL_SAMPLE:
        top = amounts.where(~F.isnan("amount")).agg(F.max("amount")).first()[0]
        return top, rows
    if exact:
        return exact_percentile(amounts, "amount", QUANTILE), rows
    return approx_percentile(amounts, "amount", QUANTILE), rows


def flag_anomalies(transfers: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``anomaly``: FRAUD for producer-labelled rows, HIGH at or above the threshold.

    The label wins over the amount; NaN amounts and NULL labels are never
    flagged.  The threshold is a literal, so flagging is a projection with no
    join or shuffle.
    """
    limit = F.lit(threshold).cast("double")
    high = ~F.isnan("amount") & (F.col("amount") >= limit)
    return transfers.withColumn(
        "anomaly",
        F.when(F.col("tx_type") == F.lit(FRAUD_LABEL), F.lit("FRAUD"))
        .when(F.coalesce(high, F.lit(False)), F.lit("HIGH"))
        .otherwise(F.lit("")),
    )
