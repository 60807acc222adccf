"""How strongly funds follow several indices at once, over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.config import ROLLING_WINDOW, STYLE_INDICES

# Below this share of independent variation, index returns count as combinations of each other.
INDEPENDENT = 1e-10


def _fit(own: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Coefficients and r squared of each window; ``own`` is (windows, days), ``indices`` (windows, indices, days)."""
    y = own - own.mean(axis=-1, keepdims=True)
    x = indices - indices.mean(axis=-1, keepdims=True)
    size = np.sqrt((x**2).sum(axis=-1))
    moves = indices.max(axis=-1) > indices.min(axis=-1)
    x = x / np.where(moves, size, 1)[..., None]
    products = x @ x.transpose(0, 2, 1)
    unique = moves.all(axis=1) & (np.linalg.eigvalsh(products)[:, 0] > INDEPENDENT)
    fitted = np.full((len(own), indices.shape[1] + 1), np.nan)
    x, y, own = x[unique], y[unique], own[unique]
    scaled = np.linalg.solve(products[unique], x @ y[..., None])[..., 0]
    left = y - (scaled[:, None, :] @ x)[:, 0]
    varies = own.max(axis=-1, initial=-np.inf) > own.min(axis=-1, initial=np.inf)
    total = np.where(varies, (y**2).sum(axis=-1), np.nan)
    fitted[unique] = np.column_stack([scaled / size[unique], 1 - (left**2).sum(axis=-1) / total])
    return fitted


def rolling_index_exposure(nav: DataFrame, bench_returns: DataFrame, *, indices: dict[str, str] = STYLE_INDICES, window: int = ROLLING_WINDOW) -> DataFrame:
    """Least-squares exposure of each fund's daily returns to the indices over its last ``window`` common dates.

    ``indices`` maps output columns to index names.  Only dates on which the
    fund and all indices have a return count.  All figures are null where the
    indices' returns allow more than one fit; ``r_squared`` is null where the
    fund's return never changes.  A fund's series is bounded by the calendar,
    so funds are worked on one at a time.
    """
    names = list(indices)
    by_date = bench_returns.groupBy("date").pivot("index_name", list(indices.values())).agg(F.first("return_pct"))
    by_date = by_date.select("date", *[F.col(f"`{index}`").alias(name) for name, index in indices.items()]).dropna()
    rows = nav.where("daily_return_pct IS NOT NULL").select("amfi_code", "date", "daily_return_pct").join(by_date, "date")

    def fit_fund(fund: pd.DataFrame) -> pd.DataFrame:
        fund = fund.sort_values("date")
        found = fund[["amfi_code", "date"]].iloc[window - 1 :]
        figures = np.empty((0, len(names) + 1))
        if len(found):
            values = fund[["daily_return_pct", *names]].to_numpy(float)
            windows = np.lib.stride_tricks.sliding_window_view(values, window, axis=0)
            figures = _fit(windows[:, 0], windows[:, 1:])
        return found.assign(**dict(zip([*names, "r_squared"], figures.T)))

    figures = [*names, "r_squared"]
    fitted = rows.groupBy("amfi_code").applyInPandas(fit_fund, ", ".join(["amfi_code bigint, date date", *(f"{c} double" for c in figures)]))
    return fitted.select("amfi_code", "date", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in figures])
