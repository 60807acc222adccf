"""Domain constants and their defaults.

Every analysis takes these as keyword arguments; the values below are the
defaults the jobs use.
"""

from __future__ import annotations

# Annual risk-free rate used by Sharpe, Sortino and the rolling Sharpe.
RISK_FREE_RATE = 0.065
# Trading days per year, used to annualise daily figures.
TRADING_DAYS = 252
# Confidence level of the historical VaR and CVaR.
VAR_CONFIDENCE = 0.95
# Minimum cleaned NAV rows for a fund to enter the metrics report.
MIN_NAV_ROWS = 30
# Minimum (fund, benchmark) return pairs for alpha and beta.
MIN_REGRESSION_PAIRS = 30
# Minimum non-null returns for the VaR/CVaR report.
MIN_VAR_RETURNS = 30
# Rolling Sharpe window, in rows.
ROLLING_WINDOW = 90
# SIP continuity: minimum SIP count and the gap (days) above which an
# investor is at risk.
SIP_MIN_COUNT = 6
SIP_GAP_DAYS = 35
# Valid expense-ratio range, percent, bounds included.
EXPENSE_RATIO_MIN = 0.1
EXPENSE_RATIO_MAX = 2.5

# Scorecard weights, in the order the score adds them:
# CAGR, Sharpe, alpha, expense ratio (lower is better), max drawdown.
SCORE_WEIGHTS = (
    ("cagr_pct", 0.30, True),
    ("sharpe_ratio", 0.25, True),
    ("alpha", 0.20, True),
    ("expense_ratio_pct", 0.15, False),
    ("max_drawdown_pct", 0.10, True),
)

# HHI concentration bands, right-closed: (upper bound, label).
HHI_BANDS = (
    (1500.0, "Diversified"),
    (2500.0, "Moderate"),
    (10000.0, "Concentrated"),
)

# Fund benchmark label -> index series used for alpha and beta.
BENCHMARK_MAP = {
    "NIFTY 100 TRI": "NIFTY100",
    "NIFTY Large Midcap 250 TRI": "NIFTY100",
    "NIFTY 50 TRI": "NIFTY50",
    "NIFTY 500 TRI": "NIFTY500",
    "NIFTY Midcap 150 TRI": "NIFTY_MIDCAP150",
    "NIFTY Midcap 50 TRI": "NIFTY_MIDCAP150",
    "BSE 250 SmallCap TRI": "BSE_SMALLCAP",
    "CRISIL Dynamic Gilt Index": "CRISIL_GILT",
    "CRISIL Liquid Fund AI Index": "CRISIL_LIQUID",
    "CRISIL Short Term Bond Index": "CRISIL_LIQUID",
}
# Index used when a fund's benchmark label is unknown or missing.
DEFAULT_BENCHMARK = "NIFTY100"
# The index series shown in the benchmark pivot, in column order.
PIVOT_INDICES = (
    "NIFTY50",
    "NIFTY100",
    "NIFTY500",
    "NIFTY_MIDCAP150",
    "BSE_SMALLCAP",
    "CRISIL_GILT",
    "CRISIL_LIQUID",
)
# The indices that show a fund's style, by output column.
STYLE_INDICES = {
    "large_cap": "NIFTY100",
    "mid_cap": "NIFTY_MIDCAP150",
    "small_cap": "BSE_SMALLCAP",
    "gilt": "CRISIL_GILT",
}
# Label of the benchmark line in the growth-of-100 chart table.
GROWTH_BENCHMARK = "NIFTY100"
GROWTH_BENCHMARK_LABEL = "NIFTY 100 (Benchmark)"

# Risk appetite -> accepted fund risk categories (exact, case-sensitive).
RISK_APPETITE_MAP = {
    "Low": ("Low", "Moderate"),
    "Moderate": ("Moderate", "High"),
    "High": ("High", "Very High"),
}

# Documented value sets checked by the data-quality report.
TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
KYC_STATUSES = ("Verified", "Pending")
PAYMENT_MODES = ("UPI", "Net Banking", "Mandate", "Cheque")
CITY_TIERS = ("T30", "B30")

# Where run jobs write their tables when no folder is passed explicitly.
OUTPUT_DIR_CONF = "spark.fundlytics.outputDir"
