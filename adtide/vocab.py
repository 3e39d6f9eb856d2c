"""Fixed vocabularies shared by requests, decoding, validation and reports."""

from __future__ import annotations

# The 22 report metric names, in the order a report request lists them.
METRIC_NAMES = (
    "CLICKS", "FIRST_QUARTILES", "IMPRESSIONS", "MIDPOINTS", "SPEND", "REACH", "VIDEO_VIEWS",
    "THIRD_QUARTILES", "LEADS", "STARTS", "PURCHASES", "REVENUE", "PAGE_VIEWS", "ADD_TO_CART",
    "COMPLETES", "AVERAGE_ORDER_VALUE", "RETURN_ON_AD_SPEND", "CUSTOMER_ACQUISITION_COST",
    "COST_PER_LEAD", "START_CHECKOUT", "SIGN_UPS", "PRODUCTS",
)

# Metrics that are not sums of per-event amounts: distinct users and quotients.
NON_ADDITIVE = ("REACH", "AVERAGE_ORDER_VALUE", "RETURN_ON_AD_SPEND",
                "CUSTOMER_ACQUISITION_COST", "COST_PER_LEAD")
RATIO_METRICS = ("AVERAGE_ORDER_VALUE", "RETURN_ON_AD_SPEND", "CUSTOMER_ACQUISITION_COST",
                 "COST_PER_LEAD")

# Event types of the ad event log, after trimming and upper-casing.
EVENT_TYPES = ("IMPRESSION", "CLICK", "PAGE_VIEW", "ADD_TO_CART", "START_CHECKOUT", "PURCHASE",
               "LEAD", "SIGN_UP", "OTHER")

# Conversion funnel stages, first to last.
FUNNEL_STAGES = ("IMPRESSION", "CLICK", "PAGE_VIEW", "ADD_TO_CART", "START_CHECKOUT", "PURCHASE")

# Report defaults: the whole of 2025, one row per UTC day.
DEFAULT_START_DATE = "2025-01-01"
DEFAULT_END_DATE = "2025-12-31"
GRANULARITY = "DAY"
