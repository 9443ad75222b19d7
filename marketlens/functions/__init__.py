"""Column expressions shared by the feature operators."""

from marketlens.functions.expressions import (
    EARTH_RADIUS_KM, days_between, floor_at_zero, haversine_km, money, money_sum,
    months_active, review_text, star_flag)

__all__ = ["EARTH_RADIUS_KM", "days_between", "floor_at_zero", "haversine_km",
           "money", "money_sum", "months_active", "review_text", "star_flag"]
