"""Column expressions shared by the operators (all JVM-side built-ins)."""

from basketry.functions.calendar import (
    calendar_parts, day_of_week, decode_day_name, decode_month_name,
    elapsed_days, weekend_flag,
)

__all__ = [
    "calendar_parts", "day_of_week", "decode_day_name", "decode_month_name",
    "elapsed_days", "weekend_flag",
    
]
