"""Column expressions shared by the operators."""

from gridlens.functions.calendar import (
    add_calendar,
    day_of,
    day_ordinal,
    day_or_night,
    degree_flags,
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    hour_minute,
    is_weekend,
    parse_utc_text,
    slot_of,
    time_of_slot,
    week_start,
    weekday_name,
    weekday_no,
)
from gridlens.functions.numeric import (
    nan_to_null,
    round_half_even,
    scale_min_max,
)
