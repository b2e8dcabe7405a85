"""Column expressions shared by the jobs. Every function returns a ``Column``."""

from tremor.functions.time import (
    epoch_ntz, epoch_millis_to_ntz, instant_to_utc_ntz, utc_date_of_instant,
    utc_hour_start, month_start,
)
from tremor.functions.coordinates import (
    parse_coordinates, coordinate, coordinates_json, normalize_zero,
)
from tremor.functions.keys import surrogate_key
from tremor.functions.numeric import (
    exact_decimal, risk_index, round_half_up, rounded_average, decimal_floor_step,
)
from tremor.functions.text import normalize_label, split_list
