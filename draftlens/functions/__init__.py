"""Column -> Column helpers; all are built-in Spark expressions (no UDFs)."""

from draftlens.functions.names import (
    clean_name, fixed_name, norm_name, letter_code, depth_position_group,
    depth_rank, year_from_text,
)
from draftlens.functions.numeric import (
    to_number, nan_to_null, safe_div, clip01, mean_of, round_half_up, to_int,
)
