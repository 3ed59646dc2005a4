"""Column expression builders used by the cleaning and feature jobs.

Every builder returns a native Spark ``Column``, so the work stays inside
whole-stage code generation. They are written for ANSI mode: parsing uses
``try_cast`` and ``try_to_date`` so bad text becomes null instead of failing
the job.
"""

from riskloom.functions.cleaning import (
    bounded_number,
    clean_number,
    default_array,
    month_floor,
    month_shift,
    null_if_in,
    parse_any_date,
    parse_date,
    parse_duration_part,
    parse_loan_list,
    range_flag,
    regex_keep,
    round_half_up,
    strip_padding,
    threshold_flag,
    truncate,
    truncate_to_int,
)
