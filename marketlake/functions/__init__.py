"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from marketlake.functions.text import amount, is_plain_number, ustrip, normalize_label
from marketlake.functions.periods import (
    reporting_period,
    period_labels,
    quarter_end,
    quarter_end_of_date,
    month_label,
    utc_date,
)
from marketlake.functions.ids import bar_id, hex_id
from marketlake.functions.sums import sum_if_exists

__all__ = [
    "amount",
    "is_plain_number",
    "ustrip",
    "normalize_label",
    "reporting_period",
    "period_labels",
    "quarter_end",
    "quarter_end_of_date",
    "month_label",
    "utc_date",
    "bar_id",
    "hex_id",
    "sum_if_exists",
]
