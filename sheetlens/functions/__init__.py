"""Column expressions shared by the operators."""

from sheetlens.functions.columns import (
    col_of, quote, hours_between, minutes_between, minutes_of_day, epoch_seconds,
    flag_is, norm_text, render_text, finite, is_continuous_type, is_discrete_type,
)
