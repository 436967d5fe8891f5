"""Column expressions: safe casts, SAS day numbers, text dates and calendars."""

from starmart.functions.expressions import (
    SAS_EPOCH,
    calendar_columns,
    code_as_text,
    decimal_text_to_double,
    label_status,
    mmddyyyy_to_date,
    sas_days_to_date,
    strip_space,
    to_int,
    whole_number_text_to_int,
    whole_number_text_to_long,
    yyyymmdd_to_date,
)

__all__ = [
    "SAS_EPOCH",
    "calendar_columns",
    "code_as_text",
    "decimal_text_to_double",
    "label_status",
    "mmddyyyy_to_date",
    "sas_days_to_date",
    "strip_space",
    "to_int",
    "whole_number_text_to_int",
    "whole_number_text_to_long",
    "yyyymmdd_to_date",
]
