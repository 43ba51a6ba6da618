"""Column expressions for bet events. Event IDs have the form ``<bet>-<step>_<hex>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    regexp_extract,
    substring_index,
    when,
)

# Bet lifecycle event types.
PLACED = "bet.placed"
SETTLED = "bet.settled"
CASHED_OUT = "bet.cashed_out"
VOIDED = "bet.voided"
REVERSED = "bet.reversed"

# Outcomes credit the customer. Stakes and reversals credit the house.
OUTCOME_TYPES = (SETTLED, CASHED_OUT, VOIDED)
CHARGE_TYPES = (PLACED, REVERSED)


def extract_bet_id(event_id: Column | str) -> Column:
    """Return the prefix before the first hyphen, or null if it is empty or there is no hyphen."""
    return when(instr(event_id, "-") > 1, substring_index(event_id, "-", 1))


def extract_step_number(event_id: Column | str) -> Column:
    """Return the 1-4 digit step number after the bet ID as an integer, or null if there is none."""
    return regexp_extract(event_id, r"\A[^-]++-(\d{1,4})(?!\d)", 1).try_cast("int")


def house_revenue(event_type: Column, amount: Column) -> Column:
    """Return an event's signed house revenue as a long, or 0 for other types and null amounts."""
    sign = when(event_type.isin(*CHARGE_TYPES), 1).when(
        event_type.isin(*OUTCOME_TYPES), -1
    )
    return coalesce(sign * amount.cast("long"), lit(0))
