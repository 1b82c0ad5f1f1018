"""Column rules shared by reports, features and models.

* The dispute label is 0 only for an exact, case- and space-sensitive match of the negative flag
  and 1 for anything else, NULL included. Clean tables store the flag as ``No``; raw quote-blind
  text keeps the quotes, ``"No"``.
* Amounts become whole dollars by truncation toward zero (``CAST AS INT``).
* A payment date is valid only as ``MM/dd/yyyy`` with two-digit month and day and a real calendar
  day; other spellings are kept but counted as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.layouts import AMOUNT, DISPUTE_FLAG

CLEAN_NEGATIVE = "No"
RAW_NEGATIVE = '"No"'
DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def dispute_label(flag: Column | str = DISPUTE_FLAG, negative: str = CLEAN_NEGATIVE) -> Column:
    """0 when the flag equals ``negative`` exactly, else 1 (NULL included), as an int."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == F.lit(negative), F.lit(0)).otherwise(F.lit(1)).cast("int")


def whole_dollars(amount: Column | str = AMOUNT) -> Column:
    """Amount truncated toward zero to an int; NULL stays NULL."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast("int")


def payment_date(text: Column | str = "date_of_payment") -> Column:
    """The date of a strictly ``MM/dd/yyyy`` text with a real calendar day, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def payment_month(text: Column | str = "date_of_payment") -> Column:
    """``yyyy-MM`` of a valid payment date, NULL for an unreadable one."""
    return F.date_format(payment_date(text), "yyyy-MM")


def zip5(zip_code: Column | str = "recipient_zip_code", quoted: bool = False) -> Column:
    """Five ZIP characters: from the second character in quote-kept text (skipping the quote)."""
    c = F.col(zip_code) if isinstance(zip_code, str) else zip_code
    return F.substring(c, 2 if quoted else 1, 5)


def date_tail(text: Column | str = "date_of_payment") -> Column:
    """Everything from the third character on, the raw "month" text of quote-kept dates."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substr(c, F.lit(3))


def month_key(text: Column | str = "date_of_payment", quoted: bool = True) -> Column:
    """The month part of a date: the first three characters (quote and month) of quote-kept
    text, or the calendar month of a valid clean date."""
    c = F.col(text) if isinstance(text, str) else text
    if quoted:
        return F.left(c, F.lit(3))
    return F.month(payment_date(c)).cast("string")


def amount_as_float(amount: Column | str = AMOUNT) -> Column:
    """Amount through single precision (10.10 becomes 10.100000381...)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast("float")
