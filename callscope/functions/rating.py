"""The fixed retail tariff that prices every call record."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dollars: per second of a VOICE call, per SMS, per KB of any other record.
VOICE_RATE_PER_SECOND = Decimal("0.01")
SMS_FLAT_RATE = Decimal("0.50")
DATA_RATE_PER_KB = Decimal("0.005")


def fixed_tariff_cost(call_type: Column, duration: Column, data_usage_kb: Column,
                      voice_rate: Decimal = VOICE_RATE_PER_SECOND,
                      sms_rate: Decimal = SMS_FLAT_RATE,
                      data_rate: Decimal = DATA_RATE_PER_KB) -> Column:
    """Exact price rounded half up to the cent, as double.

    VOICE (exact text) is charged per second of duration, SMS a flat fee, and
    any other value, NULL included, per KB of data. NULL when the quantity it
    needs is NULL; status plays no part.
    """
    dec = "decimal(20,4)"
    price = (
        F.when(call_type == "VOICE", duration.cast(dec) * F.lit(voice_rate).cast(dec))
        .when(call_type == "SMS", F.lit(sms_rate).cast(dec))
        .otherwise(data_usage_kb.cast(dec) * F.lit(data_rate).cast(dec))
    )
    return F.round(price, 2).cast("double")
