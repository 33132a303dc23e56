"""The trusted call table: each record once, in one canonical spelling.

Feeds spell the same number, status or carrier in several ways. Conformed records
have outer white space removed, upper-case types and statuses, ten-digit numbers
without a country code and carriers as the numbering plan writes them, so that every
job built on them groups and matches by plain equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.carriers import carrier_key, strip_spaces
from callscope.operators.clean import clean_calls
from callscope.operators.pricing import carrier_names
from callscope.operators.records import dedup_call_records

COUNTRY_CODE = r"^\+1([0-9]{10})$"


def text_or_null(text: Column) -> Column:
    """Text without outer white space; NULL if nothing is left."""
    return F.nullif(strip_spaces(text), F.lit(""))


def phone_number(number: Column) -> Column:
    """The trimmed number; ``+1`` and ten digits become the ten digits."""
    return F.regexp_replace(text_or_null(number), COUNTRY_CODE, "$1")


def spell_carriers(records: DataFrame, prefixes: DataFrame, columns: list[str]) -> DataFrame:
    """Write the carriers in ``columns`` as the numbering plan does; others stay as trimmed."""
    for column in columns:
        names = carrier_names(prefixes).select(F.col("carrier_key").alias("_key"), F.col("carrier").alias("_carrier"))
        records = (records.join(names, carrier_key(F.col(column)) == F.col("_key"), "left")
                   .withColumn(column, F.coalesce("_carrier", text_or_null(F.col(column)))).drop("_key", "_carrier"))
    return records


def conform_records(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Raw records, repeats included, in canonical spelling; ``timestamp`` stays as it is."""
    spelled = records.withColumns({
        **{c: phone_number(F.col(c)) for c in ("caller_number", "callee_number")},
        **{c: F.upper(text_or_null(F.col(c))) for c in ("call_type", "status")},
    })
    return spell_carriers(spelled, prefixes, ["caller_operator", "callee_operator"])


def conformed_calls(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One clean row per record whose earliest delivery has a duration of at least 0.

    Later deliveries of a record never count, even if the earliest one is dropped.
    """
    return clean_calls(conform_records(dedup_call_records(records), prefixes))
