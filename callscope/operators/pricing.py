"""Pricing: the fixed retail tariff, dated carrier tariffs and billing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import measures as M
from callscope.functions.carriers import carrier_key, prefix_of_checked, strip_spaces, ten_digit_number
from callscope.functions.rating import fixed_tariff_cost


def rate_calls(records: DataFrame) -> DataFrame:
    """Price every record by the fixed tariff, whatever its status."""
    return records.select(
        "record_id", "received_at",
        fixed_tariff_cost(F.col("call_type"), F.col("duration"), F.col("data_usage_kb"))
        .alias("rated_cost"),
    )


def numbering_plan(prefixes: DataFrame) -> DataFrame:
    """Three-digit prefixes and their carriers. Prefixes are unique, so this
    holds at most 1,000 rows and is always safe to broadcast."""
    return F.broadcast(
        prefixes.where(F.col("prefix").rlike(r"^[0-9]{3}$"))
        .select("prefix", F.col("carrier").alias("expected_carrier"))
    )


def carrier_names(prefixes: DataFrame) -> DataFrame:
    """Canonical carrier spelling by matching key, from prefixes of any length."""
    return (
        prefixes.where(F.col("carrier").isNotNull())
        .groupBy(carrier_key(F.col("carrier")).alias("carrier_key"))
        .agg(F.min("carrier").alias("carrier"))
    )


def carrier_prefix_mismatches(clean: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Callers whose recorded carrier is not the owner of their number prefix
    (ported numbers), with the number of such records."""
    rows = (
        clean.where(F.col("caller_operator").isNotNull())
        .select(ten_digit_number(F.col("caller_number")).alias("caller_number"),
                "caller_operator")
        .where(F.col("caller_number").isNotNull())
        .withColumn("prefix", prefix_of_checked(F.col("caller_number")))
        .join(numbering_plan(prefixes), "prefix")
        .withColumn("carrier_key", carrier_key(F.col("caller_operator")))
        .where(F.col("carrier_key") != carrier_key(F.col("expected_carrier")))
        .join(carrier_names(prefixes), "carrier_key", "left")
    )
    recorded = F.coalesce(F.col("carrier"), strip_spaces(F.col("caller_operator")))
    return (
        rows.groupBy("caller_number", recorded.alias("recorded_carrier"), "expected_carrier")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def dated_rates(tariffs: DataFrame) -> DataFrame:
    """One row per carrier and call type, with its rates in order of validity."""
    dated = F.struct("valid_from", "tariff_id", "rate")
    return (
        tariffs.where(F.col("valid_from").isNotNull())
        .groupBy(F.col("carrier").alias("tariff_carrier"), F.col("call_type").alias("tariff_call_type"))
        .agg(F.array_sort(F.collect_list(dated)).alias("rates"))
    )


def rerate_with_tariffs(clean: DataFrame, prefixes: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Re-price each clean record by its caller carrier's dated tariff.

    The carrier is the numbering-plan carrier matching ``caller_operator``
    (trimmed, case ignored); the rate is that carrier's row for the exact call
    type with the latest ``valid_from`` not after ``call_date``. Units are
    seconds for VOICE, one per SMS and KB for DATA; the price is rounded half
    up to the cent.
    """
    in_force = F.filter("rates", lambda r: r["valid_from"] <= F.col("call_date"))
    matched = (
        clean.withColumn("carrier_key", carrier_key(F.col("caller_operator")))
        .join(carrier_names(prefixes), "carrier_key", "left")
        .join(dated_rates(tariffs), (F.col("carrier") == F.col("tariff_carrier"))
              & (F.col("call_type") == F.col("tariff_call_type")), "left")
        .withColumn("tariff", F.try_element_at(in_force, F.lit(-1)))
        .withColumns({"tariff_id": F.col("tariff.tariff_id"), "rate": F.col("tariff.rate")})
    )
    units = (
        F.when(F.col("call_type") == "VOICE", F.col("duration"))
        .when(F.col("call_type") == "SMS", F.lit(1))
        .when(F.col("call_type") == "DATA", F.col("data_usage_kb"))
    )
    rated = F.round(F.col("rate") * units.cast("decimal(12,0)"), 2).cast("double")
    return matched.select(
        "record_id", "received_at", "call_date", "carrier", "call_type", "tariff_id",
        rated.alias("rated_cost"), "cost", "caller_number",
    )


def rerate_report(rerated: DataFrame) -> DataFrame:
    return rerated.drop("cost", "caller_number")


def billing_discrepancies(rerated: DataFrame) -> DataFrame:
    """Callers with at least one priced record whose charged cost differs from
    the dated tariff by half a cent or more, with exact cent totals."""
    priced = rerated.where(F.col("rated_cost").isNotNull() & F.col("cost").isNotNull())
    mismatch = F.abs(F.col("cost") - F.col("rated_cost")) >= F.lit(0.005 - 1e-9)
    return (
        priced.groupBy("caller_number")
        .agg(F.count(F.lit(1)).alias("priced_records"),
             F.count_if(mismatch).alias("mismatched_records"),
             F.sum(M.cents(F.col("cost"))).alias("charged_cents"),
             F.sum(M.cents(F.col("rated_cost"))).alias("rated_cents"))
        .where(F.col("mismatched_records") > 0)
        .select("caller_number", "priced_records", "mismatched_records",
                (F.col("charged_cents") / 100.0).alias("charged_total"),
                (F.col("rated_cents") / 100.0).alias("rated_total"),
                ((F.col("charged_cents") - F.col("rated_cents")) / 100.0).alias("difference"))
    )


def _billable() -> F.Column:
    return F.col("caller_number").isNotNull() & F.col("rated_cost").isNotNull()


def monthly_bills(rerated: DataFrame) -> DataFrame:
    """One bill per caller and month of call: records and exact charges by call type."""
    charge = lambda name, *types: (F.sum(F.when(F.col("call_type").isin(*types), M.cents(F.col("rated_cost"))).otherwise(0)) / 100.0).alias(name)
    return (
        rerated.where(_billable())
        .groupBy("caller_number", F.trunc("call_date", "month").alias("bill_month"))
        .agg(F.count(F.lit(1)).alias("records"), charge("voice_charge", "VOICE"), charge("sms_charge", "SMS"),
             charge("data_charge", "DATA"), M.sum_money(F.col("rated_cost")).alias("total_charge"))
    )


def unbillable_records(rerated: DataFrame) -> DataFrame:
    """Records without a caller or a price."""
    return rerated.where(~_billable())
