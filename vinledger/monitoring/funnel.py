"""Conversion funnel from private vehicle handovers to surveys."""

from datetime import date
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, unix_micros

from vinledger.functions.columns import any_of
from vinledger.functions.dates import utc_day, utc_month
from vinledger.functions.feed import has_vin
from vinledger.functions.text import null_to_empty
from vinledger.functions.vehicles import is_private_service, is_sold
from vinledger.plans.reconciliation import Reconciliation, in_stage


def get_latest_handovers(
    vehicles: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the showroom and month of each private VIN's latest handover in the date range."""
    in_period = utc_day("handed_over_at").between(start_date, end_date)
    latest_first = struct(
        -unix_micros("handed_over_at"),
        col("showroom_id").isNull(),
        "showroom_id",
        utc_month("handed_over_at").alias("handover_month"),
    )
    return (
        vehicles.filter(has_vin() & is_sold() & is_private_service() & in_period)
        .groupBy("vin")
        .agg(F.min(latest_first).alias("last"))
        .select("vin", "last.showroom_id", "last.handover_month")
    )


def build_funnel(
    handovers: DataFrame, plan: Reconciliation, showrooms: DataFrame
) -> DataFrame:
    """Count, per dealer and month, the VINs that pass each stage and all earlier stages."""
    has_consent = bool_or(col("survey_ok") == "Y").alias("consents")
    sent_vins = plan.next_feed().groupBy("vin").agg(has_consent)
    conditions = {
        "handed_over": lit(True),
        "reported": in_stage("read"),
        "readable": col("read_rows") > col("rejected_rows"),
        "cleared": any_of(map(in_stage, ("delivered", "public", "released", "resent"))),
        "sent": col("consents").isNotNull(),
        "surveyed": col("consents"),
    }
    cumulative_conditions = zip(
        conditions, accumulate(conditions.values(), and_), strict=True
    )
    showroom_counts = (
        handovers.join(plan.decisions, "vin", "left")
        .join(sent_vins, "vin", "left")
        .groupBy("showroom_id", "handover_month")
        .agg(
            *(
                count_if(condition).alias(stage)
                for stage, condition in cumulative_conditions
            )
        )
    )
    return (
        showroom_counts.join(showrooms, "showroom_id", "left")
        .groupBy(null_to_empty("dealer_code").alias("dealer_code"), "handover_month")
        .agg(*(F.sum(stage).alias(stage) for stage in conditions))
        .withColumn("surveyed_share", col("surveyed") / col("handed_over"))
    )
