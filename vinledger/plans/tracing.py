"""Post-run diagnostics: the outcome of each feed row and the changes to the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from vinledger.functions.columns import any_of, labels_where, sum_where
from vinledger.functions.feed import has_consent_gap, is_open, is_private, is_public
from vinledger.functions.text import null_to_empty
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join, semi_join
from vinledger.plans.reconciliation import in_stage
from vinledger.schema import FEED_FIELDS, PENDING, RELEASED

_STATES = {"pending": PENDING, "released": RELEASED}


def classify_feed_rows(screened: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each feed row's outcome (`fate`) and whether its consent was turned on when sent."""
    feed_rows = screened.fillna("", ["vin"]).withColumn("gap", has_consent_gap())
    outcome = (
        when(col("rejected"), "quarantined")
        .when(in_stage("delivered") & is_public(), "withheld_as_public")
        .when(in_stage("delivered"), "sent")
        .when(in_stage("resent") & is_private(), "parked_and_resent")
        .otherwise("parked")
    )
    consent_turned_on = col("gap") & outcome.isin("sent", "parked_and_resent")
    return balanced_join(feed_rows, decisions, "vin").select(
        "row_id",
        "vin",
        outcome.alias("fate"),
        consent_turned_on.alias("consent_turned_on"),
    )


def resent_rows(updated_ledger: DataFrame, resend_list: DataFrame) -> DataFrame:
    """Return the distinct rows resent by the run that produced this ledger, with their `copies`.

    A resend doesn't change a row's state, so these rows are resent on every run until
    their VIN is released or removed from the resend list.
    """
    requested = semi_join(updated_ledger.filter(is_open()), resend_list, "vin")
    return (
        requested.fillna("").groupBy(*FEED_FIELDS).agg(F.sum("copies").alias("copies"))
    )


def diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the VINs whose pending or released row counts differ between two ledger versions."""
    combined = union_all(
        before.select("vin", "state", col("copies").alias("before")),
        after.select("vin", "state", col("copies").alias("after")),
    )
    count_exprs = (
        sum_where(col("state") == state, version).alias(f"{name}_{version}")
        for name, state in _STATES.items()
        for version in ("before", "after")
    )
    counts = combined.groupBy(null_to_empty("vin").alias("vin")).agg(*count_exprs)
    return counts.filter(
        any_of(col(f"{name}_before") != col(f"{name}_after") for name in _STATES)
    )


def find_duplicate_sends(outgoing: DataFrame) -> DataFrame:
    """Find VINs with multiple consenting rows in an outgoing feed, and the fields that differ."""
    field_differs = {
        field: F.min(field) != F.max(field) for field in FEED_FIELDS if field != "vin"
    }
    return (
        outgoing.filter(col("survey_ok") == "Y")
        .groupBy("vin")
        .agg(
            count("*").alias("survey_rows"),
            labels_where(field_differs).alias("differing_fields"),
        )
        .filter(col("survey_rows") > 1)
    )
