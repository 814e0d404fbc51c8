"""Tables that are updated incrementally as rows arrive.

Each is a `KeyedTable` whose columns are merged by min, max or sum. Results are therefore
independent of batch boundaries and arrival order, and late rows simply update them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct, window

from vinledger.functions.dates import utc_day, utc_midnight
from vinledger.functions.feed import (
    dealer,
    has_consent_gap,
    has_vin,
    is_open,
    is_public,
    survey_consent,
)
from vinledger.operators.joins import balanced_join
from vinledger.sources.growing_tables import KeyedTable
from vinledger.sources.scratch import materialize
from vinledger.sources.store import Store
from vinledger.streaming.runner import StaticLookupTable, upsert_stream


def track_releases(
    deliveries: DataFrame, ledger: DataFrame, store: Store, window_days: int = 30
) -> DataFrame:
    """Record a release for each VIN with open `ledger` rows at its first in-window confirmation.

    A confirmation is in-window if it falls within the release window of a run on its load date.
    """
    table = KeyedTable(
        store,
        "releases",
        "vin STRING, release STRUCT<released_at: TIMESTAMP, delivered_on: DATE>, "
        "released_rows BIGINT",
        keys=["vin"],
        merges={"release": F.min, "released_rows": F.max},
    )
    open_counts = (
        ledger.filter(is_open())
        .groupBy("vin")
        .agg(F.sum("copies").alias("released_rows"))
    )
    is_in_window = datediff(utc_day("loaded_at"), "delivered_on").between(
        0, window_days
    )
    confirmations = deliveries.filter(is_in_window).withColumnRenamed(
        "loaded_at", "released_at"
    )

    def compute_releases(batch_df: DataFrame) -> DataFrame:
        earliest = F.min(struct("released_at", "delivered_on"))
        confirmed_vins = materialize(
            batch_df.groupBy("vin").agg(earliest.alias("release"))
        )
        return confirmed_vins.join(ledger_lookup.rows_for(confirmed_vins), "vin")

    with StaticLookupTable(open_counts) as ledger_lookup:
        return upsert_stream(confirmations, table, compute_releases).select(
            "vin", "release.*", "released_rows"
        )


def track_dealer_windows(
    feed_rows: DataFrame, deliveries: DataFrame, store: Store, days: int = 7
) -> DataFrame:
    """Count streamed rows per dealer in sliding windows of `days` starting each UTC midnight."""
    table = KeyedTable(
        store,
        "dealer_windows",
        "dealer STRING, window_start TIMESTAMP, row_count BIGINT, unconfirmed_rows BIGINT, "
        "consent_gap_rows BIGINT",
        keys=["dealer", "window_start"],
        merges={
            "row_count": F.sum,
            "unconfirmed_rows": F.sum,
            "consent_gap_rows": F.sum,
        },
    )
    events = feed_rows.select(
        "vin",
        dealer().alias("dealer"),
        utc_midnight(utc_day("arrived_at")).alias("midnight"),
        has_consent_gap().alias("gap"),
    )

    def compute_window_updates(batch_df: DataFrame) -> DataFrame:
        vins = materialize(batch_df.select("vin").distinct())
        delivered_vins = delivery_lookup.rows_for(vins).withColumn(
            "delivered", lit(True)
        )
        # Pre-aggregate by day so only daily totals are replicated across overlapping windows.
        return (
            balanced_join(batch_df, delivered_vins, "vin", "left")
            .groupBy("dealer", "midnight")
            .agg(
                count("*").alias("row_count"),
                count_if(col("delivered").isNull()).alias("unconfirmed_rows"),
                count_if("gap").alias("consent_gap_rows"),
            )
            .withColumn(
                "window_start", window("midnight", f"{days} days", "1 day")["start"]
            )
        )

    with StaticLookupTable(deliveries.select("vin").distinct()) as delivery_lookup:
        return upsert_stream(events, table, compute_window_updates)


def track_eligibility(feed_rows: DataFrame, store: Store) -> DataFrame:
    """Track survey eligibility for each VIN based on its latest streamed row."""
    table = KeyedTable(
        store,
        "survey_eligibility",
        "vin STRING, latest STRUCT<arrived_at: TIMESTAMP, row_id: BIGINT, eligible: BOOLEAN>, "
        "rows_seen BIGINT",
        keys=["vin"],
        merges={"latest": F.max, "rows_seen": F.sum},
    )
    is_eligible = ~is_public() & survey_consent().eqNullSafe("Y")
    updates = feed_rows.filter(has_vin()).select(
        "vin",
        struct("arrived_at", "row_id", is_eligible.alias("eligible")).alias("latest"),
        lit(1).alias("rows_seen"),
    )
    return upsert_stream(updates, table).select(
        "vin", "latest.row_id", "latest.arrived_at", "latest.eligible", "rows_seen"
    )
