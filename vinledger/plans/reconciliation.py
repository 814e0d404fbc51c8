"""Reconciliation rules that a single run applies to the feed and the ledger.

Every rule is keyed on the VIN alone: whether it is confirmed, whether it is confirmed within
the release window, and whether a resend is requested. `decide` evaluates these for all VINs
with one shuffle of narrow rows, so each output needs at most one join against the result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    size,
    when,
)

from vinledger.feed.cleaning import get_clean_rows
from vinledger.functions.columns import (
    is_true,
    labels_where,
    explode_variants,
    sum_where,
)
from vinledger.functions.dates import ReleaseWindow
from vinledger.functions.feed import (
    confirmed_dates,
    has_consent_gap,
    is_open,
    is_pending,
    is_private,
    is_public,
    survey_consent,
)
from vinledger.functions.text import null_to_empty
from vinledger.operators.frames import union_all
from vinledger.operators.gathering import PartitionPlan, Transform, join_gathered
from vinledger.operators.joins import balanced_join
from vinledger.schema import PENDING, RELEASED, record_columns
from vinledger.sources.scratch import materialize
from vinledger.sources.tables import Tables

STAGES = ("read", "rejected", "delivered", "parked", "released", "resent", "public")

# Takes a run's VINs and returns them (materialized if the lookup evaluates them) along with
# a superset of the matching rows from a table.
Lookup = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def in_stage(stage: str) -> Column:
    """Return a predicate that is true if a VIN's decision assigns any rows to `stage`."""
    return col(f"{stage}_rows") > 0


def _count_rows_per_vin(
    flagged_feed: DataFrame, ledger: DataFrame, resend_list: DataFrame
) -> DataFrame:
    """Aggregate row counts and consent gap and resend flags per feed or pending ledger VIN."""
    flag_columns = (is_private().alias("private"), has_consent_gap().alias("gap"))
    rows = union_all(
        flagged_feed.select(
            null_to_empty("vin").alias("vin"), "rejected", *flag_columns
        ),
        ledger.filter(is_pending()).select("vin", "copies", *flag_columns),
        resend_list.select("vin", lit(True).alias("request")),
    )
    accepted = ~col("rejected")
    from_ledger = col("copies").isNotNull()
    private = col("private")
    consent_gap = col("gap")
    vin_counts = rows.groupBy("vin").agg(
        count("rejected").alias("read_rows"),
        count_if(accepted).alias("feed_rows"),
        count_if(accepted & private).alias("private_feed_rows"),
        bool_or(accepted & consent_gap).alias("feed_gap"),
        sum_where(private, "copies").alias("open_rows"),
        sum_where(~private, "copies").alias("other_rows"),
        bool_or(from_ledger & consent_gap).alias("ledger_gap"),
        bool_or("request").alias("requested"),
    )
    has_rows = greatest("read_rows", "open_rows", "other_rows") > 0
    return vin_counts.filter(col("vin").isNotNull() & has_rows)


def confirmations_per_vin(deliveries: DataFrame, window: ReleaseWindow) -> DataFrame:
    """Return each confirmed VIN's release flag (`due`) and distinct `dates`, including null."""
    # The set size is bounded by the number of calendar days, even for a skewed VIN.
    dates = collect_set("delivered_on")
    has_null_date = bool_or(col("delivered_on").isNull())
    return deliveries.groupBy("vin").agg(
        (count_if(window.holds("delivered_on")) > 0).alias("due"),
        when(has_null_date, concat(dates, array(lit(None))))
        .otherwise(dates)
        .alias("dates"),
    )


def decide(vin_counts: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Return one decision row per VIN in the flagged feed or the pending ledger.

    Each row has the VIN's row count per stage (`<stage>_rows`), its distinct
    confirmed `dates` (including null if a confirmation has no date) and
    `consent_changed`, which is true if the run enables survey consent on a sent row.
    """
    confirmed = col("due").isNotNull()
    due = is_true(col("due"))
    resend_requested, feed_rows, open_rows = map(
        col, ("requested", "feed_rows", "open_rows")
    )
    released = due & (open_rows > 0)

    def count_or_zero(condition: Column, rows: Column) -> Column:
        return when(condition, rows).otherwise(0)

    resendable_rows = open_rows + count_or_zero(~confirmed, col("private_feed_rows"))
    feed_consent_changed = col("feed_gap") & (confirmed | resend_requested)
    ledger_consent_changed = col("ledger_gap") & (due | resend_requested)
    return vin_counts.join(confirmations, "vin", "left").select(
        "vin",
        "read_rows",
        (col("read_rows") - feed_rows).alias("rejected_rows"),
        count_or_zero(confirmed, feed_rows).alias("delivered_rows"),
        count_or_zero(~confirmed, feed_rows).alias("parked_rows"),
        count_or_zero(released, open_rows).alias("released_rows"),
        count_or_zero(resend_requested & ~released, resendable_rows).alias(
            "resent_rows"
        ),
        count_or_zero(confirmed & ~released, col("other_rows")).alias("public_rows"),
        "dates",
        is_true(feed_consent_changed | ledger_consent_changed).alias("consent_changed"),
    )


def _select_outgoing_rows(
    join: Transform, rows: DataFrame, routes: DataFrame
) -> DataFrame:
    is_confirmed = when(col("from_ledger"), col("released")).otherwise(col("delivered"))
    return (
        # Deduplicate before exploding the VIN's dates to limit fan-out.
        join(rows.distinct(), routes, "vin")
        .filter(is_confirmed | (col("resent") & is_private()))
        .withColumn("day", explode_outer(when(is_confirmed, col("dates"))))
        .withColumns(confirmed_dates("day"))
        .select(*record_columns(rows))
        .distinct()
    )


def build_outgoing_feed(
    feed: DataFrame,
    ledger: DataFrame,
    decisions: DataFrame,
    feed_vins: DataFrame | None = None,
) -> DataFrame:
    """Return the deduplicated rows to send to the survey system.

    Confirmed rows from the cleaned feed and released ledger rows are emitted once per
    confirmed date; resent rows keep their dates. Consent gaps are filled and public vehicles
    are excluded. If given, `feed_vins` is used instead of `feed` to count rows per VIN.
    """
    open_ledger = ledger.filter(is_open() & col("vin").isNotNull()).drop(
        "state", "copies"
    )
    rows = union_all(
        feed.filter(~is_public()).withColumn("from_ledger", lit(False)),
        open_ledger.fillna("").withColumn("from_ledger", lit(True)),
    ).withColumn("survey_ok", survey_consent())

    route_flags = (
        in_stage(stage).alias(stage) for stage in ("delivered", "released", "resent")
    )
    routes = decisions.select("vin", "dates", *route_flags).filter(
        "delivered OR released OR resent"
    )
    partition_plan = PartitionPlan.of(
        ["vin"], feed if feed_vins is None else feed_vins, open_ledger
    )
    join_strategies = partial(_select_outgoing_rows, join_gathered), partial(
        _select_outgoing_rows, balanced_join
    )
    return partition_plan.run(*join_strategies, rows, routes)


def to_pending_ledger_rows(feed: DataFrame) -> DataFrame:
    """Convert cleaned feed rows to pending ledger rows."""
    return feed.withColumns({"state": lit(PENDING), "copies": lit(1)})


def update_ledger(
    feed: DataFrame, ledger: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Add unconfirmed feed rows as pending and mark all rows of released VINs as released."""
    # Rows that are already released never change, so they skip the join.
    already_released = col("state").eqNullSafe(RELEASED)
    rows = union_all(
        ledger.filter(~already_released).withColumn("from_ledger", lit(True)),
        to_pending_ledger_rows(feed),
    )
    parked = col("parked")
    released = col("released")
    changes = decisions.select(
        "vin",
        in_stage("parked").alias("parked"),
        in_stage("released").alias("released"),
    ).filter(parked | released)
    updated_rows = (
        balanced_join(rows, changes, "vin", "left")
        .filter(col("from_ledger") | parked)
        .withColumn("state", when(released, RELEASED).otherwise(col("state")))
    )
    columns = (*record_columns(rows), "state", "copies")
    return union_all(updated_rows, ledger.filter(already_released)).select(*columns)


def get_affected_vins(decisions: DataFrame) -> DataFrame:
    """Return the VINs to report for the run, with their `statuses` and `consent_changed`."""
    status_conditions = {
        "Si": in_stage("delivered") | in_stage("public"),
        "No": in_stage("parked"),
        "Procesado": in_stage("released"),
        "Reenvio": in_stage("resent"),
    }
    with_statuses = decisions.select(
        "vin", labels_where(status_conditions).alias("statuses"), "consent_changed"
    )
    return with_statuses.filter(size("statuses") > 0)


def vin_statuses(decisions: DataFrame) -> DataFrame:
    """Return one row per affected `vin` and `status`."""
    return get_affected_vins(decisions).select(
        "vin", explode("statuses").alias("status")
    )


def stage_counts(decisions: DataFrame) -> DataFrame:
    """Count the rows and distinct VINs in each stage, including empty stages."""
    counts = (
        {
            "stage": stage,
            "row_count": sum_where(in_stage(stage), f"{stage}_rows"),
            "vin_count": count_if(in_stage(stage)),
        }
        for stage in STAGES
    )
    return decisions.select(explode_variants(*counts))


@dataclass(frozen=True)
class Reconciliation:
    """A run's feed with rejects flagged (`screened`), cleaned feed, ledger and VIN decisions."""

    screened: DataFrame
    feed: DataFrame
    ledger: DataFrame
    decisions: DataFrame

    @classmethod
    def of(
        cls,
        flagged_feed: DataFrame,
        ledger: DataFrame,
        tables: Tables,
        window: ReleaseWindow,
        confirmation_lookup: Lookup | None = None,
    ) -> Self:
        """Build a reconciliation from `tables`, using a `confirmations_per_vin` lookup if given."""
        vin_counts = _count_rows_per_vin(flagged_feed, ledger, tables.resend_list)
        if confirmation_lookup:
            vin_counts, confirmations = confirmation_lookup(vin_counts)
        else:
            confirmations = confirmations_per_vin(tables.deliveries, window)
        return cls(
            flagged_feed,
            get_clean_rows(flagged_feed),
            ledger,
            decide(vin_counts, confirmations),
        )

    def stored(self) -> Self:
        """Return a copy with the decisions materialized for reuse across outputs."""
        return replace(self, decisions=materialize(self.decisions))

    def next_feed(self) -> DataFrame:
        """Return the rows to send to the survey system."""
        feed_vins = self.screened.select(null_to_empty("vin").alias("vin"))
        return build_outgoing_feed(self.feed, self.ledger, self.decisions, feed_vins)

    def next_ledger(self) -> DataFrame:
        """Return the ledger with the run's changes applied."""
        return update_ledger(self.feed, self.ledger, self.decisions)
