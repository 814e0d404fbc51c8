"""Limit each phone number to one invitation per cooldown period.

Whether a row is invited depends on the previous invitation, so each phone's rows must be
processed in order. Each pass handles a bounded number of the earliest arrival timestamps
per phone and defers later ones outside the last invitation's cooldown to the next pass.
Most phones need only one pass, and no task ever holds all rows of a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    row_number,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from vinledger.functions.dates import MICROS_PER_DAY
from vinledger.functions.feed import is_private, mobile
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import materialize, materialize_and_count, release

# Keep below 1,000 so that Spark applies the per-phone window limit before the shuffle.
_TIMESTAMPS_PER_PASS = 500


def _last_invite(invites: Column) -> Column:
    return element_at(invites, -1)


def _apply_cooldown_pass(
    arrivals_df: DataFrame, cooldown_micros: int, times_per_pass: int
) -> DataFrame:
    """Select `invites` from each phone's earliest arrivals, setting `more` if others may remain."""

    def append_if_eligible(invites: Column, arrival: Column) -> Column:
        cooldown_elapsed = (
            arrival["micros"] - _last_invite(invites)["micros"] >= cooldown_micros
        )
        return when(cooldown_elapsed, concat(invites, array(arrival))).otherwise(
            invites
        )

    arrival_rank = row_number().over(Window.partitionBy("phone").orderBy("micros"))
    earliest_df = (
        arrivals_df.withColumn("place", arrival_rank)
        .filter(col("place") <= times_per_pass)
        .groupBy("phone")
        .agg(sort_array(collect_list(struct("micros", "row_id"))).alias("times"))
    )
    return earliest_df.select(
        "phone",
        aggregate("times", F.slice("times", 1, 1), append_if_eligible).alias("invites"),
        (size("times") == times_per_pass).alias("more"),
    )


def _compute_invites_per_phone(
    candidates_df: DataFrame, cooldown_micros: int, times_per_pass: int
) -> DataFrame:
    """Return each phone's invitations in chronological order, at most one per cooldown period."""
    arrivals_df = candidates_df.groupBy("phone", "micros").agg(
        F.min("row_id").alias("row_id")
    )
    pass_results = []
    while True:
        pass_df = _apply_cooldown_pass(arrivals_df, cooldown_micros, times_per_pass)
        materialized_df, unfinished_count = materialize_and_count(pass_df, col("more"))
        pass_results.append(materialized_df)
        if not unfinished_count:
            break
        cooldown_elapsed = (
            col("micros") - _last_invite(col("invites"))["micros"] >= cooldown_micros
        )
        eligible_df = balanced_join(
            arrivals_df, materialized_df.filter("more"), "phone"
        ).filter(cooldown_elapsed)
        remaining_df = materialize(eligible_df.select(*arrivals_df.columns))
        release(arrivals_df)
        arrivals_df = remaining_df
    release(arrivals_df)
    if len(pass_results) == 1:
        return pass_results[0]
    sorted_invites = sort_array(flatten(collect_list("invites")))
    return (
        union_all(*pass_results).groupBy("phone").agg(sorted_invites.alias("invites"))
    )


def assign_invitations(
    feed_df: DataFrame,
    cooldown_days: int = 30,
    times_per_pass: int = _TIMESTAMPS_PER_PASS,
) -> DataFrame:
    """Return `invited` and `invite_row_id` for each private, consenting row with a mobile."""
    if cooldown_days < 1:
        raise ValueError(f"the pause must last a day or more, not {cooldown_days}")
    candidates_df = (
        feed_df.filter(is_private() & (col("survey_ok") == "Y"))
        .select(
            "row_id", mobile().alias("phone"), unix_micros("arrived_at").alias("micros")
        )
        .dropna()
    )
    invites_df = _compute_invites_per_phone(
        candidates_df, cooldown_days * MICROS_PER_DAY, times_per_pass
    )
    invites_as_of_arrival = F.filter(
        "invites", lambda invite: invite["micros"] <= col("micros")
    )
    return (
        balanced_join(candidates_df, invites_df, "phone")
        .withColumn("invite_row_id", _last_invite(invites_as_of_arrival)["row_id"])
        .withColumn("invited", col("invite_row_id") == col("row_id"))
        .select("row_id", "phone", "invited", "invite_row_id")
    )
