"""Consent queries. See `vinledger.catalog` for the common arguments."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.consent import changes
from vinledger.consent.cooldown import assign_invitations
from vinledger.consent.history import build_consent_versions
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def survey_consent_update(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the consent rule to the whole feed and publish the changed VINs.

    A private buyer who accepts all four contact channels is assumed to accept the survey too.
    Returns one row per feed row and writes the changed VINs to `consent_changed_vins`.
    """
    feed_df = open_tables(spark, source).feed_rows
    changed_vins_df = Store(spark, out_dir).replace(
        "consent_changed_vins", changes.get_changed_vins(feed_df)
    )
    return changes.apply_consent_rule(feed_df, changed_vins_df)


def consent_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish each vehicle's consent history as an SCD Type 2 table.

    Returns one row per VIN and version. A new version starts when a feed row's consents
    differ from those of the VIN's previous row. The current version has a null `ended_at`.
    """
    versions_df = build_consent_versions(open_tables(spark, source).feed_rows)
    return Store(spark, out_dir).replace("consent_history", versions_df)


def consent_audit_sample(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Sample 10% of each dealer's rows changed by the consent rule for manual audit.

    The sample is deterministic for a given feed and `seed`.
    """
    return changes.draw_audit_sample(open_tables(spark, source).feed_rows, seed)


def survey_cooldown(spark: SparkSession, source: Source) -> DataFrame:
    """Limit each mobile number to one invitation per 30 days to avoid repeated surveys.

    Returns one row per private, consenting feed row with a mobile number. When `invited` is
    false, `invite_row_id` identifies the invitation whose cooldown suppressed the row.
    """
    return assign_invitations(open_tables(spark, source).feed_rows)
