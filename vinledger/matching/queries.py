"""Matching queries. See `vinledger.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.matching.buyers import find_duplicate_pairs, cluster_by_identity
from vinledger.matching.chains import find_nearest_addresses
from vinledger.matching.vins import fuzzy_match_confirmations
from vinledger.sources.tables import Source, open_tables


def vin_near_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find confirmations that pending VINs fail to match because of a one-character typo.

    Returns one row per pair of an unconfirmed feed or ledger VIN and a confirmed VIN within
    edit distance 1, ignoring case and punctuation. The search is exhaustive.
    """
    tables = open_tables(spark, source)
    return fuzzy_match_confirmations(tables.feed_rows, tables.ledger, tables.deliveries)


def buyer_duplicate_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """List likely duplicate registrations for review.

    Returns one row per pair of buyers with the same city and landline whose names are within
    edit distance 2, ignoring case, accents and punctuation.
    """
    return find_duplicate_pairs(open_tables(spark, source).buyers)


def buyer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster registrations that are linked by a shared document, address or mobile number.

    Returns one row per registration; `cluster_id` is the smallest buyer ID in its
    connected component.
    """
    return cluster_by_identity(open_tables(spark, source).buyers)


def end_buyer_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find a fallback contact for buyers with no email among their vehicles' end buyers.

    Returns one row per such buyer, with the nearest end buyer who has an email address, or
    nulls if no chain of deals leads to one.
    """
    tables = open_tables(spark, source)
    return find_nearest_addresses(tables.vehicles, tables.buyers, tables.company_deals)
