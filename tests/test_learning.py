"""Evaluate models on held-out rows. All names and contact details are synthetic."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    to_multiset,
    run_sql,
    sample_dir,
    write_tables,
)
from vinledger.learning import companies, linkage, queries, segments
from vinledger.sql_texts import expand_subqueries

SHARE_COLUMNS = ["unconfirmed_share", "no_survey_share", "no_phone_share"]
OUTCOMES_SQL = expand_subqueries(
    """SELECT vin, CASE WHEN arrival_day < DATE '2024-06-24'
                        THEN coalesce(loaded_at > arrived_at + INTERVAL 168 HOUR, true)
                   END AS was_late
       FROM {{first_reports}} WHERE arrival_day >= DATE '2024-06-01'"""
)
DELAYS_SQL = """
    SELECT vin, (make_timestamp(epoch_us(loaded_at))::DATE - delivered_on)::INT AS delay_days,
           loaded_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AS held_out
    FROM deliveries SEMI JOIN vehicles USING (vin)
    WHERE delivered_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY loaded_at, delivered_on) = 1"""
DEALER_FEATURES_SQL = expand_subqueries(
    """SELECT dealer, avg((NOT EXISTS (FROM deliveries d WHERE d.vin = f.vin))::INT)
                  AS unconfirmed_share,
              avg((survey_ok IS NOT DISTINCT FROM 'N')::INT) AS no_survey_share,
              avg((coalesce(phone1, '') = '')::INT) AS no_phone_share
       FROM {{coded_feed}} f WHERE dealer <> '' GROUP BY dealer HAVING count(*) >= 5"""
)


def _roc_auc(pdf: pd.DataFrame, label_col: str, score_col: str) -> float:
    labeled = pdf.dropna(subset=label_col)
    ranks = labeled[score_col].rank()[labeled[label_col].astype(bool)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labeled) - len(ranks))


def test_company_classifier_meets_auc_threshold_and_saved_model_scores_new_names(
    spark, store
):
    scored = queries.learn_company_buyers(
        spark, sample_dir("sf0.01"), store.root
    ).toPandas()
    assert scored.buyer_id.is_unique and len(scored) == 6_000
    assert scored.company_score.between(0, 1).all()
    assert _roc_auc(scored, "is_company", "company_score") >= 0.9

    names_df = spark.sql(
        """VALUES (1, 'TALLERES ÑANDÚ E.U.', NULL), (2, 'talleres ñandú e.u.', NULL),
                  (3, 'ANA', 'PAZ SOL') AS names (id, first_name, surname)"""
    )
    scores = dict(
        companies.score(companies.build_name_examples(names_df), store).collect()
    )
    assert scores[1] == scores[2] > 0.5 > scores[3]


def test_company_score_has_no_label_leakage(spark, tmp_path):
    rng = random.Random(1)
    buyers = [
        {
            "buyer_id": buyer_id,
            "first_name": f"N{buyer_id // 2}",
            "person_type": person_type,
        }
        for pair in range(300)
        for person_type in [rng.choice([1, 2])]
        for buyer_id in (2 * pair, 2 * pair + 1)
    ]
    scored = queries.learn_company_buyers(
        spark, write_tables(tmp_path, buyers=buyers)
    ).toPandas()
    assert _roc_auc(scored, "is_company", "company_score") < 0.6


def test_late_confirmation_model_meets_auc_threshold(spark):
    data_dir = sample_dir("sf0.01")
    scored_df = queries.learn_late_confirmation(spark, data_dir)
    assert_same_rows(scored_df.drop("late_score"), run_sql(OUTCOMES_SQL, data_dir))
    assert _roc_auc(scored_df.toPandas(), "was_late", "late_score") >= 0.7


def test_late_confirmation_model_has_no_temporal_leakage(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["deliveries"] = [
        row for row in tables["deliveries"] if row["loaded_at"] < at(0)
    ]
    full_df = queries.learn_late_confirmation(spark, awkward_dir)
    pre_cutoff_df = queries.learn_late_confirmation(
        spark, write_tables(tmp_path, **tables)
    )

    assert_same_rows(full_df.drop("late_score"), run_sql(OUTCOMES_SQL, awkward_dir))
    scores = dict(full_df.drop("was_late").collect())
    assert scores and scores == pytest.approx(
        dict(pre_cutoff_df.drop("was_late").collect())
    )


def test_load_delay_model_outperforms_median_baseline(spark):
    data_dir = sample_dir("sf0.01")
    predictions_df = queries.learn_load_delay(spark, data_dir)
    held_out = run_sql(
        f"SELECT vin, delay_days FROM ({DELAYS_SQL}) WHERE held_out", data_dir
    )
    assert_same_rows(predictions_df.drop("predicted_days"), held_out)

    results = predictions_df.toPandas()
    delays = run_sql(DELAYS_SQL, data_dir).to_pandas()
    baseline_mae = (
        (results.delay_days - delays.delay_days[~delays.held_out].median()).abs().mean()
    )
    assert (
        results.delay_days - results.predicted_days
    ).abs().mean() <= 0.9 * baseline_mae


def test_models_handle_empty_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_rows=[{"row_id": 1, "arrived_at": at(1), "vin": "A"}],
        deliveries=[{"vin": "A", "delivered_on": date(2024, 6, 9), "loaded_at": at(2)}],
        vehicles=[{"vin": "A"}],
        buyers=[{"buyer_id": 1}],
    )
    [delay] = queries.learn_load_delay(spark, data_dir).collect()
    assert delay.delay_days == -6 and math.isfinite(delay.predicted_days)
    [vin] = queries.learn_late_confirmation(spark, data_dir).collect()
    assert vin.was_late is False and 0 <= vin.late_score <= 1
    [buyer] = queries.learn_company_buyers(spark, data_dir).collect()
    assert buyer.is_company is None and 0 <= buyer.company_score <= 1
    assert queries.learn_dealer_segments(spark, data_dir).isEmpty()
    [record] = queries.learn_buyer_match(spark, data_dir).collect()
    assert (record.buyer_id, record.registrations) == (1, 1)


def test_dealers_are_assigned_to_nearest_centroid(spark):
    data_dir = sample_dir("sf0.01")
    result_df = queries.learn_dealer_segments(spark, data_dir)
    assert_same_rows(result_df.drop("segment"), run_sql(DEALER_FEATURES_SQL, data_dir))

    dealers = result_df.toPandas()
    points = dealers[SHARE_COLUMNS].to_numpy()
    centroids = dealers.groupby("segment")[SHARE_COLUMNS].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), dealers.segment]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [1, 2, 4])
def test_segment_count_matches_distinct_feature_vector_count(spark, different):
    shares = (f"least(id, {different - 1}) / 10 AS {share}" for share in SHARE_COLUMNS)
    features_df = spark.range(40).selectExpr("string(id) AS dealer", *shares)
    assert (
        len(to_multiset(segments.segment_dealers(features_df), "segment")) == different
    )


def _generate_registrations(num_people: int) -> tuple[list[dict], dict[int, int]]:
    """Return synthetic buyer rows and a ground-truth mapping from buyer ID to person ID.

    About 20% of people have duplicate registrations with a typo and changed details.
    """
    rng = random.Random(7)

    def generate_word() -> str:
        return "".join(
            rng.choice("BDFGLMNRSTV") + rng.choice("AEIOU") for _ in range(3)
        )

    def generate_identifiers() -> dict:
        return {
            "doc_number": str(rng.randrange(10**9)),
            "mobile": str(rng.randrange(39 * 10**8, 40 * 10**8)),
            "email": f"{generate_word()}{rng.randrange(999)}@mail.test",
        }

    first_names = [generate_word() for _ in range(60)]
    surnames = [generate_word() for _ in range(300)]
    buyers, true_clusters = [], {}
    for person_id in range(num_people):
        row = {
            "first_name": rng.choice(first_names),
            "surname": rng.choice(surnames),
            "doc_type": "CC",
            "city_code": str(rng.randrange(20)),
            **generate_identifiers(),
        }
        if person_id % 10 == 1:
            row["mobile"] = buyers[-1]["mobile"]
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            true_clusters[len(buyers)] = person_id
            buyers.append({**row, "buyer_id": len(buyers)})
            field, new_value = rng.choice(list(generate_identifiers().items()))
            row = {
                **row,
                "surname": row["surname"][:-1] + rng.choice("AEH"),
                field: new_value,
            }
    for row in buyers[::3]:
        row["email"] = "none@mail.test"
    return buyers, true_clusters


def _within_cluster_pairs(clusters: dict[int, int]) -> set[tuple[int, int]]:
    members = pd.Series(list(clusters)).groupby(list(clusters.values()))
    return {pair for _, ids in members for pair in combinations(sorted(ids), 2)}


def test_buyer_match_merges_duplicates_but_not_people_sharing_phone_or_name(
    spark, store, tmp_path
):
    buyers, true_clusters = _generate_registrations(3_000)
    ana = {"doc_number": "1", "doc_type": "CC", "surname": "PAZ SOL", "city_code": "1"}
    buyers += [
        {
            **ana,
            "buyer_id": -3,
            "first_name": "ANA",
            "phone": "391 000 0001",
            "consent": 0,
        },
        {
            **ana,
            "buyer_id": -2,
            "first_name": "POR DEFINIR",
            "email": "Ana@x.test",
            "consent": 1,
        },
        {**ana, "buyer_id": -1, "first_name": "POR DEFINIR", "email": "none@mail.test"},
    ]
    true_clusters |= dict.fromkeys([-3, -2, -1], -1)
    merged_df = queries.learn_buyer_match(
        spark, write_tables(tmp_path, buyers=buyers), store.root
    )

    clusters = dict(
        store.read("buyer_clusters", "buyer_id BIGINT, cluster_id BIGINT").collect()
    )
    predicted_pairs = _within_cluster_pairs(clusters)
    true_pairs = _within_cluster_pairs(true_clusters)
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)

    assert to_multiset(merged_df, "buyer_id", "registrations") == Counter(
        Counter(clusters.values()).items()
    )
    golden_record = to_multiset(
        merged_df.where("buyer_id = -3"),
        "first_name",
        "email",
        "mobile",
        "consent_text",
    )
    assert golden_record == Counter([("ANA", "ana@x.test", "3910000001", "N")])


def test_buyer_match_keeps_frequent_buyer_contacts_and_drops_placeholder_email(
    spark, tmp_path
):
    buyers, _ = _generate_registrations(1_000)
    contacts_by_count = {
        count: (f"{count}@x.test", f"3910000{count:03d}") for count in (21, 200)
    }
    for count, (email, mobile) in contacts_by_count.items():
        row = {
            **buyers[count],
            "doc_number": str(count),
            "email": email,
            "mobile": mobile,
        }
        buyers += [{**row, "buyer_id": len(buyers) + i} for i in range(count)]

    records = queries.learn_buyer_match(
        spark, write_tables(tmp_path, buyers=buyers)
    ).collect()
    actual = {row.registrations: (row.email, row.mobile) for row in records}
    assert {count: actual[count] for count in contacts_by_count} == contacts_by_count
    assert "none@mail.test" not in {row.email for row in records}


def test_buyer_match_merges_many_registrations_by_name_and_phone(spark, tmp_path):
    buyers, _ = _generate_registrations(1_000)
    frequent_buyers = {
        "1000030": (30, "ROSALINDA", True),
        "1000025": (25, "EVARISTO", False),
    }
    for phone, (count, name, has_document) in frequent_buyers.items():
        row = {
            "first_name": name,
            "surname": "QUIJOZ",
            "phone": phone,
            "city_code": "1",
        }
        for i in range(count):
            doc_number = str(i + 10) * 4 if has_document else None
            buyers.append({**row, "buyer_id": len(buyers), "doc_number": doc_number})

    merged_df = queries.learn_buyer_match(spark, write_tables(tmp_path, buyers=buyers))
    actual = to_multiset(
        merged_df.where("surname = 'QUIJOZ'"), "landline", "registrations"
    )
    assert actual == Counter([("1000030", 30), ("1000025", 25)])


def test_shared_contact_is_discounted_only_for_dissimilar_names_and_kept_for_blocking(
    spark, tmp_path
):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    contacts = [(f"QUIJO{letter}ANDO", "1000001") for letter in letters]
    contacts += [(None, "1000002")] * 26
    contacts += [(letter * 9, "1000003") for letter in letters + "Z"]
    rows = [
        {"buyer_id": n, "surname": s, "phone": phone}
        for n, (s, phone) in enumerate(contacts)
    ]
    buyers_df = spark.read.parquet(
        f"{write_tables(tmp_path, buyers=rows)}/buyers.parquet"
    )

    attributes_df = spark.createDataFrame(
        linkage.build_match_attributes(buyers_df).toArrow()
    )
    assert to_multiset(attributes_df.where("numbers IS NOT NULL"), "phone") == Counter(
        {("1000001",): 26}
    )
    assert (len(rows) - 2, len(rows) - 1) in to_multiset(
        linkage.generate_candidate_pairs(attributes_df), "a", "b"
    )


def test_buyer_match_breaks_value_frequency_ties_by_latest_registration(
    spark, tmp_path
):
    buyers, _ = _generate_registrations(300)
    buyers += [
        {**buyers[1], "buyer_id": -n, "doc_number": "1", "email": f"{n}@x"}
        for n in (1, 2)
    ]
    buyers[1] = {"buyer_id": 1}
    registrations = [
        {"buyer_id": -n, "registered_at": at(day)}
        for n, day in [(1, 5), (2, 0), (2, 9)]
    ]
    data_dir = write_tables(tmp_path, buyers=buyers, buyer_registrations=registrations)
    merged_df = queries.learn_buyer_match(spark, data_dir).where("buyer_id = -2")
    assert to_multiset(merged_df, "registrations", "email") == Counter([(2, "2@x")])


def test_audit_compares_clusters_with_latest_review_per_pair(spark, store, tmp_path):
    clusters_df = spark.range(6).selectExpr("id AS buyer_id", "id DIV 2 AS cluster_id")
    store.replace("buyer_clusters", clusters_df)
    reviews = [(0, 1, False), (1, 0, True), (0, 1, None), (2, 3, False), (3, 4, True)]
    reviews += [(0, 5, False), (5, 5, True), (5, 99, True)]
    rows = (
        {
            "buyer_id": left_id,
            "other_buyer_id": right_id,
            "same_buyer": is_match,
            "reviewed_at": at(day),
        }
        for day, (left_id, right_id, is_match) in enumerate(reviews)
    )
    audit_df = queries.buyer_match_audit(
        spark, write_tables(tmp_path, buyer_reviews=rows), store.root
    )
    assert sorted(audit_df.collect()) == [
        (0, 1, True, "rightly_merged"),
        (0, 5, False, "rightly_apart"),
        (2, 3, False, "wrongly_merged"),
        (3, 4, True, "missed"),
    ]
