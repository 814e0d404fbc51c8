import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    by_id,
    run_corpus_sql,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows, to_multiset, sample_dir
from vinledger.llm import documents as document_keys
from vinledger.llm.documents import expand_group_rows
from vinledger.llm.exact_dedup import (
    Polynomial,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    polynomial_fingerprints,
)
from vinledger.llm.queries import exact_duplicates
from vinledger.sql_texts import load_sql

LONG_TEXT = generate_prose(1, 20_000)
ROWS = [
    *EDGE_CASE_DOCS,
    (20, LONG_TEXT),
    (21, LONG_TEXT.replace(" ", " \t\r\n ")),
    (22, LONG_TEXT[:-1] + "?"),
    (23, " One"),
    (24, "one"),
    (25, "\n"),
    (26, "One\x00"),
]


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_dedup_decisions(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=by_id):
        groups[normalize_whitespace(text)].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def decisions(spark, rows: list[tuple], polynomial: Polynomial) -> Counter:
    groups = find_exact_duplicate_groups(documents(spark, rows), polynomial)
    return to_multiset(
        expand_group_rows(groups).select("doc_id", "keep_id", "group_size", "kept")
    )


@pytest.mark.parametrize("chunk_bytes", [37, 1 << 16])
def test_chunked_polynomial_hash_matches_full_text_hash(spark, chunk_bytes):
    polynomial = Polynomial(chunk_bytes=chunk_bytes)
    expected = Counter()
    for doc_id, text in set(ROWS):
        text_hash = 0
        data = normalize_whitespace(text).encode()
        for byte in reversed(data):
            text_hash = (text_hash * polynomial.base + byte) % polynomial.modulus
        expected[doc_id, len(data), text_hash] += 1
    fingerprints = polynomial_fingerprints(documents(spark, ROWS), polynomial)
    assert (
        to_multiset(fingerprints.select("document.doc_id", "fingerprint.*")) == expected
    )


@pytest.mark.parametrize("rows", [ROWS, []])
def test_duplicate_groups_match_reference(spark, rows):
    assert decisions(spark, rows, Polynomial()) == reference_dedup_decisions(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    # With base 1, all permutations of the same bytes collide.
    rows = list(
        enumerate(["same start " + suffix for suffix in ("abc", "bca", "cab")] * 3)
    )
    assert decisions(
        spark, rows, Polynomial(base=1, chunk_bytes=4)
    ) == reference_dedup_decisions(rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_row_per_group_with_all_columns(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(document_keys, "_MAX_BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    expected = [
        (i, *CONFLICTING_COLUMNS)
        for i, _, _, is_kept in reference_dedup_decisions(ROWS).elements()
        if is_kept
    ]
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", *CONFLICTING_COLUMNS) == Counter(
        expected
    )


def test_matches_reference_sql_on_sample_data(spark):
    expected = run_corpus_sql(load_sql("exact_duplicates"), sample_dir("sf0.01"))
    assert_same_rows(exact_duplicates(spark, sample_dir("sf0.01")), expected)
