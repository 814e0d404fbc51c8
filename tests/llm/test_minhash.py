from itertools import count

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_DOCS, documents, shingles
from vinledger.llm.minhash import MinHash

UINT64_MASK = 2**64 - 1


def mix64(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return value ^ value >> 31


def reference_fingerprint(text: str | None, minhash: MinHash) -> list[int]:
    minima, packed = {}, 0
    for shingle in shingles(text, minhash.shingle_words):
        value, bin_id = divmod(xxh64_intdigest(shingle.encode(), 42), minhash.bins)
        minima[bin_id] = min(value, minima.get(bin_id, value))
    for bin_id in range(minhash.bins):
        probes = (
            mix64(attempt * minhash.bins + bin_id) % minhash.bins for attempt in count()
        )
        source_bin = (
            bin_id
            if bin_id in minima or not minima
            else next(p for p in probes if p in minima)
        )
        low_bits = (
            mix64(minima.get(source_bin, UINT64_MASK) ^ mix64(bin_id)) % 2**minhash.bits
        )
        packed |= low_bits << bin_id * minhash.bits
    data = packed.to_bytes(minhash.bins * minhash.bits // 8, "little")
    return np.frombuffer(data, "<i8").tolist()


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    similarity_df = pairs_df.select(
        minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    )
    return np.array([similarity for (similarity,) in similarity_df.collect()])


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(2, 192, 1)])
def test_fingerprints_match_reference(spark, small_batches, minhash):
    rows = (
        documents(spark, EDGE_CASE_DOCS).select(minhash.fingerprint("text")).collect()
    )
    assert [row[0] for row in rows] == [
        reference_fingerprint(text, minhash) for _, text in EDGE_CASE_DOCS
    ]
    assert documents(spark, []).select(minhash.fingerprint("text")).collect() == []


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("length", [16, 2000])
def test_jaccard_estimate_is_unbiased_with_few_bits_and_sparse_bins(
    spark, bits, length
):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"{pair_id}-{n}" for n in range(start, start + length))

    pairs = [
        (make_text(pair_id, 0), make_text(pair_id, length // 4))
        for pair_id in range(150)
    ]
    left, right = (set(shingles(text, 5)) for text in pairs[0])
    errors = estimate_similarities(spark, MinHash(bits=bits), pairs) - len(
        left & right
    ) / len(left | right)
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_words(spark):
    equivalent = [(None, " "), ("A  b", "a\nB")]
    unrelated = [("", "word"), *((f"a{n}", f"b{n}") for n in range(200))]
    scores = estimate_similarities(spark, MinHash(), equivalent + unrelated)
    assert (
        scores[:2].tolist() == [1, 1]
        and 0 == scores[2:].min()
        and scores[2:].max() < 0.1
    )
