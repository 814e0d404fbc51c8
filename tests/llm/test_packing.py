from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    unpack_token_ids,
    documents,
    generate_prose,
    load_sample_texts,
    token_ids,
)
from tests.support import sample_dir
from vinledger.llm import packing
from vinledger.llm.packing import file_order, pack_sequences
from vinledger.llm.queries import packed_pieces


def reference_segments(rows: list[tuple], size: int) -> list[tuple]:
    """Pack documents sequentially and return (sequence ID, boundary record, token IDs) per segment."""
    segments, position = [], 0
    for doc_id, text in rows:
        ids, start = token_ids(text, 1), 0
        while chunk := ids[start : start + size - position % size]:
            segments.append(
                (
                    position // size,
                    (doc_id, start, len(chunk), len(ids), position % size),
                    chunk,
                )
            )
            start = start + len(chunk)
            position = position + len(chunk)
    return segments


def extract_segments(sequences: list) -> list[tuple]:
    return [
        (
            row.sequence_id,
            segment,
            unpack_token_ids(row.ids)[segment.offset :][: segment.length],
        )
        for row in sorted(sequences)
        for segment in row.pieces
    ]


@pytest.mark.parametrize("size", [7, 2048, 200_000])
def test_splits_concatenated_tokens_into_fixed_size_sequences(
    spark, vocabulary, small_batches, size
):
    rows = [*EDGE_CASE_DOCS, *((100 + n, generate_prose(n, 5 * n)) for n in range(40))]
    sequences = pack_sequences(documents(spark, rows), vocabulary, 1, size).collect()
    assert extract_segments(sequences) == reference_segments(rows, size)
    assert all(len(unpack_token_ids(row.ids)) == size for row in sorted(sequences)[:-1])


@pytest.mark.parametrize(
    "count, expected",
    [(0, []), (4, [[1] * 4]), (5, [[1] * 5 + [9] * 3]), (8, [[1] * 8])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, count, expected
):
    docs = documents(spark, [(n, "") for n in range(count)])
    sequences = pack_sequences(docs, vocabulary, 1, size=8, pad_id=9).collect()
    assert [unpack_token_ids(row.ids) for row in sequences] == expected


def test_preserves_write_order_across_file_splits(
    spark, vocabulary, tmp_path, configure
):
    rows = [(n, generate_prose(n, n)) for n in range(400)]
    sorted_df = (
        documents(spark, rows)
        .repartitionByRange(6, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_df.write.option("maxRecordsPerFile", 30).parquet(str(tmp_path / "docs"))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    sequences = pack_sequences(docs, vocabulary, 1, order=file_order()).collect()
    assert extract_segments(sequences) == reference_segments(rows, 2048)


def test_no_sequences_are_lost_when_batch_boundaries_change_between_reads(
    spark, vocabulary, monkeypatch
):
    original_cut = packing._cut

    # File splits depend on the core count, which can change between reads if an executor is lost.
    def cut_with_rebatching(size, stored_type, complete, batches):
        single_rows = (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        )
        return original_cut(
            size, stored_type, complete, single_rows if complete else batches
        )

    monkeypatch.setattr(packing, "_cut", cut_with_rebatching)
    rows = [(n, generate_prose(n, n)) for n in range(90)]
    sequences = pack_sequences(documents(spark, rows), vocabulary, 1, size=16).collect()
    assert extract_segments(sequences) == reference_segments(rows, 16)


def test_segments_cover_each_sample_token_exactly_once(spark):
    tokens_by_doc = {
        i: token_ids(text, 1)
        for i, text in load_sample_texts(sample_dir("sf0.001")).items()
    }
    segments = packed_pieces(spark, sample_dir("sf0.001")).collect()
    covered = dict.fromkeys(tokens_by_doc, 0)
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        doc_tokens = tokens_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert (segment.start, segment.doc_tokens) == (
            covered[segment.doc_id],
            len(doc_tokens),
        )
        assert segment.ids_crc32 == crc32(
            np.array(doc_tokens[segment.start :][: segment.length], "<u4")
        )
        covered[segment.doc_id] += segment.length
        position += segment.length
    assert covered == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
