from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.support import (
    EDGE_CASE_DOCS,
    unpack_token_ids,
    by_id,
    documents,
    generate_prose,
    load_sample_texts,
    token_ids,
)
from tests.support import sample_dir
from vinledger.llm.planes import PlaneCodec
from vinledger.llm.queries import token_file_contents
from vinledger.llm.token_files import (
    Layout,
    read_ids,
    read_index,
    read_token_files,
    write_token_files,
)


def reference_contents(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(rows, key=by_id)
    ids = [token_ids(text, 2) for _, text in sorted_rows]
    return list(
        zip(
            (doc_id for doc_id, _ in sorted_rows),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [1, 8, 1001])
def test_plane_codec_round_trips_token_ids(id_bytes, plane_bits, count):
    codec = PlaneCodec(id_bytes, plane_bits)
    ids = np.random.default_rng(1).integers(0, 256**id_bytes, count)
    frames = codec.compress(ids)
    assert len(frames) == codec.planes
    assert codec.decompress(frames, count).tolist() == ids.tolist()


def test_each_plane_stores_one_byte_or_bit_per_token():
    ids = np.array([0x0102, 0x0305])
    assert list(map(zstandard.decompress, PlaneCodec(2, 8).compress(ids))) == [
        b"\2\5",
        b"\1\3",
    ]
    bit0_plane, bit1_plane, *_ = map(
        zstandard.decompress, PlaneCodec(2, 1).compress(ids)
    )
    assert (bit0_plane[0], bit1_plane[0]) == (0b01_000000, 0b10_000000)


@pytest.mark.parametrize("layout", [Layout(8, 64, 500), Layout(1, 1001, 10**6)])
def test_edge_case_documents_round_trip_in_order(
    spark, vocabulary, tmp_path, small_batches, layout
):
    rows = [*EDGE_CASE_DOCS, *((200 - n, generate_prose(n, 5 * n)) for n in range(40))]
    output_dir = tmp_path / "a folder 100%"
    write_token_files(documents(spark, rows), str(output_dir), vocabulary, 2, layout)
    # Simulate a partial shard left by a task whose executor was lost.
    (output_dir / "shards" / "0000000-0000-lost.planes").write_bytes(b"half a frame")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, row.start, unpack_token_ids(row.ids)) for row in actual
    ] == reference_contents(rows)


def test_index_supports_range_reads_and_corruption_affects_only_one_chunk(
    spark, vocabulary, tmp_path
):
    text = generate_prose(1, 500)
    write_token_files(
        documents(spark, [(1, text)]), str(tmp_path), vocabulary, 2, Layout(8, 100)
    )
    [shard] = read_index(spark, str(tmp_path)).toArrow().to_pylist()
    # Flip one bit to corrupt the first chunk.
    data = bytearray((tmp_path / "shards" / shard["file"]).read_bytes())
    data[40] ^= 1
    reader = pa.BufferReader(data)
    ids = token_ids(text, 2)
    for start, stop in [(100, 200), (150, 151), (199, 601), (700, len(ids))]:
        assert read_ids(reader, shard, start, stop).tolist() == ids[start:stop]
    with pytest.raises(zstandard.ZstdError):
        read_ids(reader, shard, 99, 101)


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, EDGE_CASE_DOCS), str(tmp_path), vocabulary, 2
        )


def test_sample_round_trips_using_under_two_bytes_per_token(spark, tmp_path):
    contents = reference_contents(
        list(load_sample_texts(sample_dir("sf0.001")).items())
    )
    expected = [
        (i, start, len(ids), crc32(np.array(ids, "<u4"))) for i, start, ids in contents
    ]
    rows = token_file_contents(
        spark, sample_dir("sf0.001"), tmp_path.as_uri()
    ).collect()
    assert sorted(rows) == expected
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("shards/*"))
    assert total_bytes < 1.6 * sum(row.n_tokens for row in rows)
