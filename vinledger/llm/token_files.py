"""Store a corpus as binary files of token ids with random access.

    <folder>/shards/*.planes   consecutive chunks, each with one frame per plane (see `planes`)
    <folder>/index/            Parquet, with one row per shard

Every chunk except a shard's last holds `chunk_ids` ids. A shard's index row has its `first_token`
offset in the corpus, the `frame_offsets` that locate each chunk, and its `doc_ids` and `doc_tokens`.

Each task attempt writes to unique file names. Spark commits the index last, and it lists only
files from successful attempts, so losing an executor at worst leaves orphan files.
The folder may be on any file system that pyarrow supports.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from vinledger.functions.text import null_to_empty
from vinledger.llm.arrays import lengths_to_offsets, iter_batch_slices, to_binaries
from vinledger.llm.planes import PlaneCodec
from vinledger.llm.prefix_sums import with_partition_offsets
from vinledger.llm.texts import iter_text_batches
from vinledger.llm.tokenizing import ID_TYPE, BATCH_BYTES, Encoder, Vocabulary
from vinledger.sources.filesystem import FileSystem
from vinledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
# A tokenized batch: document ids, flattened token ids and the token count per document.
Encoded = tuple[pa.Array, np.ndarray, np.ndarray]

_MAX_SHARD_DOCUMENTS = 100_000
_IDS_PER_BATCH = 1 << 21

_SHARD_SCHEMA = (
    "file STRING, first_token BIGINT, n_tokens BIGINT, id_bytes BIGINT, plane_bits BIGINT, "
    "chunk_ids BIGINT, frame_offsets ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class Layout:
    """File layout: bits per plane (1 or 8), ids per chunk and the shard rollover threshold in ids."""

    plane_bits: int = 8
    chunk_ids: int = 1 << 17
    shard_ids: int = 1 << 26


def _resolve_shard_path(folder_uri: str, file_name: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shard's file system and path from its folder's fully qualified Hadoop URI."""
    address = urlsplit(folder_uri)
    if address.scheme == "file":
        return (
            fs.LocalFileSystem(),
            f"{folder_uri.removeprefix('file:')}/shards/{file_name}",
        )
    scheme = "s3" if address.scheme == "s3a" else address.scheme
    return fs.FileSystem.from_uri(
        f"{address._replace(scheme=scheme).geturl()}/shards/{file_name}"
    )


def _write_shard(
    sink: pa.NativeFile, encoded: Iterable[Encoded], layout: Layout, codec: PlaneCodec
) -> dict:
    """Write documents until the shard is full or the input ends, and return its index metadata."""
    offsets, doc_ids, doc_tokens = [0], [], []
    buffer, token_count = np.zeros(0, np.uint8), 0

    def write_chunk(ids: np.ndarray) -> None:
        for frame in codec.compress(ids):
            offsets.append(offsets[-1] + sink.write(frame))

    for batch_doc_ids, tokens, lengths in encoded:
        doc_ids += batch_doc_ids.to_pylist()
        doc_tokens += lengths.tolist()
        buffer = np.concatenate([buffer, tokens])
        token_count = token_count + len(tokens)
        while len(buffer) >= layout.chunk_ids:
            write_chunk(buffer[: layout.chunk_ids])
            buffer = buffer[layout.chunk_ids :]
        if token_count >= layout.shard_ids or len(doc_ids) >= _MAX_SHARD_DOCUMENTS:
            break
    if len(buffer):
        write_chunk(buffer)
    return {
        "n_tokens": [token_count],
        "id_bytes": [codec.id_bytes],
        "plane_bits": [codec.plane_bits],
        "chunk_ids": [layout.chunk_ids],
        "frame_offsets": [offsets],
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_tokens": [doc_tokens],
    }


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Range-sort `doc_id` and `text`, with tiebreakers that let duplicate rows span partitions."""
    keyed = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        xxhash64(null_to_empty("text")).alias("version"),
        spark_partition_id().alias("origin"),
    )
    return keyed.orderBy(asc_nulls_last("doc_id"), "version", "origin").select(
        "doc_id", "text"
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    layout: Layout = Layout(),
) -> None:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order.

    `folder` must be shared by all executors and must not contain an index. A null or empty text
    produces only the end id, and a long text can span chunks. Null ids sort last, ties are broken
    by a hash of the text, and duplicate rows are all written. Rows that share an id are still
    distributed across tasks. Other columns are ignored. Empty input produces an empty index.
    """
    hadoop_fs = FileSystem(docs.sparkSession, folder)
    if hadoop_fs.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder}/index")
    hadoop_fs.make_folder(f"{folder}/shards")
    folder_uri = hadoop_fs.address(folder)
    codec = PlaneCodec(vocabulary.narrowest_type(end_id).itemsize, layout.plane_bits)

    def write_partition(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary, end_id)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        encoded = (
            (batch["doc_id"][rows], *encoder.encode(texts))
            for batch in batches
            for rows, texts in iter_text_batches(
                batch["text"], min(BATCH_BYTES, layout.shard_ids)
            )
        )
        for shard_number, first_batch in enumerate(encoded):
            file_name = f"{partition_id:07d}-{shard_number:04d}-{uuid4().hex}.planes"
            arrow_fs, path = _resolve_shard_path(folder_uri, file_name)
            with arrow_fs.open_output_stream(path) as sink:
                shard = _write_shard(sink, chain([first_batch], encoded), layout, codec)
            location = {
                "partition": [partition_id],
                "file": [file_name],
                "first_token": [token_offset],
            }
            yield pa.record_batch(location | shard)
            token_offset += shard["n_tokens"][0]

    written = _sort_documents(docs).mapInArrow(
        write_partition, f"partition BIGINT, {_SHARD_SCHEMA}"
    )
    shards = materialize(written)

    with_offsets = with_partition_offsets(shards, "partition", col("n_tokens"))
    index = with_offsets.withColumn(
        "first_token", col("partition_offset") + col("first_token")
    )
    index.drop("partition", "partition_offset").write.parquet(f"{folder}/index")


def read_ids(source: pa.NativeFile, shard: dict, start: int, stop: int) -> np.ndarray:
    """Read the token ids at positions [start, stop) of an open shard, given its index row.

    Only chunks that overlap the range are read.
    """
    codec = PlaneCodec(shard["id_bytes"], shard["plane_bits"])
    chunk_size = shard["chunk_ids"]
    decoded_chunks = [np.zeros(0, ID_TYPE)]
    for chunk in range(start // chunk_size, -(-stop // chunk_size)):
        offsets = shard["frame_offsets"][
            chunk * codec.planes : (chunk + 1) * codec.planes + 1
        ]
        data = source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = [
            data[low - offsets[0] : high - offsets[0]]
            for low, high in pairwise(offsets)
        ]
        decoded_chunks.append(
            codec.decompress(
                frames, min(chunk_size, shard["n_tokens"] - chunk * chunk_size)
            )
        )
    return np.concatenate(decoded_chunks)[start % chunk_size :][: stop - start]


def _read_shards(address: str, batches: Batches) -> Batches:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        lengths = np.array(shard["doc_tokens"])
        offsets = lengths_to_offsets(lengths)
        arrow_fs, path = _resolve_shard_path(address, shard["file"])
        with arrow_fs.open_input_file(path) as source:
            for rows in iter_batch_slices(lengths, _IDS_PER_BATCH):
                ids = read_ids(source, shard, offsets[rows.start], offsets[rows.stop])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"][rows], pa.int64()),
                        "start": shard["first_token"] + offsets[rows],
                        "ids": to_binaries(ids, lengths_to_offsets(lengths[rows])),
                    }
                )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the token files in `folder`."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus and `ids` (little-endian uint32)."""
    index = read_index(spark, folder)
    read_partition = partial(_read_shards, FileSystem(spark, folder).address(folder))
    by_shard = index.repartitionByRange(max(index.count(), 1), "first_token")
    return by_shard.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, ids BINARY"
    )
