"""Pack sequences by concatenating all token ids and splitting the stream into fixed-size windows.

The first pass encodes each partition and materializes its ids, one row per *bundle* of adjacent
documents. Prefix sums over the partition totals give the second pass each bundle's global offset,
so it can split bundles into windows locally. Only the few windows that cross a bundle boundary
are shuffled. These depend only on the materialized rows, so the result is unaffected if Spark
splits the files differently between reads, as it does after losing an executor.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    flatten,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    lpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from vinledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_batch_slices,
    concat_ranges,
    runs,
    to_binaries,
    to_bytes,
    to_lists,
)
from vinledger.llm.prefix_sums import with_partition_offsets
from vinledger.llm.texts import iter_text_batches
from vinledger.llm.tokenizing import ID_TYPE, BATCH_BYTES, Encoder, Vocabulary
from vinledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_WINDOWS_PER_BUNDLE = 64
# Keep row groups small: bundles are wide rows, and Spark would read a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}

_BUNDLE_SCHEMA = (
    "partition STRING, before BIGINT, n_tokens BIGINT, "
    "doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, ids BINARY"
)
_PIECE_FIELDS = (
    "doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT"
)
_WINDOW_SCHEMA = (
    f"sequence_id BIGINT, ids BINARY, pieces ARRAY<STRUCT<{_PIECE_FIELDS}>>"
)


def _zero_pad(number: Column) -> Column:
    return lpad(number.cast("string"), 16, "0")


def partition_order() -> Column:
    """Return a sort key that preserves the DataFrame's partition order."""
    return _zero_pad(spark_partition_id())


def file_order() -> Column:
    """Return a sort key that preserves file order, regardless of which tasks read the files."""
    file_name = input_file_name()
    split_start = _zero_pad(input_file_block_start())
    return concat(
        _zero_pad(length(file_name)), file_name, split_start, partition_order()
    )


def _encode(
    vocabulary: Vocabulary, end_id: int, bundle_ids: int, batches: Batches
) -> Batches:
    encoder = Encoder(vocabulary, end_id)
    token_counts = Counter()
    for batch in batches:
        for run in runs(batch["partition"].dictionary_encode().indices.to_numpy()):
            docs = batch[run]
            partition = batch["partition"][run.start].as_py()
            for rows, texts in iter_text_batches(docs["text"], BATCH_BYTES):
                ids, lengths = encoder.encode(texts)
                boundaries = np.array(
                    [
                        0,
                        *(
                            bundle.stop
                            for bundle in iter_batch_slices(lengths, bundle_ids)
                        ),
                    ]
                )
                offsets = lengths_to_offsets(lengths)[boundaries]
                yield pa.record_batch(
                    {
                        "partition": pa.repeat(partition, len(boundaries) - 1),
                        "before": token_counts[partition] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "doc_ids": to_lists(docs["doc_id"][rows], boundaries),
                        "doc_tokens": to_lists(lengths, boundaries),
                        "ids": to_binaries(ids, offsets),
                    }
                )
                token_counts[partition] += len(ids)


def _split_into_windows(
    bundle: pa.StructScalar, size: int, stored_type: np.dtype
) -> pa.RecordBatch:
    """Split one bundle into windows. The first and last may be incomplete."""
    doc_lengths = bundle["doc_tokens"].values.to_numpy()
    doc_ends = bundle["begin"].as_py() + np.cumsum(doc_lengths)
    doc_starts = doc_ends - doc_lengths
    windows_per_doc = (doc_ends - 1) // size - doc_starts // size + 1
    doc_idx = lengths_to_parent_indices(windows_per_doc)
    window_idx = concat_ranges(doc_starts // size, windows_per_doc)
    starts = np.maximum(doc_starts[doc_idx], window_idx * size)
    ends = np.minimum(doc_ends[doc_idx], (window_idx + 1) * size)
    pieces = {
        "doc_id": bundle["doc_ids"].values.take(doc_idx),
        "start": starts - doc_starts[doc_idx],
        "length": ends - starts,
        "doc_tokens": doc_lengths[doc_idx],
        "offset": starts % size,
    }

    sequence_ids, first_piece = np.unique(window_idx, return_index=True)
    ids = np.frombuffer(bundle["ids"].as_buffer(), stored_type).astype(ID_TYPE)
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "ids": to_binaries(
                ids, np.append(starts[first_piece], doc_ends[-1]) - doc_starts[0]
            ),
            "pieces": to_lists(
                pa.record_batch(pieces).to_struct_array(),
                np.append(first_piece, len(doc_idx)),
            ),
        }
    )


def _cut(size: int, stored_type: np.dtype, complete: bool, batches: Batches) -> Batches:
    """Yield each bundle's full windows if `complete`, otherwise the fragments at its boundaries."""
    for batch in batches:
        for bundle in batch.to_struct_array():
            windows = _split_into_windows(bundle, size, stored_type)
            is_full = np.diff(to_bytes(windows["ids"])[1]) == size * ID_TYPE.itemsize
            yield windows.filter(is_full == complete)


def _join_fragments(fragments: DataFrame, size: int, pad_id: int) -> DataFrame:
    fragment = struct(col("pieces")[0]["offset"], "ids", "pieces")
    sorted_fragments = sort_array(collect_list(fragment))
    merged = fragments.groupBy("sequence_id").agg(
        aggregate(
            sorted_fragments["ids"], lit(b""), lambda acc, x: concat(acc, x)
        ).alias("ids"),
        flatten(sorted_fragments["pieces"]).alias("pieces"),
    )
    num_bytes = length("ids")
    padding = lit(np.full(size, pad_id, ID_TYPE).tobytes())
    padded = substring(concat("ids", padding), 1, size * ID_TYPE.itemsize)
    is_power_of_two = num_bytes.bitwiseAND(num_bytes - 1) == 0
    return merged.withColumn("ids", when(is_power_of_two, col("ids")).otherwise(padded))


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    size: int = 2048,
    pad_id: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of `size` ids.

    Returns `sequence_id` (consecutive from 0), `ids` as little-endian unsigned 32-bit integers,
    and `pieces`, the document spans. Each span has a `doc_id`, a `start` and `length` within the
    document's `doc_tokens`, and an `offset` in the sequence. Only the last sequence can be short;
    it is padded with `pad_id` unless its length is a power of two. `order` is
    `partition_order()` (the default) or `file_order()` for documents read directly from files.

    A null or empty text encodes to just `end_id`, and a long one spans as many sequences as
    needed. Rows with null or duplicate ids are each packed. Other columns are ignored, and empty
    input returns no sequences.
    """
    if size < 1:
        raise ValueError("a sequence must hold at least one id")
    partition = (partition_order() if order is None else order).alias("partition")
    texts = docs.select(partition, col("doc_id").cast("bigint"), "text")
    encode = partial(_encode, vocabulary, end_id, size * _WINDOWS_PER_BUNDLE)
    bundles = materialize(
        texts.mapInArrow(encode, _BUNDLE_SCHEMA), options=_SMALL_ROW_GROUP_OPTIONS
    )

    global_offset = (col("partition_offset") + col("before")).alias("begin")
    with_offsets = with_partition_offsets(bundles, "partition", col("n_tokens"))
    with_offsets = with_offsets.select(global_offset, "doc_ids", "doc_tokens", "ids")

    split_bundles = partial(_cut, size, vocabulary.narrowest_type(end_id))
    full_windows = with_offsets.mapInArrow(partial(split_bundles, True), _WINDOW_SCHEMA)
    fragments = with_offsets.mapInArrow(partial(split_bundles, False), _WINDOW_SCHEMA)
    return full_windows.unionByName(_join_fragments(fragments, size, pad_id))
