"""Score texts by the cross-entropy difference between a target and a background language model.

Two n-gram models are trained, one on the target documents and one on the whole corpus (Moore
and Lewis, "Intelligent Selection of Language Model Training Data", 2010). They have the same
order, smoothing and size: background counts are scaled down to the target's total, so more
training text is no advantage. They share the full corpus vocabulary, and both back off to its
unigram distribution. Nothing is pruned or sampled.

The models are fully distributed. Documents are hash-partitioned into blocks; each block counts
its own n-grams, fetches their global totals through `gram_totals`, and scores its documents.
Duplicate rows are collapsed first, so block size does not grow with a document's `copies`.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64

from vinledger.functions.text import null_to_empty
from vinledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    mix64,
    to_bytes,
)
from vinledger.llm.documents import DecisionTable
from vinledger.llm.gram_totals import REQUEST_SCHEMA, RoutingNetwork, decode_totals
from vinledger.llm.texts import hash_slices, split_words, iter_text_batches
from vinledger.operators.frames import expand_copies, union_all
from vinledger.operators.joins import semi_join
from vinledger.sources.scratch import materialize

BLOCK_BYTES = 8 << 20

_PUNCTUATION = ".,;:"
# Sentinel hashes: the empty n-gram, whose count is the token count, and the start and end markers.
_EMPTY, _START, _END = map(np.uint64, (0, 1, 2))

_SCORES_SCHEMA = (
    "doc_id BIGINT, copies BIGINT, in_target BOOLEAN, n_tokens BIGINT, "
    "target_loss DOUBLE, background_loss DOUBLE"
)


@dataclass(frozen=True)
class NgramConfig:
    """Hyperparameters shared by the target and background models.

    At each n-gram length up to `order`, the lower-order estimate has the weight of `prior`
    observations of the context (Dirichlet smoothing).
    """

    order: int = 2
    prior: float = 1000.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("the order and the prior must be positive")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with an end marker after each text, and the token count per text."""
    words, counts = split_words(texts)
    words = words.dictionary_encode()
    word_bytes, offsets = to_bytes(
        pc.ascii_trim(pc.utf8_lower(words.dictionary), _PUNCTUATION)
    )
    hashes = hash_slices(word_bytes.tobytes(), offsets[:-1], offsets[1:])
    return (
        np.insert(hashes[words.indices.to_numpy()], np.cumsum(counts), _END),
        counts + 1,
    )


class _Block:
    """The tokenized documents of one block. Input rows with null text mark the target ids."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        docs = rows.filter(rows["text"].is_valid())
        target_ids = rows["doc_id"].filter(rows["text"].is_null()).combine_chunks()
        self.doc_ids = docs["doc_id"]
        self.copies = docs["copies"].to_numpy()
        self.in_target = pc.is_in(self.doc_ids, target_ids, skip_nulls=True).to_numpy()

        texts = docs["text"].combine_chunks()
        tokenized = [_tokenize(batch) for _, batch in iter_text_batches(texts)] or [
            _tokenize(texts)
        ]
        tokens, self.lengths = map(np.concatenate, zip(*tokenized, strict=True))
        self.bounds = lengths_to_offsets(self.lengths)

        # For each n-gram length, hash the n-gram ending at each token.
        self.grams = [tokens]
        for length in range(1, order):
            contexts = np.roll(self.grams[-1], 1)
            contexts[self.bounds[:-1]] = _START
            self.grams.append(mix64(mix64(contexts + np.uint64(length << 32)) ^ tokens))

    def distinct_grams(
        self, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-grams ending at the selected tokens (empty one first) and their counts."""
        selected = [ngrams[selection] for ngrams in self.grams]
        ngrams, counts = np.unique(
            np.concatenate([[_EMPTY], *selected]), return_counts=True
        )
        counts[0] = len(selected[0])
        return ngrams, counts

    def tally(self, ngram_vocab: np.ndarray, doc_weights: np.ndarray) -> np.ndarray:
        """Count the n-grams in `ngram_vocab`, weighting each document by `doc_weights`."""
        totals = np.zeros(len(ngram_vocab), np.int64)
        for weight in np.unique(doc_weights[doc_weights > 0]):
            ngrams, counts = self.distinct_grams(
                np.repeat(doc_weights == weight, self.lengths)
            )
            totals[np.searchsorted(ngram_vocab, ngrams)] += weight * counts
        return totals


def _count_block(
    config: NgramConfig, network: RoutingNetwork, rows: pa.Table
) -> pa.Table:
    block = _Block(rows, config.order)
    ngrams, unweighted_counts = block.distinct_grams(slice(None))
    counts = {
        "target": block.tally(ngrams, block.copies * block.in_target),
        "background": unweighted_counts + block.tally(ngrams, block.copies - 1),
    }
    return network.ask(rows["block"][0].as_py(), ngrams, counts)


def _count_occurrences(
    ngrams: np.ndarray, doc_indices: np.ndarray, ngram_vocab: np.ndarray
) -> tuple:
    """Return each n-gram's index in `ngram_vocab` and its count within its own document."""
    distinct, ngram_ids = np.unique(ngrams, return_inverse=True)
    vocab_indices = np.searchsorted(ngram_vocab, distinct).astype(np.int32)[ngram_ids]
    _, pair_ids, pair_counts = np.unique(
        doc_indices << 32 | ngram_ids, return_inverse=True, return_counts=True
    )
    return vocab_indices, pair_counts.astype(np.int32)[pair_ids]


def _score_block(config: NgramConfig, rows: pa.Table, responses: pa.Table) -> pa.Table:
    block = _Block(rows, config.order)
    doc_indices, (ngram_vocab, _) = lengths_to_parent_indices(
        block.lengths
    ), block.distinct_grams(slice(None))
    occurrences = [
        _count_occurrences(ngrams, doc_indices, ngram_vocab) for ngrams in block.grams
    ]
    target, background = decode_totals(responses).values()
    target_size = (target[0] - block.lengths * block.in_target)[doc_indices]

    def compute_cross_entropy(
        totals: np.ndarray, in_training: np.ndarray
    ) -> np.ndarray:
        """Return bits per token, leaving out a document's own counts if it is `in_training`."""
        word_indices, _ = occurrences[0]
        probs = background[word_indices] / background[0]
        context_counts = (totals[0] - block.lengths * in_training)[doc_indices]
        scale = target_size / np.maximum(context_counts, 1)
        for vocab_indices, own_counts in occurrences:
            ngram_counts = totals[vocab_indices] - own_counts * in_training[doc_indices]
            probs = (scale * ngram_counts + config.prior * probs) / (
                scale * context_counts + config.prior
            )
            # The start marker occurs once per text, so its count equals that of the end marker.
            context_counts = np.roll(ngram_counts, 1)
            context_counts[block.bounds[:-1]] = (
                totals[word_indices[block.bounds[1:] - 1]] - in_training
            )
        return (
            np.bincount(doc_indices, -np.log2(probs), len(in_training)) / block.lengths
        )

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "copies": block.copies,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
            "target_loss": compute_cross_entropy(target, block.in_target),
            "background_loss": compute_cross_entropy(
                background, np.ones_like(block.in_target)
            ),
        }
    )


def _add_routing_keys(texts: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return distinct rows with `copies` and `route`, plus target markers on the same routes.

    Routing by id colocates each row with its target marker without a join. An id can repeat any
    number of times, so only rows with duplicate ids are collapsed and also routed by text.
    """
    id_route = {"route": xxhash64("doc_id")}
    single_copy = lit(1).cast("bigint")
    target_markers = target_ids.dropna().distinct().withColumns(id_route)
    # Wrap the id in a struct to make the join key null-safe.
    keyed = texts.withColumns(
        {"key": struct("doc_id"), "copies": single_copy, **id_route}
    )
    duplicate_keys = DecisionTable(
        keyed.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    if not duplicate_keys.count:
        return union_all(keyed.drop("key"), target_markers)

    duplicate_groups = duplicate_keys.attach_to(keyed, "key", "left_semi").groupBy(
        "doc_id", "text"
    )
    route = xxhash64("doc_id", "text").alias("route")
    deduplicated = materialize(duplicate_groups.agg(count("*").alias("copies"), route))
    duplicate_markers = semi_join(
        deduplicated.select("doc_id", "route"), target_ids, "doc_id"
    )
    unique_rows = duplicate_keys.attach_to(keyed, "key", "left_anti").drop("key")
    return union_all(unique_rows, target_markers, deduplicated, duplicate_markers)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    config: NgramConfig = NgramConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row of `docs` by its similarity to the documents whose `doc_id` is in `target`.

    Returns `doc_id`, `in_target`, `n_tokens`, the `target_loss` and `background_loss` in bits
    per token, and their difference as `score`, where lower means closer to the target. Tokens
    are the lowercased words stripped of surrounding `.,;:`, plus one end marker. Scoring is
    leave-one-out in both models, so being in the target gives a row no advantage.

    A null or empty text is scored on its end marker alone. Duplicate rows are each counted and
    scored. Null ids are scored but never in the target; duplicate and unknown ids in `target`
    have no effect. With an empty target, every score is 0. Other columns are ignored, and empty
    input returns no rows.
    """
    doc_id = col("doc_id").cast("bigint")
    texts = docs.select(doc_id, null_to_empty("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    network = RoutingNetwork.of_at_least(
        max(ceil(total_bytes / block_bytes), parallelism)
    )

    block_id = pmod("route", lit(network.nodes)).cast("int")
    routed = (
        _add_routing_keys(texts, target.select(doc_id))
        .withColumn("block", block_id)
        .drop("route")
    )

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _count_block(config, network, block)

    def score_documents(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(config, block, responses)

    # Counting and scoring use the same grouping, so Spark shuffles the texts only once.
    blocks = routed.groupBy("block")
    totals = network.answers(blocks.applyInArrow(count_ngrams, REQUEST_SCHEMA))
    scores = blocks.cogroup(totals.groupBy("sender")).applyInArrow(
        score_documents, _SCORES_SCHEMA
    )
    scores = scores.withColumn("score", col("target_loss") - col("background_loss"))
    return expand_copies(scores).drop("copy")
