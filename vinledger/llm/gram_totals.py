"""Aggregate corpus-wide n-gram counts and return to each block the totals for its n-grams.

A block sends its local counts as *requests* to each n-gram's owner, a node chosen by the n-gram's
64-bit hash. The owner sums the counts, and the *responses* follow the reverse route. Each sender
sends an n-gram once, regardless of how often it occurs there.

With millions of blocks, direct routing would send most owners a single n-gram per block, and the
owner of a common word would receive requests from every block. The nodes therefore form a
butterfly network: each hop has bounded fan-out, and nodes aggregate requests before forwarding.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vinledger.llm.arrays import (
    from_varints,
    lengths_to_offsets,
    to_binaries,
    to_bytes,
    to_varints,
)

# Maps each model name to an array with one count per n-gram.
Counts = dict[str, np.ndarray]

MODELS = ("target", "background")
MAX_FAN_OUT = 8192

_RESPONSE_SCHEMA = "sender INT, receiver INT, target BINARY, background BINARY"
REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, grams BINARY"


def decode_totals(responses: pa.Table) -> Counts:
    """Decode the totals from all responses to one sender, in the order of its requested n-grams."""
    sorted_responses = responses.sort_by("receiver")
    return {model: from_varints(sorted_responses[model]) for model in MODELS}


class _RequestBatch:
    """All requests to one node, and the distinct `grams` in them."""

    def __init__(self, requests: pa.Table) -> None:
        data, self._offsets = to_bytes(requests["grams"])
        self.grams, self._asked = np.unique(data.view(np.uint64), return_inverse=True)
        self._requests = requests

    def sums(self) -> Counts:
        return {
            model: np.bincount(self._asked, from_varints(self._requests[model])).astype(
                np.int64
            )
            for model in MODELS
        }

    def answer(self, totals: Counts) -> pa.Table:
        endpoints = {name: self._requests[name] for name in ("sender", "receiver")}
        gram_indices = self._asked
        offsets = self._offsets // 8
        return pa.table(
            endpoints
            | {name: to_varints(totals[name][gram_indices], offsets) for name in MODELS}
        )


@dataclass(frozen=True)
class RoutingNetwork:
    """A butterfly network whose node IDs have `hops` digits in base `fan_out`.

    Each hop resolves one digit of the owner node's ID.
    """

    fan_out: int
    hops: int

    @classmethod
    def of_at_least(cls, min_nodes: int) -> Self:
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_nodes)
        return cls(ceil(min_nodes ** (1 / hops)), hops)

    @property
    def nodes(self) -> int:
        return self.fan_out**self.hops

    def ask(
        self, sender: int, grams: np.ndarray, counts: Counts, hop: int = 0
    ) -> pa.Table:
        """Build one node's `REQUEST_SCHEMA` rows. `grams` must be distinct and sorted ascending."""
        # Hashes are range-partitioned by owner, so responses sorted by receiver align with `grams`.
        owners = ((grams >> 32) * np.uint64(self.nodes) >> 32).astype(np.int32)
        stride = self.fan_out ** (self.hops - 1 - hop)
        next_nodes = owners - owners % stride + sender % stride
        receivers, sizes = np.unique(next_nodes, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        return pa.table(
            {
                "sender": np.full_like(receivers, sender),
                "receiver": receivers,
                **{model: to_varints(counts[model], offsets) for model in MODELS},
                "grams": to_binaries(grams, offsets),
            }
        )

    def answers(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response per request, to be grouped by `sender` and read by `decode_totals`."""

        def respond_at_owner(received: pa.Table) -> pa.Table:
            batch = _RequestBatch(received)
            return batch.answer(batch.sums())

        def forward_requests(received: pa.Table) -> pa.Table:
            batch = _RequestBatch(received)
            return self.ask(
                received["receiver"][0].as_py(), batch.grams, batch.sums(), hop + 1
            )

        def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            return _RequestBatch(received).answer(decode_totals(responses))

        by_receiver = requests.groupBy("receiver")
        if hop + 1 == self.hops:
            return by_receiver.applyInArrow(respond_at_owner, _RESPONSE_SCHEMA)
        next_hop_responses = self.answers(
            by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(next_hop_responses.groupBy("sender")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )
