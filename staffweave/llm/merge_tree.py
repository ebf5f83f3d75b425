"""Aggregate block summaries into shards and route the responses back, with bounded fan-out.

If every block wrote to every shard, the number of shuffled rows would grow quadratically with the corpus. Instead,
block and shard ids are treated as base-`radix` numbers, and each level replaces one digit of the sender id with the
corresponding digit of the shard id. Each node thus merges messages from at most `radix` nodes and sends to at most
`radix`. Responses follow the reverse path. Even a hot key reported by a third of all blocks reaches its shard from
only `radix` nodes.

Each row is a message with a `receiver`, a `sender` and a payload of arrays serialized as bytes.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staffweave.llm.arrays import to_binary_array, flat_bytes, sizes_to_offsets
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MergeTree:
    radix: int
    levels: int

    @classmethod
    def over(cls, n_blocks: int, max_fan_out: int) -> Self:
        """Build the shallowest tree with at least as many shards as blocks."""
        if max_fan_out < 2:
            raise ValueError("A node writes to at least two others")
        levels = next(
            levels for levels in itertools.count(1) if max_fan_out**levels >= n_blocks
        )
        return cls(min(math.ceil(n_blocks ** (1 / levels)), max_fan_out), levels)

    @property
    def n_shards(self) -> int:
        return self.radix**self.levels

    def is_last(self, level: int) -> bool:
        return level == self.levels - 1

    def towards(self, shards: np.ndarray, sender: int, level: int) -> np.ndarray:
        """Return the next hop from `sender` on the route to each shard."""
        stride = self.radix**level
        return (
            sender
            + (
                shards.astype(np.int64) // stride % self.radix
                - sender // stride % self.radix
            )
            * stride
        )

    def answers(
        self,
        messages: DataFrame,
        merge: Callable[[pa.Table, int], pa.Table],
        respond: Callable[[pa.Table, pa.Table | None, int], pa.Table],
        schema: str,
        level: int = 0,
    ) -> DataFrame:
        """Route `messages` through the tree and return the responses addressed to their senders.

        `merge` combines a node's incoming messages at a level into the messages it forwards. `respond` builds the
        node's responses from its incoming messages and the next level's responses. Shards are the last level, so they
        receive `None` for the latter and compute the result themselves.
        """
        by_receiver = messages.groupBy("receiver")
        if self.is_last(level):
            return by_receiver.applyInArrow(
                lambda incoming: respond(incoming, None, level), schema
            )
        merged = by_receiver.applyInArrow(
            lambda incoming: merge(incoming, level), messages.schema
        )
        parent_responses = self.answers(
            merged, merge, respond, schema, level + 1
        ).groupBy("receiver")
        return by_receiver.cogroup(parent_responses).applyInArrow(
            lambda incoming, responses: respond(incoming, responses, level), schema
        )


def build_messages(
    sender: int, receivers: np.ndarray, **payloads: np.ndarray
) -> pa.Table:
    """Build one row per receiver, containing its slice of each payload array serialized as bytes."""
    order = np.argsort(receivers, kind="stable")
    receiver_ids, sizes = np.unique(receivers, return_counts=True)
    encoded = {
        name: to_binary_array(values[order], sizes_to_offsets(sizes))
        for name, values in payloads.items()
    }
    return pa.table(
        {
            "receiver": receiver_ids.astype(np.int32),
            "sender": np.full(len(receiver_ids), sender, np.int32),
            **encoded,
        }
    )


def get_receiver_id(messages: pa.Table) -> int:
    return messages["receiver"][0].as_py()


def decode_payload(
    messages: pa.Table, column: str, dtype: np.typing.DTypeLike
) -> np.ndarray:
    data, _offsets = flat_bytes(messages[column].combine_chunks())
    return data.view(dtype)


def get_sender_ids(
    messages: pa.Table, column: str, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Return the sender id of each element produced by `decode_payload`."""
    sizes = pc.binary_length(messages[column]).to_numpy() // np.dtype(dtype).itemsize
    return np.repeat(messages["sender"].to_numpy(), sizes)
