"""Detect which of a shard's fingerprints also occur in other shards of the corpus.

Each shard packs its distinct fingerprints into one block per hash bucket. Spark groups the blocks
by bucket and returns one flag per fingerprint to the shard.

With many shards, blocks become tiny and a fingerprint common to all shards skews its bucket. The
grouping key is then salted: each set of shards (a `team`) first deduplicates its fingerprints in
coarse buckets, then sends a single request to the finer buckets. A group therefore has at most
`team_size` blocks and about as many fingerprints as one shard, regardless of corpus size.
"""

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from earlytally.llm import arrays

# `sender` is a shard or team id. `routes` holds each entry's final bucket (null in the last step).
BLOCKS_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "bucket": pa.int64(),
        "entries": pa.binary(),
        "first_ids": pa.binary(),
        "routes": pa.binary(),
    }
)
_REPLIES_DDL = "sender long, bucket long, entries binary"


@dataclass(frozen=True)
class Inquiry:
    """Shuffle plan that routes blocks to their final bucket in `steps` grouping stages.

    Each group has at most `team_size` blocks. Entries are 32-bit and are flagged if they occur in
    another shard. With `by_id`, they are 64-bit, carry a document id, and are flagged only if they
    occur in another shard with a smaller id.
    """

    team_size: int
    steps: int
    by_id: bool

    @classmethod
    def among(cls, num_shards: int, max_group_blocks: int, by_id: bool) -> "Inquiry":
        """Minimize the step count, then the team size, within `max_group_blocks` per group."""
        if max_group_blocks < 2:
            raise ValueError("a group must hold at least two blocks")
        steps = next(
            steps for steps in count(1) if max_group_blocks**steps >= num_shards
        )
        team_sizes = count(math.floor(num_shards ** (1 / steps)))
        return cls(
            next(size for size in team_sizes if size**steps >= num_shards), steps, by_id
        )

    def routes(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to its final bucket, monotonically in the upper 32 bits."""
        return ((hashes >> 32) * np.uint64(self.team_size**self.steps) >> 32).astype(
            np.uint32
        )

    def blocks(
        self,
        sender: int,
        routes: np.ndarray,
        entries: np.ndarray,
        first_ids: np.ndarray | None,
    ) -> pa.Table:
        """Pack a sender's distinct entries into blocks. The entries must be sorted by route."""
        buckets = routes.astype(np.int64) // self.team_size ** (self.steps - 1)
        boundaries = arrays.run_boundaries(buckets)
        nulls = pa.nulls(len(boundaries) - 1, pa.binary())
        columns = {
            "sender": np.full(len(nulls), sender),
            "bucket": buckets[boundaries[:-1]],
            "entries": arrays.pack(entries, boundaries),
            "first_ids": arrays.pack(first_ids, boundaries) if self.by_id else nulls,
            "routes": arrays.pack(routes, boundaries) if self.steps > 1 else nulls,
        }
        return pa.table(columns, BLOCKS_SCHEMA)

    def onward(self) -> "Inquiry":
        """Return the plan for the remaining steps."""
        return replace(self, steps=self.steps - 1)


def make_passthrough_block(shard_id: int, payload: bytes) -> pa.Table:
    """Build a block that is returned unchanged. Its negative bucket sorts before all others."""
    return pa.Table.from_pylist(
        [{"sender": shard_id, "bucket": -1 - shard_id, "entries": payload}],
        BLOCKS_SCHEMA,
    )


def flag_shared_entries(blocks: DataFrame, inquiry: Inquiry) -> DataFrame:
    """Return each block's `sender` and `bucket`, with `entries` replaced by one flag per entry."""
    if inquiry.steps == 1:
        return blocks.groupBy("bucket").applyInArrow(
            lambda table: _build_replies(inquiry, table), _REPLIES_DDL
        )
    salted_df = blocks.withColumn("team", expr(f"sender div {inquiry.team_size}"))
    grouped_blocks = salted_df.groupBy("team", "bucket")
    merged_df = grouped_blocks.applyInArrow(
        lambda table: _merge_blocks(inquiry, table), from_arrow_schema(BLOCKS_SCHEMA)
    )
    grouped_replies = (
        flag_shared_entries(merged_df, inquiry.onward())
        .withColumn("coarse", expr(f"bucket div {inquiry.team_size}"))
        .groupBy("sender", "coarse")
    )
    return grouped_blocks.cogroup(grouped_replies).applyInArrow(
        lambda table, replies: _build_replies(inquiry, table, replies), _REPLIES_DDL
    )


class _BlockGroup:
    """A group's unpacked entries. `order` sorts equal entries into runs delimited by `edges`."""

    def __init__(self, inquiry: Inquiry, blocks: pa.Table):
        entry_type = np.uint64 if inquiry.by_id else np.uint32
        self.entries, self.offsets = arrays.unpack(blocks["entries"], entry_type)
        self.ids = (
            arrays.unpack(blocks["first_ids"], np.int64)[0] if inquiry.by_id else None
        )
        self.routes = (
            arrays.unpack(blocks["routes"], np.uint32)[0] if inquiry.steps > 1 else None
        )
        if self.routes is None:
            keys, self.order = [self.entries], np.argsort(self.entries)
        else:
            keys, self.order = [self.entries, self.routes], np.lexsort(
                (self.entries, self.routes)
            )
        self.edges = arrays.run_boundaries(*(key[self.order] for key in keys))

    def least_ids(self) -> np.ndarray:
        """Return the minimum document id for each distinct entry."""
        return np.minimum.reduceat(self.ids[self.order], self.edges[:-1])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct entry to all its occurrences, in original block order."""
        values = np.empty(len(self.entries), dtype=group_values.dtype)
        values[self.order] = np.repeat(group_values, np.diff(self.edges))
        return values


def _is_passthrough(blocks: pa.Table) -> bool:
    return blocks["bucket"][0].as_py() < 0


def _merge_blocks(inquiry: Inquiry, blocks: pa.Table) -> pa.Table:
    """Deduplicate a team's entries in one coarse bucket and repack them for the finer buckets."""
    if _is_passthrough(blocks):
        return BLOCKS_SCHEMA.empty_table()
    group = _BlockGroup(inquiry, blocks)
    team_id = blocks["team"][0].as_py()
    distinct_idx = group.order[group.edges[:-1]]
    first_ids = group.least_ids() if inquiry.by_id else None
    return inquiry.onward().blocks(
        team_id, group.routes[distinct_idx], group.entries[distinct_idx], first_ids
    )


def _build_replies(
    inquiry: Inquiry, blocks: pa.Table, replies: pa.Table | None = None
) -> pa.Table:
    """Flag entries that are shared within the group or flagged in the next step's `replies`."""
    block_keys = blocks.select(["sender", "bucket"])
    if _is_passthrough(blocks):
        return block_keys.append_column("entries", blocks["entries"])
    group = _BlockGroup(inquiry, blocks)
    if inquiry.by_id:
        flags = group.spread(group.least_ids()) < group.ids
    else:
        flags = group.spread(np.diff(group.edges) > 1)
    if replies is not None:
        flags |= group.spread(
            arrays.unpack(replies.sort_by("bucket")["entries"], bool)[0]
        )
    return block_keys.append_column("entries", arrays.pack(flags, group.offsets))
