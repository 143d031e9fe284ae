"""Shuffle large volumes of small numeric records as packed blocks, one row per destination.

One row per record would cost several times the record's size. Packing only helps when a sender has
many records per destination, so with more than ``fan_out`` targets, records pass through
intermediate partitions (keyed by ``stop``), like the passes of a radix sort. Two shuffle stages
cover sixteen million targets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm import arrays, tasks


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of uint32 fields from numbered senders to evenly loaded ``targets``."""

    fields: tuple[str, ...]
    targets: int
    fan_out: int = 1 << 12

    @property
    def schema(self) -> str:
        """The DDL schema of a block."""
        return ", ".join(
            ["stop bigint", *(f"{name} binary" for name in ("target", *self.fields))]
        )

    def send(
        self, sender_id: int, target_ids: np.ndarray, *fields: np.ndarray
    ) -> tasks.Columns:
        """Pack a task's records into blocks for the first shuffle stage."""
        return self._blocks(self._reaches()[0], sender_id, target_ids, *fields)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run the intermediate shuffles and return blocks whose ``stop`` is their final target."""
        for stride in self._reaches()[1:]:
            blocks = tasks.map_groups(
                blocks, ["stop"], partial(self._forward, stride), self.schema
            )
        return blocks

    def receive(self, blocks: pa.RecordBatch) -> list[np.ndarray]:
        """Unpack blocks into one array per field."""
        return [
            arrays.unpack_binary(blocks[name], np.uint32)[0] for name in self.fields
        ]

    def _reaches(self) -> list[int]:
        """Return each stage's stride: how many targets a partition serves, which is also how many
        partitions share those targets."""
        strides = [1]
        while strides[0] * self.fan_out < self.targets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _forward(self, stride: int, blocks: pa.RecordBatch) -> tasks.Columns:
        target_ids = arrays.unpack_binary(blocks["target"], np.uint32)[0]
        return self._blocks(
            stride, blocks["stop"][0].as_py(), target_ids, *self.receive(blocks)
        )

    def _blocks(
        self, stride: int, sender_id: int, *columns: np.ndarray
    ) -> tasks.Columns:
        order = np.argsort(columns[0], kind="stable")
        next_hop = columns[0][order] // stride * stride + sender_id % stride
        bounds = arrays.find_run_offsets(next_hop)
        packed = (
            arrays.pack_binary(column[order].astype(np.uint32), bounds)
            for column in columns
        )
        return {
            "stop": next_hop[bounds[:-1]],
            **dict(zip(("target", *self.fields), packed)),
        }
