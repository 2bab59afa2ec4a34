"""Avro binary decoding of flat records of strings and string lists.

``from_avro`` needs a connector jar and one writer schema per call, while a topic mixes schema versions row by
row. Here every row comes with the layout of its own schema, and all rows of an Arrow batch are read together,
one field at a time, with NumPy.

A layout lists the writer's fields in order, as ``kind:target`` joined by commas. The kind is ``string`` or
``list``. The target names the output field, and is empty for a field that is only passed over.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

STRING = "string"
ARRAY = "list"
MAX_VARINT_BYTES = 10

# Tasks receive this module's code with the function, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_record(body: Column, layout: Column, kinds: Mapping[str, str]) -> Column:
    """A struct of the fields named in ``kinds``; null without a layout or a complete record.

    Strings come back as bytes, since they need not be valid UTF-8. A list that the layout lacks is empty.
    Bytes after the last field are ignored.
    """
    types = {STRING: "binary", ARRAY: "array<binary>"}
    schema = ", ".join(f"{name} {types[kind]}" for name, kind in kinds.items())

    @arrow_udf(schema)
    def decode_avro(bodies: pa.Array, layouts: pa.Array) -> pa.Array:
        return decode_batch(bodies, layouts, kinds)

    # Otherwise a filter on the result is pushed below the projection, and every record is decoded twice.
    return decode_avro.asNondeterministic()(body, layout)


def decode_batch(
    bodies: pa.Array, layouts: pa.Array, kinds: Mapping[str, str]
) -> pa.StructArray:
    """Decode one Arrow batch, as described in ``decode_record``."""
    cursors = _BatchReader(bodies)
    spans = {name: [] for name in kinds}
    coded = layouts.dictionary_encode()
    layout_of_row = coded.indices.fill_null(-1).to_numpy()
    cursors.sound &= layout_of_row >= 0
    for number, layout in enumerate(coded.dictionary.to_pylist()):
        rows = np.flatnonzero(layout_of_row == number)
        for field in layout.split(","):
            kind, target = field.split(":")
            rows = rows[cursors.sound[rows]]
            found = (
                [cursors.read_strings(rows)]
                if kind == STRING
                else cursors.read_lists(rows)
            )
            if target:
                spans[target] += found
    columns = [cursors.column(spans[name], kind) for name, kind in kinds.items()]
    return pa.StructArray.from_arrays(
        columns, list(kinds), mask=pa.array(~cursors.sound)
    )


class _BatchReader:
    """A read position in every record of a batch. A record that breaks the format stops being ``sound``.

    Strings are returned as spans: a matrix with one line of ``(row, start, end)`` for each.
    """

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, self.buffer = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.sound = np.array(bodies.is_valid())

    def read_longs(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        unfinished = np.arange(len(rows))
        for index in range(MAX_VARINT_BYTES):
            has_byte = self._remaining(rows[unfinished]) > 0
            self.sound[rows[unfinished[~has_byte]]] = False
            unfinished = unfinished[has_byte]
            byte = self.data[self.position[rows[unfinished]]]
            self.position[rows[unfinished]] += 1
            zigzag[unfinished] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * index
            )
            unfinished = unfinished[byte >= 0x80]
            if not len(unfinished):
                break
        self.sound[rows[unfinished]] = False
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def read_strings(self, rows: np.ndarray) -> np.ndarray:
        rows, lengths = self._keep_fitting(rows, self.read_longs(rows))
        starts = self.position[rows]
        self.position[rows] += lengths
        return np.column_stack([rows, starts, starts + lengths])

    def read_lists(self, rows: np.ndarray) -> list[np.ndarray]:
        """Read blocks up to an empty one. A negative count is followed by the block's size in bytes."""
        spans = []
        while len(rows):
            counts = self.read_longs(rows)
            self.read_longs(rows[counts < 0])
            rows, counts = self._keep_fitting(rows, np.abs(counts))
            rows = rows[counts > 0]
            counts = counts[counts > 0]
            in_block = rows
            while len(in_block):
                spans.append(self.read_strings(in_block))
                more = (counts > 1) & self.sound[in_block]
                in_block = in_block[more]
                counts = counts[more] - 1
            rows = rows[self.sound[rows]]
        return spans

    def column(self, spans: list[np.ndarray], kind: str) -> pa.Array:
        """Copy the spans out of the batch, into one string or one list per record."""
        table = np.concatenate([np.empty((0, 3), np.int64), *spans])
        table = table[np.argsort(table[:, 0], kind="stable")]
        # Cut at every start and end, the batch's own bytes are an array whose even elements are the strings.
        cuts = np.append(table[:, 1:].ravel(), len(self.data))
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), self.buffer]
        )
        strings = pieces.take(np.arange(0, len(pieces), 2)).cast(pa.binary())
        offsets = np.searchsorted(table[:, 0], np.arange(len(self.sound) + 1)).astype(
            np.int32
        )
        if kind == ARRAY:
            return pa.ListArray.from_arrays(offsets, strings)
        return strings.take(pa.array(offsets[:-1], mask=np.diff(offsets) == 0))

    def _remaining(self, rows: np.ndarray) -> np.ndarray:
        return self.end[rows] - self.position[rows]

    def _keep_fitting(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Give up on records that announce a negative size, or more bytes or items than they have left."""
        fits = self.sound[rows] & (sizes >= 0) & (sizes <= self._remaining(rows))
        self.sound[rows] = fits
        return rows[fits], sizes[fits]
