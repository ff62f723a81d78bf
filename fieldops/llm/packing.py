"""Training sequences packed from examples under several limits at once.

A sequence may hold a limited number of tokens, of segments (examples or parts of them) and of
tokens that bear loss.  Packing is vector bin packing by the dot-product heuristic: a sequence takes
the example whose needs point most in the direction of the room it has left, that is, the largest
sum over the limits of (room left / limit) x (need / limit).  If no example fits whole, the best one is
cut and its rest stays in the pool, so sequences end full unless their segments or loss run out.

Every task packs its own examples from a bounded pool, so texts are never shuffled, and a task leaves
at most one sequence partly filled per kind of limit that runs out.

Null and empty texts are examples that consist of the end id alone.  Repeated rows and repeated or
null ids are packed as often as they occur.  Columns other than those named are ignored; an empty
table gives no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fieldops.llm.common import map_batches, prepare_workers, read_table
from fieldops.llm.word_ids import ByteEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
POOL_EXAMPLES = 4096
BATCH_SEQUENCES = 256
_encoders: dict[int, ByteEncoder] = {}


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("limits must be positive")


@dataclass
class Example:
    """What is left of an example from token ``start`` on; tokens before ``silent`` bear no loss."""

    doc_id: int | None
    ids: bytes
    silent: int = 0
    start: int = 0

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def within(self, tokens: int, loss_tokens: int) -> int:
        """How many of the remaining tokens fit into the room given."""
        return min(self.size - self.start, tokens, max(0, self.silent - self.start) + loss_tokens)


@dataclass
class Sequence:
    """Segments (example, start, length) and the room they leave."""

    limits: Limits
    segments: list[tuple[Example, int, int]] = field(default_factory=list)
    tokens: int = 0
    loss_tokens: int = 0

    def room(self) -> tuple[int, int, int]:
        return (self.limits.tokens - self.tokens, self.limits.segments - len(self.segments),
                self.limits.loss_tokens - self.loss_tokens)

    def take(self, example: Example) -> None:
        """Add as much of ``example`` as fits."""
        tokens, _, loss = self.room()
        length = example.within(tokens, loss)
        self.segments.append((example, example.start, length))
        self.tokens += length
        self.loss_tokens += length - min(length, max(0, example.silent - example.start))
        example.start += length


class Pool:
    """Examples that wait for a sequence, with their needs in arrays."""

    def __init__(self, limits: Limits):
        self._limits = limits
        self._examples: list[Example | None] = [None] * POOL_EXAMPLES
        self._free = list(range(POOL_EXAMPLES))
        self._needs = np.zeros((2, POOL_EXAMPLES))  # tokens and loss tokens; 0 tokens: no example

    def __len__(self) -> int:
        return POOL_EXAMPLES - len(self._free)

    def _measure(self, at: int, example: Example) -> None:
        left = example.size - example.start
        self._needs[:, at] = left, left - min(left, max(0, example.silent - example.start))

    def add(self, example: Example) -> None:
        at = self._free.pop()
        self._examples[at] = example
        self._measure(at, example)

    def fill(self) -> Sequence:
        """The next sequence, packed as full as the examples of the pool allow."""
        sequence, limits = Sequence(self._limits), self._limits
        tokens, loss = self._needs
        while len(self):
            room, segments, loss_room = sequence.room()
            if not room or not segments:
                break
            match = tokens * (room / limits.tokens ** 2) + loss * (loss_room / limits.loss_tokens ** 2)
            match += segments / limits.segments ** 2
            match[tokens == 0] = -1
            whole = np.where((tokens <= room) & (loss <= loss_room), match, -1)
            best = int(whole.argmax())
            if whole[best] < 0:
                if not loss_room:  # only tokens without loss can follow
                    match[tokens == loss] = -1
                best = int(match.argmax())
                if match[best] < 0 or not self._examples[best].within(room, loss_room):
                    break
            example = self._examples[best]
            sequence.take(example)
            self._measure(best, example)
            if example.start == example.size:
                self._examples[best] = None
                self._free.append(best)
        return sequence


def packed(examples: Iterator[Example], limits: Limits) -> Iterator[Sequence]:
    """Sequences that hold every token of ``examples`` once; keeps a bounded number of examples."""
    pool = Pool(limits)
    for example in examples:
        while example.size - example.start >= limits.tokens:  # fills sequences of its own
            sequence = Sequence(limits)
            sequence.take(example)
            yield sequence
        if example.start < example.size:
            pool.add(example)
        while len(pool) == POOL_EXAMPLES:
            yield pool.fill()
    while len(pool):
        yield pool.fill()


_SEQUENCE_DDL = ("sequence_id long, ids binary, doc_ids array<long>, starts array<long>, "
                 "lengths array<long>, doc_tokens array<long>, loss_tokens long")
_SEQUENCE_SCHEMA = pa.schema([
    ("sequence_id", pa.int64()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
    ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("loss_tokens", pa.int64())])


def pack_documents(documents: DataFrame, limits: Limits = Limits(), prompt: str | None = None,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and pack all rows of ``documents`` (doc_id, text).

    ``prompt`` names a text column that comes before ``text`` and bears no loss, as in instruction
    data.  Every sequence holds its ``ids`` (little-endian unsigned 32-bit) without padding and, for
    each segment in order, the row it is from, where in that row's ids it starts, its length and the
    number of that row's ids.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = END_ID.to_bytes(4, "little")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        text = definition.value
        encoder = _encoders.get(hash(text)) or _encoders.setdefault(hash(text), ByteEncoder(text))
        for batch in batches:
            for doc_id, body, *before in zip(*(c.to_pylist() for c in batch.columns)):
                silent = encoder.encode(before[0]) if before else b""
                yield Example(doc_id, silent + encoder.encode(body) + end, len(silent) // 4)
        encoder.forget()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = TaskContext.get().partitionId() << 32, []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), _SEQUENCE_SCHEMA)], schema=_SEQUENCE_SCHEMA)

        for sequence in packed(examples(batches), limits):
            parts = sequence.segments
            rows.append((number, b"".join(e.ids[4 * s:4 * (s + n)] for e, s, n in parts),
                         [e.doc_id for e, _, _ in parts], [s for _, s, _ in parts],
                         [n for _, _, n in parts], [e.size for e, _, _ in parts], sequence.loss_tokens))
            number += 1
            if len(rows) == BATCH_SEQUENCES:
                yield flush()
                rows.clear()
        if rows:
            yield flush()

    columns = ["doc_id", "text"] + ([prompt] if prompt else [])
    return documents.select(*columns).mapInArrow(run, _SEQUENCE_DDL)


def sequence_segments(sequences: DataFrame) -> DataFrame:
    """One row per segment, with the checksum of its ids and its place in the sequence."""
    def split(batch: pa.RecordBatch) -> dict:
        rows = []
        for number, ids, *lists, _ in zip(*(c.to_pylist() for c in batch.columns)):
            offset = 0
            for doc_id, start, length, size in zip(*lists):
                crc = zlib.crc32(ids[4 * offset:4 * (offset + length)])
                rows.append((doc_id, start, length, crc, size, number, offset))
                offset += length
        names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
        return dict(zip(names, zip(*rows)))

    return map_batches(sequences, split, "doc_id long, start long, length long, ids_crc32 long, "
                                         "doc_tokens long, sequence_id long, offset long")


def run_packed_segments(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents and list the segments of all sequences."""
    return sequence_segments(pack_documents(read_table(spark, root, "documents")))
