"""Token ids of whole documents in compact binary files with access to single documents.

Each document's ids (unsigned 32-bit, little-endian, closed by ``END_ID``) are compressed alone with
a zstandard dictionary that all documents share, so that short documents compress well and can be
read without their neighbours.  A folder of token files holds three Parquet tables:

``blocks``      runs of documents in ascending id order: ``frames`` (the compressed documents, one
                after the other), with ``doc_ids``, ``offsets`` into the frames, ``n_tokens``, the
                block's first id and last id, its place in its shard and ``dictionary_hash``
``shards``      how many ids come before each shard
``dictionary``  the shared dictionary and its hash

The dictionary is trained on the ``DICTIONARY_SAMPLE`` documents with the smallest hashed ids; it only
affects the size of the files.  Texts that are null or blank consist of the end id alone.  Rows
without an id come first.  Repeated rows are stored as often as they occur.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.common import map_batches, prepare_workers, read_table, staged
from fieldops.llm.word_ids import WordIds, piece_ids
from fieldops.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
DICTIONARY_SAMPLE = 500
DICTIONARY_BYTES = 32_768
BLOCK_BYTES = 1 << 20
#: A word of Latin letters, perhaps with punctuation behind it.
_PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,;:!?]*)")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words already seen.

    The tokenizer drops white space and never joins what stands on its two sides, so the ids of a
    text are the ids of its words.  Texts with markers like ``<|endoftext|>`` are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._pieces = WordIds(piece_ids(self._tokenizer))
        self._words = WordIds(self._word)

    def _whole(self, text: bytes) -> bytes:
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return self._whole(word)
        letters, marks = match.groups()
        return self._pieces[letters.decode().lower()] + (self._pieces[marks.decode()] if marks else b"")

    def forget(self) -> None:
        self._pieces.forget()
        self._words.forget()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            yield self._whole(data) if b"<|" in data else b"".join([self._words[w] for w in data.lower().split()])


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _end() -> bytes:
    return np.array([END_ID], "<u4").tobytes()


def _dictionary(documents: DataFrame, definition) -> bytes:
    """A dictionary from the documents with the smallest hashed ids; short tables give their own ids."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for b in batches for t in b.column("text").to_pylist()]
        samples = [ids + _end() for ids in _encoder(definition.value).encode(texts)]
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            data = b"".join(samples)[-DICTIONARY_BYTES:] + 2 * _end()
        yield pa.RecordBatch.from_pydict({"dictionary": [data]})

    order = F.xxhash64("doc_id")
    chosen = [r["doc_id"] for r in documents.select("doc_id").orderBy(order, "doc_id").limit(DICTIONARY_SAMPLE).collect()]
    rows = (documents.where(F.col("doc_id").isin(chosen)).select("text").limit(DICTIONARY_SAMPLE).coalesce(1)
            .mapInArrow(train, "dictionary binary").collect())
    return bytes(rows[0]["dictionary"]) if rows else 2 * _end()


def _compression(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def write_token_files(documents: DataFrame, folder: str, tokenizer_dir: str | None = None) -> None:
    """Encode every text of ``documents`` (doc_id, text) and write token files to ``folder``."""
    spark = documents.sparkSession
    prepare_workers(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    dictionary = _dictionary(documents, definition)
    digest = hashlib.sha256(dictionary).hexdigest()

    def compress(batch):
        press = zstandard.ZstdCompressor(level=1, dict_data=_compression(dictionary),
                                         write_content_size=True)
        sizes, frames = [], []
        for ids in _encoder(definition.value).encode(batch.column("text").to_pylist()):
            sizes.append(len(ids) // 4 + 1)
            frames.append(press.compress(ids + _end()))
        return {"doc_id": batch.column("doc_id"), "n_tokens": sizes, "frame": frames}

    frames = staged(map_batches(documents.select("doc_id", "text"), compress,
                                "doc_id long, n_tokens long, frame binary",
                                lambda: _encoder(definition.value).forget()), "token-frames")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, number, rows, size = 0, 0, [], 0

        def block() -> pa.RecordBatch:
            ids, counts, parts = zip(*rows)
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
                (shard, number, start, ids[0], ids[-1], sum(counts), ids, offsets, counts,
                 digest, b"".join(parts)), _BLOCK_SCHEMA)], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for shard, *row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield block()
                    start, number, rows, size = start + sum(r[1] for r in rows), number + 1, [], 0
        if rows:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (frames.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.crc32("frame"))
     .select(F.spark_partition_id().alias("shard"), "doc_id", "n_tokens", "frame")
     .mapInArrow(pack, _BLOCK_DDL).write.parquet(os.path.join(folder, "blocks")))
    blocks = spark.read.schema(_BLOCK_DDL).parquet(os.path.join(folder, "blocks"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    (blocks.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
     .select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
     .write.parquet(os.path.join(folder, "shards")))
    (spark.range(1).select(F.lit(digest).alias("hash"), F.lit(bytearray(dictionary)).alias("dictionary"))
     .write.parquet(os.path.join(folder, "dictionary")))


_BLOCK_DDL = ("shard int, block int, start long, first_id long, last_id long, tokens long, "
              "doc_ids array<long>, offsets array<long>, n_tokens array<long>, "
              "dictionary_hash string, frames binary")
_BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()),
    ("last_id", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("dictionary_hash", pa.string()), ("frames", pa.binary())])


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None,
                     with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens, ids_crc32 and ``ids`` (binary).

    ``start`` counts the ids of all documents before.  With ``doc_ids`` only the blocks that can
    hold those documents are read and only their frames are unpacked.
    """
    prepare_workers(spark)
    blocks = spark.read.schema(_BLOCK_DDL).parquet(os.path.join(folder, "blocks"))
    wanted = set(doc_ids) if doc_ids is not None else None
    if wanted is not None:
        near = F.lit(False)
        for i in wanted:
            near = near | ((F.col("first_id") <= i) & (F.col("last_id") >= i))
        blocks = blocks.where(near)
    known = {r["hash"]: bytes(r["dictionary"])
             for r in spark.read.parquet(os.path.join(folder, "dictionary")).collect()}
    shards = spark.read.schema("shard int, before long").parquet(os.path.join(folder, "shards"))
    rows = (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "offsets", "n_tokens",
                    "dictionary_hash", "frames"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=_compression(d)) for h, d in known.items()}
        for batch in batches:
            for at, ids, offsets, counts, digest, frames in zip(*(c.to_pylist() for c in batch.columns)):
                found = []
                for k, (doc_id, count) in enumerate(zip(ids, counts)):
                    if wanted is None or doc_id in wanted:
                        data = readers[digest].decompress(frames[offsets[k]:offsets[k + 1]])
                        found.append((doc_id, at, len(data) // 4, zlib.crc32(data),
                                      data if with_ids else None))
                    at += count
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return rows.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def _written(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    folder = scratch_path(spark, "token-files")
    write_token_files(documents, folder)
    return read_token_files(spark, folder, with_ids=False).drop("ids")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents, read them back and describe every document."""
    return _written(read_table(spark, root, "documents"))


def write_corpus_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Write the token files of ``documents`` and describe every document found in them."""
    return _written(documents)
