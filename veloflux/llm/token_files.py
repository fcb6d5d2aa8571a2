"""Token ids of a corpus in bit-packed files.

``write_tokens`` encodes documents in a given order and stores every id in the
fewest bits that hold the vocabulary. A file is a Parquet table with one row per
block of whole documents:

    shard, block    position of the block in the order of the corpus
    bits            bits per id
    documents       ids of the block's documents
    offsets         where each document starts in the block, in ids, and the end of the last
    packed          the ids, least significant bit first

Ids have a fixed width, so numpy unpacks a block, one document or any range of ids
without reading what stands before it (``unpack``). Any store that Spark writes to can
hold the files.

Defined results for odd input: NULL and empty texts give the end id alone; repeated
rows are documents of their own; rows with a NULL order key come first; an empty table gives an
empty file. Only doc_id, text and the order columns are read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloflux.llm import words as W

BLOCK_IDS = 1 << 16
CACHE_BYTES = 64 << 20
SLOT_BITS = 22
SCHEMA = "shard int, block int, bits int, documents array<long>, offsets array<int>, packed binary"
VISIBLE = np.array([byte > 32 and byte != 127 for byte in range(256)])
LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
WORD_END = np.isin(np.arange(256), list(b"\n.,;:!?)\"#$%&*"))
WIDE_BLANKS = np.array([0xE1, 0xE2, 0xE3], np.uint8)
_encoders: dict[str, _Encoder] = {}


def pack(ids: np.ndarray, bits: int) -> bytes:
    spread = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return spread[:, : bits // 8].tobytes()
    spread = np.unpackbits(spread, axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop (exclusive) of a packed block, as little-endian unsigned 32-bit integers."""
    if bits % 8 == 0:
        size = bits // 8
        wide = np.zeros((stop - start, 4), np.uint8)
        wide[:, :size] = np.frombuffer(packed, np.uint8)[start * size : stop * size].reshape(-1, size)
        return wide.view("<u4").ravel()
    first = start * bits // 8
    spread = np.unpackbits(np.frombuffer(packed, np.uint8)[first : -(-stop * bits // 8)], bitorder="little")
    spread = spread[start * bits - first * 8 :][: (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((len(spread), 32), np.uint8)
    wide[:, :bits] = spread
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, order: Column | None = None) -> None:
    """Encode ``documents`` in ascending ``order`` (default: doc_id) and write the files to ``path``."""
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    bits = int(Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition = shared.value
        if definition not in _encoders:
            _encoders[definition] = _Encoder(definition)
        encoder = _encoders[definition]
        shard, block = TaskContext.get().partitionId(), 0
        ids, sizes, documents = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, object)

        def packed(count: int) -> pa.RecordBatch:
            """A block of the first ``count`` documents."""
            offsets = np.concatenate([[0], np.cumsum(sizes[:count])])
            row = {"shard": shard, "block": block, "bits": bits, "documents": documents[:count].tolist(), "offsets": offsets.tolist(), "packed": pack(ids[: offsets[-1]], bits)}
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        for part, texts in W.slices(batches):
            found, counts = encoder.encode(texts)
            ids = np.concatenate([ids, np.insert(found, np.cumsum(counts), end_id)])
            sizes = np.concatenate([sizes, counts + 1])
            documents = np.concatenate([documents, np.array(part.column("doc_id").to_pylist(), object)])
            while sizes.sum() >= BLOCK_IDS:
                count = int(np.searchsorted(np.cumsum(sizes), BLOCK_IDS)) + 1
                yield packed(count)
                ids, block = ids[sizes[:count].sum() :], block + 1
                sizes, documents = sizes[count:], documents[count:]
        if len(documents):
            yield packed(len(documents))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (F.col("doc_id") if order is None else order).alias("place"))
    sorted_rows = rows.repartitionByRange("place").sortWithinPartitions("place").select("doc_id", "text")
    sorted_rows.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids as 32-bit integers."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", F.element_at("offsets", -1).cast("long").alias("ids"))
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("ids").over(in_shard), F.lit(0)).alias("in_shard")).join(
        shards.select("shard", before.alias("before")), "shard"
    )
    starts = starts.select("shard", "block", (F.col("in_shard") + F.col("before")).alias("first"))
    found = blocks.mapInArrow(_checksums, "shard int, block int, doc_id long, offset int, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("documents", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("packed", pa.binary())]
)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            offsets = np.array(block["offsets"].as_py())
            ids = unpack(block["packed"].as_py(), block["bits"].as_py(), 0, offsets[-1])
            count = len(offsets) - 1
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([block["shard"].as_py()] * count, pa.int32()),
                "block": pa.array([block["block"].as_py()] * count, pa.int32()),
                "doc_id": block["documents"].values,
                "offset": offsets[:-1].astype(np.int32),
                "n_tokens": np.diff(offsets).astype(np.int64),
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
            })


class _Encoder:
    """Encodes slices of texts and remembers the ids of recent pieces.

    A token of a byte-level vocabulary never spans the place between a visible character and a space, nor that between a
    word and the punctuation behind it, so texts are cut there, and only pieces not seen lately go to the tokenizer. The ids of
    piece i are ids[bounds[i]:bounds[i + 1]]; ``slots`` finds a piece by its hash. All of it takes about CACHE_BYTES.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        # A token is spelt with one character for each of its bytes.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        # Piece 0 is the empty one, for slots not in use.
        self.keys, self.bounds, self.ids = np.zeros(1, np.uint64), np.zeros(2, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        starts = _pieces(texts)
        ends = np.append(starts[1:], len(texts.data))
        keys = W.run_hashes(texts.data, starts, ends, fold=False)
        if self.slots.nbytes + self.ids.nbytes + self.keys.nbytes + self.bounds.nbytes > CACHE_BYTES:
            self.forget()
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        pieces = self.slots[slots]
        new = np.flatnonzero(self.keys[pieces] != keys)
        if len(new):
            distinct, sample, which = np.unique(keys[new], return_index=True, return_inverse=True)
            pieces[new] = len(self.keys) + which
            self._learn(distinct, texts.data, starts[new[sample]], ends[new[sample]])
            # Of pieces with one slot the last stays; the others are learnt again when they come back.
            self.slots[slots[new]] = pieces[new]
        first = self.bounds[pieces]
        behind = np.concatenate([[0], np.cumsum(self.bounds[pieces + 1] - first)])
        ids = self.ids[np.repeat(first - behind[:-1], np.diff(behind)) + np.arange(behind[-1])]
        return ids, np.diff(behind[np.searchsorted(starts, texts.bounds)])

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode pieces of ``data``, joined to as few texts as keep them apart."""
        behind = np.cumsum(ends - starts)
        joined = data[np.repeat(ends - behind, ends - starts) + np.arange(behind[-1])].tobytes()
        apart = (data[starts[1:]] != 32) | ~_visible(data, ends[:-1] - 1)
        ids, _ = self._tokenize(joined, behind[:-1][apart])
        reached = np.cumsum(self.token_bytes[ids])
        counts = np.searchsorted(reached, behind, "right")
        if not len(reached) or reached[-1] != len(joined):
            # The tokenizer changes texts first, so the bytes of the ids do not tell where a piece ends.
            ids, sizes = self._tokenize(joined, behind[:-1])
            counts = np.cumsum(sizes)
        self.keys = np.concatenate([self.keys, keys])
        self.bounds = np.concatenate([self.bounds, len(self.ids) + counts])
        self.ids = np.concatenate([self.ids, ids])

    def _tokenize(self, joined: bytes, cuts: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The ids of the texts between ``cuts`` in a row, and how many each has."""
        edges = [0, *cuts.tolist(), len(joined)]
        found = self.tokenizer.encode_batch_fast([joined[a:b].decode() for a, b in zip(edges, edges[1:])], add_special_tokens=False)
        ids = [encoding.ids for encoding in found]
        return np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))


def _visible(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the characters that end at the places ``last`` are visible for certain."""
    found = VISIBLE[data[last]]
    # White space outside ASCII has two or three bytes; no character that starts like it counts.
    wide = np.flatnonzero(data[last] >= 128)
    place = last[wide]
    found[wide] = (data[place - 1] != 0xC2) & ~np.isin(data[np.maximum(place - 2, 0)], WIDE_BLANKS)
    return found


def _pieces(texts: W.Texts) -> np.ndarray:
    """Where each piece starts."""
    data, bounds = texts
    cut = np.zeros(len(data) + 1, bool)
    before_space = np.flatnonzero(data[1:] == 32)
    cut[before_space + 1] = _visible(data, before_space)
    # Words of ASCII letters end before a full stop, a comma and the like, and begin after a single line break.
    ends = np.flatnonzero(WORD_END[data[1:]])
    cut[ends + 1] |= LETTER[data[ends]]
    breaks = np.flatnonzero(data[1:-1] == 10)
    cut[breaks + 2] |= (LETTER | WORD_END & VISIBLE)[data[breaks]] & LETTER[data[breaks + 2]]
    cut[bounds] = True
    return np.flatnonzero(cut[:-1])
