"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are split into pre-tokens, here called words. Each *block* of documents is dictionary-encoded: every distinct
   word gets an index, its *slot*, and each document is stored as a sequence of slots. A word is therefore shuffled
   once per block, even if it makes up a third of the corpus.
2. The blocks' words are hash-partitioned. All occurrences of a word go to the same bucket, which encodes it once.
   The number of buckets scales with the vocabulary size, so that each holds a bounded number of words.
3. The token ids are joined back to the blocks, and each document is reassembled in word order.

A Spark row per word would be several times the word's size, so words and slots are batched into compressed *packets*.
"""

from __future__ import annotations

import base64
import heapq
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.chunks import ChunkMemo, Lexicon, split_before_words
from candlemill.llm.frames import select_id_and_text, get_shuffle_partitions
from candlemill.llm.memory import limit_buffers, releases_memory
from candlemill.llm.ragged import Ragged, split_ranges_by_size, slice_batches
from candlemill.llm.vocabulary import read_vocabulary_file
from candlemill.session import materialize

# The pre-tokenization pattern that the byte-level rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_WORDS = 750_000
BUCKET_WORDS = 500_000
# One in this many words is sampled by hash as a *probe*. The distinct probe count is used to estimate vocabulary size.
WORDS_PER_PROBE = 256
PACKET_TEXT_BYTES = 2 << 20
DECODE_BATCH_IDS = 1 << 20

Ranks = dict[bytes, int]

# The payload depends on which field is set: ``doc_ids`` (each document's slots), ``probes`` (a block's words in slot
# order) or ``bucket`` (the words or token ids for ``slots``). ``home`` is the block's input partition id.
_PACKET_SCHEMA = pa.schema(
    {
        "home": pa.int32(),
        "block": pa.string(),
        "bucket": pa.int32(),
        "slots": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
        "probes": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.binary()),
        "values": pa.list_(pa.binary()),
    }
)


def read_ranks(path: str | Path) -> Ranks:
    """Read a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
    fields = read_vocabulary_file(path).split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: it lacks a token for some byte")
    return ranks


def encode(
    documents: DataFrame, ranks: Ranks, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row of ``documents``, matching tiktoken's ``encode_ordinary``.

    A null or empty ``text`` yields no ids. Rows with a null or duplicate ``doc_id`` each get their own result.
    Other columns are ignored. Task memory is bounded regardless of corpus size: a block is flushed once it has
    ``block_words`` distinct words, and a bucket holds at most about ``BUCKET_WORDS``.
    """
    return _encode_blocks(documents, ranks, block_words).mapInArrow(
        _reassemble, "doc_id long, ids array<int>"
    )


def encode_and_decode(
    documents: DataFrame, ranks: Ranks, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the same result as ``decode(encode(...))``, using one Python worker per task instead of two."""
    token_table = documents.sparkSession.sparkContext.broadcast(
        build_token_byte_table(ranks)
    )

    @releases_memory
    def reassemble_and_decode(
        parcels: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble(parcels):
            yield batch.append_column(
                "decoded", _join_token_bytes(batch["ids"], token_table.value)
            )

    blocks = _encode_blocks(documents, ranks, block_words)
    return blocks.mapInArrow(
        reassemble_and_decode, "doc_id long, ids array<int>, decoded binary"
    )


def build_token_byte_table(ranks: Ranks) -> pa.Table:
    """Build a lookup table from each ``id`` to its ``token`` bytes."""
    return pa.table(
        {
            "id": pa.array(list(ranks.values()), pa.int32()),
            "token": pa.array(list(ranks), pa.binary()),
        }
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column. All other columns are preserved.

    Null or empty ``ids`` yield empty bytes; a null or unknown id yields U+FFFD. The token-byte table is broadcast, and
    each task does a vectorized join against it, so that no token becomes a Spark row or is shuffled.
    """
    token_table = encoded_df.sparkSession.sparkContext.broadcast(
        build_token_byte_table(ranks)
    )

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            ranges = split_ranges_by_size(ids.value_lengths(), DECODE_BATCH_IDS)
            yield pa.concat_arrays(
                [
                    _join_token_bytes(ids[start:end], token_table.value)
                    for start, end in ranges
                ]
            )

    return encoded_df.withColumn(
        "decoded", decode_batches(F.col("ids").cast("array<int>"))
    )


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first. Runs in O(n log n)."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    part_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merges = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if part_ends[start] != middle or part_ends[middle] != end:
            continue
        part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
        if start and (part := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(merges, (ranks[part], prev_starts[start], start, end))
        if end < size and (part := word[start : part_ends[end]]) in ranks:
            heapq.heappush(merges, (ranks[part], start, end, part_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(part_ends) if end]


def _encode_blocks(documents: DataFrame, ranks: Ranks, block_words: int) -> DataFrame:
    """Return packets grouped by block, with each block's token id packets before its document packets."""
    spark = documents.sparkSession
    limit_buffers(spark)
    schema = from_arrow_schema(_PACKET_SCHEMA)
    exploded = select_id_and_text(documents).mapInArrow(
        partial(_explode_words, block_words=block_words), schema
    )
    # Materialize because slots depend on row order, which may change when a task is rerun.
    packets = materialize(exploded.withColumn("home", F.spark_partition_id()), "words")
    num_buckets = _buckets_for(packets)
    # Blocks are few and large, so hash partitioning would cause skew. Restore their input partitioning instead.
    num_input_partitions = (packets.agg(F.max("home")).first()[0] or 0) + 1
    encoded_words = (
        packets.where(F.col("probes").isNotNull())
        .mapInArrow(partial(_partition_words, buckets=num_buckets), schema)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            partial(_encode_distinct_words, ranks=spark.sparkContext.broadcast(ranks)),
            schema,
        )
    )
    return (
        encoded_words.unionByName(packets.where(F.col("doc_ids").isNotNull()))
        .repartitionById(num_input_partitions, "home")
        .sortWithinPartitions("block", F.col("bucket").asc_nulls_last())
    )


def _buckets_for(parcels: DataFrame) -> int:
    num_probes = (
        parcels.select(F.explode("probes").alias("probe"))
        .agg(F.approx_count_distinct("probe"))
        .first()[0]
    )
    return max(
        get_shuffle_partitions(parcels.sparkSession),
        math.ceil(num_probes * WORDS_PER_PROBE / BUCKET_WORDS),
    )


class _Block:
    """A group of documents that share one word-to-slot dictionary."""

    def __init__(self) -> None:
        self.name = uuid.uuid4().hex
        self.lexicon = Lexicon()
        self._slots_of = ChunkMemo(partial(_split_chunks, lexicon=self.lexicon))

    def add(self, documents: pa.RecordBatch) -> dict:
        """Add documents to the block and return a packet of their slot sequences."""
        chunks, doc_offsets = split_before_words(Ragged.of_binary(documents["text"]))
        doc_slots = self._slots_of(chunks).merged(doc_offsets)
        return {
            "block": self.name,
            "doc_ids": documents["doc_id"].to_pylist(),
        } | _pack_ragged(doc_slots)

    def word_parcel(self) -> dict:
        words = Ragged.of_binary(pa.array(list(self.lexicon), pa.binary()))
        hashes = _hash_words(map(str.encode, self.lexicon))
        return {
            "block": self.name,
            "probes": hashes[hashes % WORDS_PER_PROBE == 0],
        } | _pack_ragged(words)


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


def _split_chunks(chunks: list[str], lexicon: Lexicon) -> Ragged:
    words, offsets = [], [0]
    for matches in map(regex.compile(SPLIT_PATTERN).findall, chunks):
        words += matches
        offsets.append(len(words))
    return Ragged(lexicon.number(words), np.array(offsets))


@releases_memory
def _explode_words(
    batches: Iterable[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    block = _Block()
    for documents in slice_batches(batches, "text", PACKET_TEXT_BYTES):
        yield _packets_to_batch([block.add(documents)])
        if len(block.lexicon) >= block_words:
            yield _packets_to_batch([block.word_parcel()])
            block = _Block()
    yield _packets_to_batch([block.word_parcel()])


@releases_memory
def _partition_words(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for packet in _iter_packets(batches):
        words = _unpack_words(packet)
        bucket_ids, word_bytes = (
            _hash_words(words.to_bytes()) % buckets,
            words.to_binary(),
        )
        slots_by_bucket = Ragged.of_lengths(
            np.argsort(bucket_ids, kind="stable"), np.bincount(bucket_ids)
        )
        yield _packets_to_batch(
            packet
            | {
                "probes": None,
                "bucket": bucket,
                "slots": _compress_integers(np.diff(slots, prepend=0)),
            }
            | _pack_ragged(Ragged.of_binary(word_bytes.take(slots)))
            for bucket, slots in enumerate(slots_by_bucket)
            if len(slots)
        )


@releases_memory
def _encode_distinct_words(
    batches: Iterable[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    ids_by_word: dict[bytes, bytes] = {}
    for packet in _iter_packets(batches):
        words = _unpack_words(packet).to_bytes()
        new_words = [word for word in words if word not in ids_by_word]
        new_ids = Ragged.of_lists(
            list(map(partial(encode_word, ranks=ranks.value), new_words))
        )
        ids_by_word.update(zip(new_words, new_ids.to_bytes()))
        ids = pa.array([ids_by_word[word] for word in words], pa.binary())
        yield _packets_to_batch(
            [packet | _pack_ragged(Ragged.of_binary(ids, np.uint32))]
        )


@releases_memory
def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge join on block and slot. Each block's token ids are buffered first, then its documents are streamed."""
    for _, packets in groupby(_iter_packets(batches), itemgetter("block")):
        slots = [np.empty(0, np.uint32)]
        ids = [pa.array([], pa.binary())]
        ids_by_slot = None
        for packet in packets:
            if packet["bucket"] is not None:
                slots.append(_decompress_integers(packet["slots"]).cumsum())
                ids.append(_unpack_integers(packet).to_binary())
                continue
            if ids_by_slot is None:
                ids_by_slot = pa.concat_arrays(ids).take(
                    np.argsort(np.concatenate(slots))
                )
            doc_slots = _unpack_integers(packet)
            token_ids = Ragged.of_binary(
                ids_by_slot.take(doc_slots.values), np.uint32
            ).merged(doc_slots.offsets)
            doc_ids = pa.array(packet["doc_ids"], pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": token_ids.to_lists(pa.int32())}
            )


def _join_token_bytes(ids: pa.ListArray, table: pa.Table) -> pa.BinaryArray:
    """Look up token bytes with an order-preserving left hash join, and concatenate them for each row."""
    tokens = pa.concat_arrays([*table["token"].chunks, pa.array(["\ufffd".encode()])])
    indices = pc.index_in(ids.flatten(), value_set=table["id"]).fill_null(len(table))
    indices_by_row = Ragged.of_lengths(
        indices.to_numpy(), ids.value_lengths().fill_null(0).to_numpy()
    )
    return (
        Ragged.of_binary(tokens.take(indices_by_row.values))
        .merged(indices_by_row.offsets)
        .to_binary()
    )


def _packets_to_batch(parcels: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(parcels), _PACKET_SCHEMA)


def _iter_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        packet
        for batch in batches
        for row in range(len(batch))
        for packet in batch.slice(row, 1).to_pylist()
    )


def _pack_ragged(rows: Ragged) -> dict:
    values = (
        _compress_bytes(rows.values)
        if rows.values.dtype == np.uint8
        else _compress_integers(rows.values)
    )
    return {"lengths": _compress_integers(rows.lengths), "values": values}


def _unpack_words(packet: dict) -> Ragged:
    word_bytes = np.frombuffer(zstandard.decompress(packet["values"][0]), np.uint8)
    return Ragged.of_lengths(word_bytes, _decompress_integers(packet["lengths"]))


def _unpack_integers(packet: dict) -> Ragged:
    return Ragged.of_lengths(
        _decompress_integers(packet["values"]), _decompress_integers(packet["lengths"])
    )


def _compress_bytes(data: np.ndarray) -> list[bytes]:
    return [zstandard.compress(data.tobytes(), 6)]


def _compress_integers(values: np.ndarray) -> list[bytes]:
    """Varint-encode integers into byte planes, lowest seven bits first, and compress each plane separately."""
    if not len(values):
        return []
    has_more = values > 0x7F
    low_bytes = values.astype(np.uint8) | has_more.view(np.uint8) << 7
    return _compress_bytes(low_bytes) + _compress_integers(
        values.compress(has_more) >> 7
    )


def _decompress_integers(planes: list[bytes]) -> np.ndarray:
    if not planes:
        return np.empty(0, np.uint32)
    low_bytes = np.frombuffer(zstandard.decompress(planes[0]), np.uint8)
    values = (low_bytes & 0x7F).astype(np.uint32)
    values[np.flatnonzero(low_bytes > 0x7F)] |= _decompress_integers(planes[1:]) << 7
    return values
