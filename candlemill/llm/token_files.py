"""Compact binary token id files for training jobs, sorted by ascending ``doc_id``.

Token ids are remapped to their frequency rank in the corpus, most frequent first, so that most fit in one byte of the
``varbyte`` variable-length encoding. All numbers are little-endian. An output folder contains:

``ids_by_rank.u32``
    The lookup table from rank to token id.
``shard-*.svb``
    One ``doc_id`` range per file, stored as a sequence of frames. A frame has a header of four int64 values (the
    counts of documents, leading null ``doc_id`` values, control bytes and data bytes), followed by the documents'
    int64 ``doc_id`` values, their int64 lengths, all control bytes, and all data bytes.
``index``
    A Parquet table with one row per frame: ``file``, ``offset``, ``size``, ``first_doc_id``, ``n_tokens`` and
    ``start`` (the number of preceding tokens). It is written last and acts as the manifest: only the files it lists
    are read, so orphan files from failed or retried tasks are harmless.

In DataFrames, ``ids`` is a binary column of unsigned 32-bit integers, readable with ``numpy.frombuffer``. The write
path also accepts ``ids16``, with unsigned 16-bit integers, which halves the data to transfer and compress.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill import files
from candlemill.llm import varbyte
from candlemill.llm.chunks import ChunkCache, split_before_words, strung_together
from candlemill.llm.frames import (
    select_id_and_text,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from candlemill.llm.memory import limit_buffers
from candlemill.llm.ragged import Ragged, slice_batches
from candlemill.llm.vocabulary import read_vocabulary_file
from candlemill.session import materialize

FRAME_BYTES = 1 << 19
MAX_VOCABULARY = 1 << 21

_RANK_FILE = "ids_by_rank.u32"
_HEADER_FIELDS = 4
_ID_TYPES = {"ids": "<u4", "ids16": "<u2"}
# The tokenizer is fastest on inputs of a few hundred bytes.
_CHUNKS_PER_CALL = 32
_ENCODED_SCHEMA = "shard int, doc_id long, n_tokens long, control binary, data binary"
_FRAME_INDEX_SCHEMA = (
    "file string, offset long, size long, first_doc_id long, n_tokens long"
)


def tokenize(
    documents: DataFrame, tokenizer_path: str | Path, end_id: int, compact: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row, using a byte-level tokenizer file from the tokenizers library.

    ``end_id`` is appended to every document and is the only token for a null or empty ``text``. Special-token strings
    are treated as plain text. Rows with a null or duplicate ``doc_id`` each get their own result. Other columns are
    ignored. With ``compact``, ``ids16`` replaces ``ids`` if all vocabulary ids and ``end_id`` fit in 16 bits.
    """
    definition = read_vocabulary_file(tokenizer_path).decode()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        config["normalizer"]
        or not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            f"{tokenizer_path} is not a byte-level tokenizer that leaves its input unchanged"
        )
    fits_16_bits = (
        compact
        and max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
    )
    column = "ids16" if fits_16_bits else "ids"
    limit_buffers(documents.sparkSession)
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    tokenize_fn = partial(
        _tokenize_batches, definition=broadcast_definition, end_id=end_id, column=column
    )
    return select_id_and_text(documents).mapInArrow(
        tokenize_fn, f"doc_id long, {column} binary"
    )


def write_token_files(
    tokens: DataFrame, folder: str, shards: int | None = None
) -> None:
    """Write ``doc_id`` and ``ids`` or ``ids16`` to a new ``folder`` accessible to both Spark and PyArrow.

    Null ``ids`` are stored as empty sequences. Null ``doc_id`` values sort first; rows with a duplicate ``doc_id`` are
    all kept, ordered by token count and then encoded bytes. At most ``shards`` shard files are written (default:
    ``spark.sql.shuffle.partitions``). Token ids must be below MAX_VOCABULARY, because their counts are collected to
    the driver. Frequency ties are broken by id.
    """
    spark = tokens.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    shards = shards or get_shuffle_partitions(spark)
    column = next((name for name in _ID_TYPES if name in tokens.columns), "ids")
    tokens = materialize(
        tokens.select(F.col("doc_id").cast("long"), column),
        "tokens",
        compression="zstd",
    )
    ids_by_rank = _ids_by_frequency(tokens, column)
    file_system, path = _resolve_arrow_path(spark, folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{_RANK_FILE}") as stream:
        stream.write(ids_by_rank.tobytes())

    quantiles = F.from_json(
        F.lit(str([shard_id / shards for shard_id in range(shards)])), "array<double>"
    )
    shard_bounds = (
        tokens.agg(
            F.percentile_approx("doc_id", quantiles, max(10_000, 10 * shards))
        ).first()[0]
        or []
    )
    plan = spark.sparkContext.broadcast(
        (ids_by_rank, np.array(shard_bounds[1:], np.int64))
    )
    frames = (
        tokens.mapInArrow(
            partial(_encode_batches, plan=plan, column=column), _ENCODED_SCHEMA
        )
        .repartitionById(shards, "shard")
        .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
        .mapInArrow(
            partial(_write_shard, file_system=file_system, path=path),
            _FRAME_INDEX_SCHEMA,
        )
    )
    sort_keys = [F.col("file"), F.col("offset")]
    index = with_exclusive_prefix_sum(
        materialize(frames, "frames"), sort_keys, F.col("n_tokens"), "start"
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    file_system, path = _resolve_arrow_path(spark, folder)
    frames = spark.read.parquet(f"{folder}/index").repartition(
        get_shuffle_partitions(spark), "file", "offset"
    )
    read_fn = partial(_read_frames, file_system=file_system, path=path)
    return frames.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Resolve ``folder`` as Spark would and return the equivalent PyArrow file system and path."""
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return FileSystem.from_uri(
        hadoop_fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a:", "s3:", 1)
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    column: str = "ids",
) -> Iterator[pa.RecordBatch]:
    # Attach the cache to the broadcast: a Python worker keeps it while its tasks use it, then releases both together.
    if not hasattr(definition, "ids_of"):
        definition.ids_of = ChunkCache(_build_chunk_encoder(definition.value))
    for batch in slice_batches(batches, "text"):
        chunks, doc_offsets = split_before_words(Ragged.of_binary(batch["text"]))
        ids = definition.ids_of(chunks).merged(doc_offsets)
        values = np.insert(
            ids.values.astype(_ID_TYPES[column], copy=False), ids.offsets[1:], end_id
        )
        terminated_ids = Ragged.of_lengths(values, ids.lengths + 1)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], column: terminated_ids.to_binary()}
        )


def _build_chunk_encoder(definition: str) -> Callable[[Ragged], Ragged]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level tokens have one character per byte, so their lengths locate the chunk boundaries in the ids.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_chunks(chunks: Ragged) -> Ragged:
        ids = array("I")
        for text in strung_together(chunks, _CHUNKS_PER_CALL):
            ids.fromlist(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
        ids = np.asarray(ids, np.uint32)
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(token_lengths[ids]), chunks.offsets, side="right"
            ),
        )

    return encode_chunks


def _ids_by_frequency(tokens: DataFrame, column: str) -> np.ndarray:
    partial_counts = tokens.select(column).mapInArrow(
        partial(_count_ids, column=column), "id long, n long"
    )
    counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n"))
    return (
        counts.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _count_ids(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(MAX_VOCABULARY, np.int64)
    for batch in slice_batches(batches, column):
        ids = Ragged.of_binary(batch[column], _ID_TYPES[column]).values
        if ids.max(initial=0) >= MAX_VOCABULARY:
            raise ValueError(f"Token ids must be below {MAX_VOCABULARY}")
        counts = np.bincount(ids)
        totals[: len(counts)] += counts
    seen_ids = np.flatnonzero(totals)
    yield pa.record_batch({"id": seen_ids, "n": totals[seen_ids]})


def _encode_batches(
    batches: Iterable[pa.RecordBatch], plan: Broadcast, column: str
) -> Iterator[pa.RecordBatch]:
    ids_by_rank, shard_bounds = plan.value
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for batch in slice_batches(batches, column, FRAME_BYTES):
        ids = Ragged.of_binary(batch[column], _ID_TYPES[column])
        control, data = varbyte.encode(
            Ragged(ranks_by_id.take(ids.values), ids.offsets)
        )
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        shard_ids = np.searchsorted(shard_bounds, doc_ids).astype(np.int32)
        columns = [
            shard_ids,
            batch["doc_id"],
            ids.lengths,
            control.to_binary(),
            data.to_binary(),
        ]
        yield pa.record_batch(
            columns, ["shard", "doc_id", "n_tokens", "control", "data"]
        )


def _write_shard(
    batches: Iterable[pa.RecordBatch], file_system: FileSystem, path: str
) -> Iterator[pa.RecordBatch]:
    frames = slice_batches(batches, "data", FRAME_BYTES)
    if (first_frame := next(frames, None)) is None:
        return
    file_name = (
        f"shard-{first_frame['shard'][0].as_py():08d}-{uuid.uuid4().hex[:12]}.svb"
    )
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        for frame in chain([first_frame], frames):
            control, data = (
                Ragged.of_binary(frame["control"]).values,
                Ragged.of_binary(frame["data"]).values,
            )
            doc_ids, lengths = frame["doc_id"], frame["n_tokens"].to_numpy()
            header = [len(frame), doc_ids.null_count, len(control), len(data)]
            metadata = np.concatenate(
                [header, doc_ids.fill_null(0).to_numpy(), lengths], dtype="<i8"
            )
            offset = stream.tell()
            size = stream.write(metadata.tobytes() + control.tobytes() + data.tobytes())
            location = {"file": [file_name], "offset": [offset], "size": [size]}
            yield pa.record_batch(
                location | {"first_doc_id": doc_ids[:1], "n_tokens": [lengths.sum()]}
            )


def _read_frames(
    batches: Iterable[pa.RecordBatch], file_system: FileSystem, path: str
) -> Iterator[pa.RecordBatch]:
    with file_system.open_input_stream(f"{path}/{_RANK_FILE}") as stream:
        ids_by_rank = np.frombuffer(stream.read(), "<u4")
    for index_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{index_entry['file']}") as file:
            frame = file.read_at(index_entry["size"], index_entry["offset"])
        n_docs, n_null_ids, control_bytes, data_bytes = np.frombuffer(
            frame, "<i8", _HEADER_FIELDS
        )
        doc_ids, lengths = np.frombuffer(
            frame, "<i8", 2 * n_docs, 8 * _HEADER_FIELDS
        ).reshape(2, -1)
        encoded = np.frombuffer(
            frame,
            np.uint8,
            control_bytes + data_bytes,
            8 * (_HEADER_FIELDS + 2 * n_docs),
        )
        ranks = varbyte.decode(
            encoded[:control_bytes], encoded[control_bytes:], lengths
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
                "start": index_entry["start"] + ranks.offsets[:-1],
                "n_tokens": lengths,
                "ids": Ragged(
                    ids_by_rank.take(ranks.values), ranks.offsets
                ).to_binary(),
            }
        )
