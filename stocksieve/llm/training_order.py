"""Write token sequences in training order as fixed-stride binary shards.

Each document's token ids, followed by an end-of-text id, are concatenated into one stream that is
split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a global
position, its *slot*, and slots are range-partitioned into shards. A trainer reads the shards
sequentially and can resume at any slot by computing its byte offset from the stride::

    <folder>/layout.json                    commit marker: written last, once the output is complete
    <folder>/<attempt>/shard-000000.bin     little-endian token ids, no header
    <folder>/<attempt>/spans/               Parquet index mapping document spans to slots

Texts are tokenised twice, first to count tokens and then to pack sequences. This avoids storing a
tokenised copy of the corpus, and tokens are shuffled only once, directly to their shard.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm.batches import bounded_slices, sizes_to_offsets, sizes_of
from stocksieve.llm.bpe import SLICE_BYTES, Tokenizer
from stocksieve.llm.frames import fixed_splits, get_shuffle_partitions, to_valid_utf8
from stocksieve.session import materialize
from stocksieve.sources import files

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 4096

_FEISTEL_ROUNDS = 6
_SEQUENCES_PER_READ = 256
_SPAN_SCHEMA = "doc_id bigint, doc_offset bigint, start bigint, n_tokens bigint"
_SLOT_SCHEMA = f"slot bigint, sequence bigint, spans array<struct<{_SPAN_SCHEMA}>>"
_INPUT_CHANGED_MESSAGE = "The documents changed after their tokens were counted"


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of 0 .. ``size`` - 1 determined by ``key``.

    The Feistel network's domain is rounded up to a power of four. Out-of-range results are
    permuted again until they are below ``size`` (cycle-walking; Black and Rogaway, 2002).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")[
        :_FEISTEL_ROUNDS
    ]
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (_splitmix64_finalize(right + round_key) & mask)
        permuted[pending] = (left << half_bits) | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


@dataclass(frozen=True)
class Layout:
    """Output metadata that maps each slot to a shard and offset. Reads need no Spark session."""

    folder: str
    attempt: str
    key: str
    n_tokens: int
    end_id: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, folder: str) -> "Layout":
        """Load the layout of the completed output in ``folder``, an absolute path or URI."""
        file_system, path = _resolve_filesystem(f"{folder}/layout.json")
        with file_system.open_input_stream(path) as stream:
            return cls(**{**json.loads(stream.read()), "folder": folder})

    @property
    def dtype(self) -> np.dtype:
        """The token dtype: uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.dtype.itemsize

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def spans_path(self) -> str:
        """The path of the Parquet table read by :func:`read_spans`."""
        return f"{self.folder}/{self.attempt}/spans"

    def shard_path(self, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/{self.attempt}/shard-{shard:06d}.bin"

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots [start, stop) in order, as 2-D batches of bounded size."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, slot_offset = divmod(start, self.sequences_per_shard)
            end = min(stop, self.slots(shard).stop)
            file_system, path = _resolve_filesystem(self.shard_path(shard))
            with file_system.open_input_file(path) as file:
                file.seek(slot_offset * self.stride)
                for slot in range(start, end, _SEQUENCES_PER_READ):
                    n_rows = min(_SEQUENCES_PER_READ, end - slot)
                    token_ids = np.frombuffer(
                        file.read(n_rows * self.stride), self.dtype
                    )
                    yield token_ids.reshape(n_rows, self.sequence_length)
            start = end


def _iter_key_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key, batch slice) for each run of consecutive equal ``keys``."""
    is_run_end = np.append(keys[1:] != keys[:-1], True)[: len(keys)]
    return (
        (int(keys[row_slice.start]), batch[row_slice])
        for row_slice in bounded_slices(is_run_end, 1)
    )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, start_offset: int, layout: Layout
) -> tuple[pa.RecordBatch, int]:
    """Split tokenised documents at sequence boundaries and return (fragments, end offset).

    ``start_offset`` is the position of the first document in the global token stream.
    """
    seq_length = layout.sequence_length
    doc_lengths = sizes_of(token_ids)
    tokens = token_ids.flatten().to_numpy().astype(layout.dtype)
    stream = np.insert(tokens, np.cumsum(doc_lengths), layout.end_id)
    doc_bounds = start_offset + sizes_to_offsets(doc_lengths + 1)
    end_offset = int(doc_bounds[-1])
    if end_offset > layout.n_tokens:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    seq_ids = np.arange(start_offset // seq_length, -(-end_offset // seq_length))
    seq_bounds = np.append(np.maximum(seq_ids * seq_length, start_offset), end_offset)

    span_bounds = np.union1d(doc_bounds, seq_bounds)
    doc_indices = doc_bounds.searchsorted(span_bounds[:-1], "right") - 1
    spans = pa.StructArray.from_arrays(
        [
            doc_ids.take(doc_indices),
            span_bounds[:-1] - doc_bounds[doc_indices],
            span_bounds[:-1] % seq_length,
            np.diff(span_bounds),
        ],
        ["doc_id", "doc_offset", "start", "n_tokens"],
    )
    if end_offset == layout.n_tokens:
        stream = np.pad(
            stream, (0, -end_offset % seq_length), constant_values=layout.end_id
        )
    fragments = {
        "slot": permute(seq_ids, layout.n_sequences, layout.key),
        "sequence": seq_ids,
        "spans": pa.ListArray.from_arrays(span_bounds.searchsorted(seq_bounds), spans),
        "start": seq_bounds[:-1] % seq_length,
        "data": pa.array(
            [
                fragment.tobytes()
                for fragment in np.split(stream, seq_bounds[1:-1] - start_offset)
            ]
        ),
    }
    return pa.record_batch(fragments), end_offset


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    split_offsets: Mapping[int, int],
    tokenizer: Tokenizer,
    layout: Layout,
) -> Iterator[pa.RecordBatch]:
    next_offsets = {}
    for batch in batches:
        for split, docs in _iter_key_runs(batch, batch["split"].to_numpy()):
            for row_slice in bounded_slices(sizes_of(docs["text"]), SLICE_BYTES):
                token_ids = tokenizer.encode_batch(docs["text"][row_slice])
                start_offset = next_offsets.get(split, split_offsets[split])
                fragments, next_offsets[split] = _pieces(
                    docs["doc_id"][row_slice], token_ids, start_offset, layout
                )
                yield fragments


def _write_shards(
    batches: Iterable[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted sequence fragments into shard files.

    Writes are idempotent: a retried task renames an identical temporary file into place.
    """
    runs = (
        run
        for batch in batches
        for run in _iter_key_runs(
            batch, batch["slot"].to_numpy() // layout.sequences_per_shard
        )
    )
    for shard, shard_runs in groupby(runs, lambda run: run[0]):
        file_system, path = _resolve_filesystem(layout.shard_path(shard))
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as file:
            for _, fragments in shard_runs:
                file.writelines(fragment.as_buffer() for fragment in fragments["data"])
                yield fragments.select(["slot", "sequence", "spans"])
            if file.tell() != len(layout.slots(shard)) * layout.stride:
                raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        file_system.move(temp_path, path)


def _compute_split_offsets(
    texts: DataFrame, tokenizer: Tokenizer
) -> tuple[dict[int, int], int]:
    """Return each input split's start offset in the token stream, and the total token count."""
    token_counts = texts.select("origin", (tokenizer.count() + 1).alias("n_tokens"))
    split_totals = token_counts.groupBy("origin").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    split_totals = sorted(
        split_totals.withColumn("split", F.xxhash64("origin")).collect()
    )
    offsets = list(accumulate((row.n_tokens for row in split_totals), initial=0))
    return {row.split: offsets[i] for i, row in enumerate(split_totals)}, offsets[-1]


def _write_sequences(
    texts: DataFrame,
    split_offsets: Mapping[int, int],
    tokenizer: Tokenizer,
    layout: Layout,
) -> None:
    spark = texts.sparkSession
    broadcast_offsets = spark.sparkContext.broadcast(split_offsets)
    docs = texts.select(
        F.xxhash64("origin").alias("split"), "doc_id", to_valid_utf8().alias("text")
    )
    fragments = docs.mapInArrow(
        lambda batches: _tokenize_and_split(
            batches, broadcast_offsets.value, tokenizer, layout
        ),
        f"{_SLOT_SCHEMA}, start bigint, data binary",
    )
    n_shards = max(layout.n_shards, 1)
    n_partitions = min(n_shards, get_shuffle_partitions(spark))
    partition_id = F.expr(
        f"int(slot div {layout.sequences_per_shard} * {n_partitions} div {n_shards})"
    )
    sorted_fragments = fragments.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("slot", "start")
    slot_metadata = sorted_fragments.mapInArrow(
        partial(_write_shards, layout=layout), _SLOT_SCHEMA
    )
    slot_metadata.select("slot", "sequence", F.inline("spans")).write.parquet(
        layout.spans_path
    )


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: str = "0",
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    stored: bool = False,
) -> Layout:
    """Tokenise ``docs`` and write the packed sequences to ``folder``, permuted by ``key``.

    Documents are packed in input order, which must be the same on every read. Set ``stored`` when
    ``docs`` is a file scan with no shuffle, which guarantees this; the output is then independent
    of the cluster. Otherwise the documents are checkpointed first.

    A null or empty text yields a single end-of-text id, the first id after the tokenizer's
    vocabulary. Long texts span multiple sequences, and the last sequence is padded with that id.
    Duplicate rows are preserved, columns other than ``doc_id`` and ``text`` are ignored, and empty
    input produces no shards. Raises ``FileExistsError`` if ``folder`` contains a completed output;
    a failed job is safe to rerun.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/layout.json"):
        raise FileExistsError(f"{folder} already holds a training order")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    input_split = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.spark_partition_id()
    )
    texts = (texts if stored else materialize(texts)).withColumn("origin", input_split)
    with fixed_splits(spark):
        split_offsets, n_tokens = _compute_split_offsets(texts, tokenizer)
        attempt_id = uuid.uuid4().hex[:8]
        layout = Layout(
            folder,
            attempt_id,
            key,
            n_tokens,
            tokenizer.n_ids,
            sequence_length,
            sequences_per_shard,
        )
        _write_sequences(texts, split_offsets, tokenizer, layout)
    files.publish_text(spark, f"{folder}/layout.json", json.dumps(asdict(layout)))
    return layout


def read_spans(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the span index, with one row per contiguous document span within a sequence.

    A span has ``n_tokens`` tokens and begins at ``doc_offset`` in the document and at ``start`` in
    the ``slot``. ``sequence`` is the sequence's index in the stream before permutation.
    """
    path = files.escape_glob(layout.spans_path)
    return spark.read.schema(f"slot bigint, sequence bigint, {_SPAN_SCHEMA}").parquet(
        path
    )


def read_records(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read each slot's raw bytes from the shard files as (slot, shard, byte_offset, record)."""

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots = layout.slots(shard)
            for sequences in layout.read(slots.start, slots.stop):
                records = pa.array([sequence.tobytes() for sequence in sequences])
                yield pa.record_batch(
                    {"slot": pa.array(slots[: len(sequences)]), "record": records}
                )
                slots = slots[len(sequences) :]

    n_partitions = max(1, min(layout.n_shards, get_shuffle_partitions(spark)))
    shards = spark.range(0, layout.n_shards, numPartitions=n_partitions)
    return shards.mapInArrow(read_shards, "slot bigint, record binary").select(
        "slot",
        F.expr(f"int(slot div {layout.sequences_per_shard})").alias("shard"),
        (F.col("slot") % layout.sequences_per_shard * layout.stride).alias(
            "byte_offset"
        ),
        "record",
    )
