"""Store token ids in raw binary shards, with a minimal perfect hash index from document keys to locations.

A store is a folder containing:

- ``shard-*.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
- ``index-*.mph``: one index part, with the perfect hash pilots for its keys, then an ``INDEX_ENTRY_DTYPE`` per slot.
- ``keys/``: a Parquet table of document keys, since a perfect hash cannot enumerate its keys.
- ``manifest.json``: the id dtype and the committed files. Each task attempt uses a unique file name and the manifest
  is written last, so a lost executor or an aborted job never leaves a partial store that looks complete.

A key is a ``doc_id`` and an ``occurrence``: the zero-based row number among rows with that id, ordered by text.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from skyledger.llm.batches import select_ids_and_texts, map_rows, slice_text_batches
from skyledger.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from skyledger.llm.token_encoding import TextEncoder
from skyledger.llm.words import mix64
from skyledger.sources import folders

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<i8"), ("shard", "<i4")]
)
KEYS_PER_INDEX_PART = 2**20
ENCODE_BATCH_BYTES = 2**23

_LOCATION_COLUMNS = ("shard", "offset", "length")
_KEY_LOCATION_SCHEMA = (
    "doc_id long, occurrence long, shard int, offset long, length long"
)


@dataclass(frozen=True)
class TokenStore:
    path: str
    id_type: str
    # (file name, token count) per shard and (file name, key count) per index part. Empty ones have no file.
    shards: list[tuple[str | None, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        with _open_input_file(f"{path}/manifest.json") as manifest:
            return cls(**{**json.load(manifest), "path": path})

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray:
        """Return a document's token ids in three small reads at any store size. Raise ``KeyError`` for an unknown key."""
        key_hash = _hash_keys(
            pa.array([doc_id], pa.int64()), pa.array([occurrence], pa.int64())
        )
        file_name, num_slots = self.parts[
            _assign_index_parts(key_hash, len(self.parts))[0]
        ]
        if num_slots:
            with _open_input_file(f"{self.path}/{file_name}") as index_file:
                slot = compute_slots(
                    key_hash,
                    _read_array(
                        index_file,
                        PILOT_DTYPE,
                        compute_buckets(key_hash, num_slots)[0],
                        1,
                    ),
                    num_slots,
                )[0]
                (entry,) = _read_array(
                    index_file,
                    INDEX_ENTRY_DTYPE,
                    slot,
                    1,
                    after=bucket_count(num_slots) * PILOT_DTYPE.itemsize,
                )
            if entry["fingerprint"] == key_hash[0, 0]:
                with _open_input_file(
                    f"{self.path}/{self.shards[entry['shard']][0]}"
                ) as shard_file:
                    return _read_array(
                        shard_file,
                        np.dtype(self.id_type),
                        entry["offset"],
                        entry["length"],
                    )
        raise KeyError((doc_id, occurrence))

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("doc_id long, occurrence long").parquet(
            f"{self.path}/keys"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` in the index in bulk and read their documents. Unknown keys are dropped.

        Returns ``doc_id``, ``occurrence``, ``start`` (the document's token offset across all shards), and ``ids`` as
        little-endian unsigned 32-bit integers.
        """
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)
        partitioned_keys = _repartition_by_index_part(
            keys.select(col("doc_id").cast("long"), col("occurrence").cast("long")),
            len(self.parts),
        )
        locations = partitioned_keys.mapInArrow(
            partial(_look_up_locations, broadcast_store), _KEY_LOCATION_SCHEMA
        )
        sorted_locations = locations.repartitionById(
            max(len(self.shards), 1), "shard"
        ).sortWithinPartitions("offset")
        schema = "doc_id long, occurrence long, start long, ids binary"
        return map_rows(
            sorted_locations, partial(_read_documents, broadcast_store), schema
        )


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a new store at ``path`` in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Null ids sort first, and duplicate rows are kept. ``path`` must be
    accessible to PyArrow and every executor; ``tokenizer_path`` is read only on the driver.
    """
    spark = docs.sparkSession
    path = folders.absolute_path(spark, path)
    encoder = TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    id_type = "<u2" if max(encoder.greatest_id, end_id) < 2**16 else "<u4"
    sorted_docs = (
        select_ids_and_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_shard = partial(
        _write_shard, path, spark.sparkContext.broadcast(encoder), end_id, id_type
    )
    written_keys = sorted_docs.withColumn("shard", spark_partition_id()).mapInArrow(
        write_shard, f"{_KEY_LOCATION_SCHEMA}, file string"
    )
    written_keys.write.parquet(f"{path}/keys")

    locations = spark.read.schema(written_keys.schema).parquet(f"{path}/keys")
    shards = (
        locations.groupBy("shard", "file")
        .agg(F.sum("length"), F.count("*").alias("keys"))
        .collect()
    )
    num_parts = max(
        len(shards), sum(shard["keys"] for shard in shards) // KEYS_PER_INDEX_PART + 1
    )
    partitioned_locations = _repartition_by_index_part(
        locations.drop("file"), num_parts
    )
    parts = partitioned_locations.mapInArrow(
        partial(_write_index_part, path), "part int, file string, keys long"
    ).collect()
    num_shards = max((shard["shard"] + 1 for shard in shards), default=0)
    store = TokenStore(
        path,
        id_type,
        _build_file_list(shards, num_shards),
        _build_file_list(parts, num_parts),
    )
    with _open_output_stream(f"{path}/manifest.json") as manifest:
        manifest.write(json.dumps(asdict(store)).encode())
    return store


def _build_file_list(files: list[tuple], count: int) -> list[tuple[str | None, int]]:
    files_by_index = {index: (file_name, size) for index, file_name, size, *_ in files}
    return [files_by_index.get(index, (None, 0)) for index in range(count)]


def _hash_keys(doc_ids: pa.Array, occurrences: pa.Array) -> np.ndarray:
    """Return two hashes per key that together identify it uniquely. The first is also the stored fingerprint."""
    unsigned_ids = doc_ids.fill_null(0).to_numpy().view(np.uint64)
    discriminator = (
        2 * occurrences.to_numpy() + doc_ids.is_null().to_numpy(zero_copy_only=False)
    ).view(np.uint64)
    fingerprint = mix64(unsigned_ids ^ mix64(discriminator, 1), 2)
    return np.column_stack(
        [fingerprint, mix64(mix64(fingerprint, 3) ^ discriminator, 4)]
    )


def _assign_index_parts(key_hashes: np.ndarray, num_parts: int) -> np.ndarray:
    return (key_hashes[:, 1] % num_parts).astype(np.int32)


def _repartition_by_index_part(keys: DataFrame, num_parts: int) -> DataFrame:
    """Add each key's index ``part`` and repartition to one Spark partition per part."""

    @arrow_udf("int")
    def assign_part(doc_ids: pa.Array, occurrences: pa.Array) -> pa.Array:
        return pa.array(
            _assign_index_parts(_hash_keys(doc_ids, occurrences), num_parts)
        )

    return keys.withColumn("part", assign_part("doc_id", "occurrence")).repartitionById(
        num_parts, "part"
    )


def _write_shard(
    path: str,
    encoder: Broadcast,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sliced_batches = slice_text_batches(batches, ENCODE_BATCH_BYTES)
    if (first_batch := next(sliced_batches, None)) is None:
        return
    file_name = f"shard-{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    prev_doc_id = object()
    occurrence = 0
    with _open_output_stream(f"{path}/{file_name}") as shard_file:
        for batch in chain([first_batch], sliced_batches):
            ids, batch_offsets = encoder.value.encode(batch["text"])
            shard_file.write(
                np.insert(ids.astype(id_type), batch_offsets[1:], end_id).data
            )
            shard_offsets = (
                tokens_written + batch_offsets + np.arange(len(batch_offsets))
            )
            tokens_written, occurrences = shard_offsets[-1], []
            for doc_id in batch["doc_id"].to_pylist():
                prev_doc_id, occurrence = doc_id, (
                    occurrence + 1 if doc_id == prev_doc_id else 0
                )
                occurrences.append(occurrence)
            locations = {
                "shard": batch["shard"],
                "offset": shard_offsets[:-1],
                "length": np.diff(shard_offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "occurrence": occurrences,
                    **locations,
                    "file": pa.repeat(file_name, len(batch)),
                }
            )


def _write_index_part(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    locations = pa.concat_batches(batches)
    key_hashes = _hash_keys(locations["doc_id"], locations["occurrence"])
    pilots = find_pilots(key_hashes)
    entries = np.zeros(len(key_hashes), INDEX_ENTRY_DTYPE)
    slots = compute_slots(
        key_hashes,
        pilots[compute_buckets(key_hashes, len(key_hashes))],
        len(key_hashes),
    )
    entries["fingerprint"][slots] = key_hashes[:, 0]
    for field in _LOCATION_COLUMNS:
        entries[field][slots] = locations[field].to_numpy()
    file_name = f"index-{locations['part'][0].as_py():06d}-{uuid.uuid4().hex}.mph"
    with _open_output_stream(f"{path}/{file_name}") as index_file:
        index_file.write(pilots.tobytes() + entries.tobytes())
    yield pa.record_batch(
        {"part": locations["part"][:1], "file": [file_name], "keys": [len(key_hashes)]}
    )


def _look_up_locations(
    store: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, part_batches in groupby(
        batches, key=lambda batch: batch["part"][0].as_py()
    ):
        name, num_slots = store.value.parts[part]
        if not num_slots:
            continue
        with _open_input_file(f"{store.value.path}/{name}") as index_file:
            pilots = _read_array(index_file, PILOT_DTYPE, 0, bucket_count(num_slots))
            entries = _read_array(
                index_file, INDEX_ENTRY_DTYPE, 0, num_slots, after=pilots.nbytes
            )
        for key_batch in part_batches:
            key_columns = {name: key_batch[name] for name in ("doc_id", "occurrence")}
            key_hashes = _hash_keys(*key_columns.values())
            candidates = entries[
                compute_slots(
                    key_hashes,
                    pilots[compute_buckets(key_hashes, num_slots)],
                    num_slots,
                )
            ]
            locations = pa.record_batch(
                {
                    **key_columns,
                    **{field: candidates[field].copy() for field in _LOCATION_COLUMNS},
                }
            )
            yield locations.filter(candidates["fingerprint"] == key_hashes[:, 0])


def _read_documents(store: Broadcast, placed: Iterator[tuple]) -> Iterator[tuple]:
    file_names, sizes = zip(*store.value.shards) if store.value.shards else ((), ())
    shard_starts = list(accumulate(sizes, initial=0))
    id_type = np.dtype(store.value.id_type)
    for shard_index, rows in groupby(placed, key=lambda row: row[2]):
        with _open_input_file(
            f"{store.value.path}/{file_names[shard_index]}"
        ) as shard_file:
            for doc_id, occurrence, _, offset, length in rows:
                ids = _read_array(shard_file, id_type, offset, length).astype("<u4")
                yield doc_id, occurrence, shard_starts[
                    shard_index
                ] + offset, ids.tobytes()


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, index: int, count: int, after: int = 0
) -> np.ndarray:
    """Read ``count`` items starting at ``index`` from an array at byte offset ``after``. Raise if the file is too short."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, after + int(index) * dtype.itemsize),
        dtype,
        count,
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_input_file(resolved_path)


def _open_output_stream(path: str) -> pa.NativeFile:
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_output_stream(resolved_path)
