"""Store a corpus as a single stream of token ids in compressed byte planes.

The stream is split into chunks with a fixed number of ids. Each chunk is transposed into byte
planes (all low bytes, then all second bytes, and so on), and each plane is compressed with
Zstandard. The high bytes vary little and compress well on their own; all-zero high planes are
omitted. A store is a directory with three tables:

- `chunks`: the planes of each chunk and the documents that overlap it;
- `chunk_index`: each chunk's stream position, file and plane sizes;
- `document_index`: each document's stream position.

Each task writes one segment, a range of doc ids, whose last chunk may be partial. Parquet is only a
container for the planes: with Spark's commit protocol, a lost executor leaves no partial file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from searoom.llm.arrays import to_binary_array
from searoom.llm.columns import document_id, sanitize_text
from searoom.llm.crowds import with_skew_salt
from searoom.llm.tokenizing import ID_TYPE, DocumentEncoder
from searoom.primitives.joins import lookup_join

CHUNK_IDS = 1 << 17
ZSTD_LEVEL = 1
ROW_GROUP_BYTES = 16 << 20
# A doc id (including null) with more rows than this may be salted across several segments.
ROWS_KEPT_TOGETHER = 1024

# For both chunks and documents, `offset` is measured in tokens from the start of the segment.
_ENTRY_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "documents": pa.list_(_ENTRY_TYPE),
        "plane_bytes": pa.list_(pa.int32()),
        "planes": pa.list_(pa.binary()),
    }
)
_FRAGMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, chunk_start long, ids binary"
)


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """Compress token ids into byte planes, low byte first, omitting all-zero high planes."""
    num_planes = max(1, (int(ids.max()).bit_length() + 7) // 8)
    planes = ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T[:num_planes]
    return [zstandard.compress(plane.tobytes(), ZSTD_LEVEL) for plane in planes]


def unpack_planes(planes: Sequence[bytes]) -> np.ndarray:
    """Decompress the output of `pack_planes` back into token ids."""
    raw_planes = (
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes
    )
    return sum(plane.astype(ID_TYPE) << (8 * i) for i, plane in enumerate(raw_planes))


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. DataFrames hold ids as binary values of little-endian uint32."""

    spark: SparkSession
    path: str

    def chunks(self) -> DataFrame:
        """Read the chunks without decompressing them."""
        return self.spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
            f"{self.path}/chunks"
        )

    def chunk_index(self) -> DataFrame:
        """Read each chunk's `segment`, `offset`, global `start`, `n_ids`, `plane_bytes`, `file`."""
        return self.spark.read.parquet(f"{self.path}/chunk_index")

    def document_index(self) -> DataFrame:
        """Read each document's `doc_id`, global `start` and `n_tokens`."""
        return self.spark.read.parquet(f"{self.path}/document_index")

    def read_documents(self) -> DataFrame:
        """Read the `doc_id`, `start`, `n_tokens` and `ids` of every document.

        Only documents that cross a chunk boundary are shuffled for reassembly.
        """
        segment_start = (col("start") - col("offset")).alias("base")
        segment_starts = self.chunk_index().select("segment", segment_start).distinct()
        chunks = lookup_join(self.chunks(), segment_starts, ["segment"])
        complete_docs, fragments = (
            chunks.mapInArrow(partial(_read_fragments, whole=whole), _FRAGMENT_SCHEMA)
            for whole in (True, False)
        )
        merged_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY chunk_start)")
        reassembled = fragments.groupBy("doc_id", "start", "n_tokens").agg(
            merged_ids.alias("ids")
        )
        return complete_docs.drop("chunk_start").unionByName(reassembled)

    def read_range(self, start: int, stop: int) -> np.ndarray:
        """Collect a small range of the stream, using the index to read only overlapping chunks."""
        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        parts = [np.empty(0, ID_TYPE)]
        for entry in self.chunk_index().where(overlaps).orderBy("start").collect():
            chunks = self.spark.read.parquet(f"{self.path}/chunks/{entry.file}")
            ids = unpack_planes(
                chunks.where(col("offset") == entry.offset).first().planes
            )
            parts.append(ids[max(start - entry.start, 0) : stop - entry.start])
        return np.concatenate(parts)


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int,
    chunk_ids: int = CHUNK_IDS,
) -> TokenStore:
    """Tokenize documents and write the ids to a new directory in ascending `doc_id` order.

    Each row is one document, never truncated and terminated by `end_id`; a null or empty text
    yields only that id. Null doc ids sort first, and duplicate doc ids are ordered by text. Other
    columns are ignored. Empty input produces an empty store.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)

    def encode_segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId()
        for index, (ids, entries) in enumerate(
            _build_chunks(encoder.encode(batches), chunk_ids)
        ):
            planes = pack_planes(ids)
            fields = (
                segment,
                index * chunk_ids,
                len(ids),
                entries,
                [*map(len, planes)],
                planes,
            )
            yield pa.record_batch([[field] for field in fields], schema=_CHUNK_SCHEMA)

    texts = docs.select(document_id(), sanitize_text())
    salted = with_skew_salt(texts, ["doc_id"], ["text"], ROWS_KEPT_TOGETHER)
    partitioned = salted.repartitionByRange("doc_id", "crowd_place").select(
        texts.columns
    )
    chunks = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_segment, from_arrow_schema(_CHUNK_SCHEMA)
    )
    parquet_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    chunks.write.options(**parquet_options).parquet(
        f"{path}/chunks", compression="none"
    )
    store = TokenStore(docs.sparkSession, path)
    _write_indexes(store)
    return store


def _build_chunks(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], chunk_ids: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Pack documents into fixed-size chunks, yielding each chunk's ids and document entries."""
    parts = []
    entries = []
    remaining = chunk_ids
    offset = 0
    for doc_ids, batch_ids, counts in encoded_batches:
        for doc_id, ids in zip(
            doc_ids.to_pylist(), np.split(batch_ids, np.cumsum(counts))
        ):
            entry = (doc_id, offset, len(ids))
            offset += len(ids)
            while len(ids):
                part, ids = ids[:remaining], ids[remaining:]
                parts.append(part)
                entries.append(entry)
                remaining -= len(part)
                if not remaining:
                    yield np.concatenate(parts), entries
                    parts, entries, remaining = [], [], chunk_ids
    if parts:
        yield np.concatenate(parts), entries


def _write_indexes(store: TokenStore) -> None:
    """Write both indexes, converting segment offsets to stream positions without reading planes."""
    chunks = (
        store.chunks().withColumn("file", col("_metadata.file_name")).drop("planes")
    )
    # One row per write task regardless of corpus size, so the unpartitioned window is safe.
    sizes = chunks.groupBy("segment").agg(F.sum("n_ids").alias("size"))
    base = F.sum("size").over(Window.orderBy("segment")) - col("size")
    with_base = lookup_join(
        chunks, sizes.select("segment", base.alias("base")), ["segment"]
    )
    start = (col("base") + col("offset")).alias("start")
    chunk_index = with_base.select(
        "segment", "offset", start, "n_ids", "plane_bytes", "file"
    )
    chunk_index.write.parquet(f"{store.path}/chunk_index")
    entries = with_base.select(
        "base", col("offset").alias("chunk_offset"), inline("documents")
    )
    doc_starts = entries.where(col("offset") >= col("chunk_offset"))
    doc_starts.select("doc_id", start, "n_tokens").write.parquet(
        f"{store.path}/document_index"
    )


def _read_fragments(
    batches: Iterable[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield single-chunk documents if `whole`, otherwise the fragments of multi-chunk documents."""
    for batch in batches:
        positions = (batch[name].to_pylist() for name in ("base", "offset"))
        for base, offset, entries, planes in zip(
            *positions, batch["documents"], batch["planes"]
        ):
            ids = unpack_planes(planes.as_py())
            doc_ids, offsets, n_tokens = entries.values.flatten()
            bounds = np.append(np.maximum(offsets.to_numpy() - offset, 0), len(ids))
            fragments = {
                "doc_id": doc_ids,
                "start": base + offsets.to_numpy(),
                "n_tokens": n_tokens,
                "chunk_start": np.full(len(doc_ids), base + offset),
                "ids": to_binary_array(ids, bounds).cast(pa.binary()),
            }
            is_complete = np.diff(bounds) == n_tokens.to_numpy()
            yield pa.record_batch(fragments).filter(is_complete == whole)
