"""Store a corpus as a single sequence of token ids, encoded with directly addressable codes.

A store is a directory with two Parquet tables:

- ``segments`` has one row per run of whole documents: its ``shard``, its ``offset`` in that shard, ``n_tokens``, the
  ``doc_ids`` with their ``lengths``, and the code ``levels``, left uncompressed to allow random access.
- ``shards`` has the ``start`` of each shard in the sequence. It is written last and serves as the completion marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsky.llm import addressable_codes as codes
from fieldsky.llm.batches import SLICE_BYTES, map_batches, iter_slices
from fieldsky.llm.expressions import whole_text
from fieldsky.llm.tokenizing import TextEncoder
from fieldsky.llm.words import as_list, counts_to_offsets, pack_uint32_ids
from fieldsky.operators.relational import broadcast_if_small, with_shuffle_hint

_SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    f"levels array<{codes.LEVEL_TYPE}>"
)
_SHARD_SCHEMA = "shard int, start long"
# A segment is about a megabyte, so the writer must check the row group size after every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_POSITION_BUCKET_BITS = 18


def _parse_levels(segment: dict) -> list[codes.Level]:
    return [codes.Level(**level) for level in segment["levels"]]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for segment in _iter_rows(batches):
        token_ids = codes.decode(_parse_levels(segment), segment["n_tokens"])
        lengths = np.array(segment["lengths"])
        yield [
            segment["doc_ids"],
            segment["start"] + counts_to_offsets(lengths)[:-1],
            lengths,
            pack_uint32_ids(token_ids, lengths),
        ]


def _read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for segment in _iter_rows(batches):
        positions = np.array(segment["positions"])
        yield [
            positions,
            codes.access(_parse_levels(segment), positions - segment["start"]),
        ]


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store."""

    spark: SparkSession
    path: str

    def segments(self) -> DataFrame:
        """Return the segments, each with the global position of its first token as ``start``."""
        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")
        segments_df = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            f"{self.path}/segments"
        )
        return segments_df.join(broadcast_if_small(shards_df), "shard").withColumn(
            "start", F.col("start") + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""
        return map_batches(
            self.segments(),
            _read_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""
        segments_df = self.segments()
        first_position = F.col("start")
        last_position = F.col("start") + F.col("n_tokens") - 1
        buckets = F.sequence(
            F.shiftright(first_position, _POSITION_BUCKET_BITS),
            F.shiftright(last_position, _POSITION_BUCKET_BITS),
        )
        segment_index_df = segments_df.select(
            "start", "n_tokens", F.explode(buckets).alias("stretch")
        )
        segment_positions_df = (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("stretch", F.shiftright("position", _POSITION_BUCKET_BITS))
            .join(with_shuffle_hint(segment_index_df), "stretch")
            .filter(F.col("position").between(first_position, last_position))
            .groupBy("start")
            .agg(F.collect_list("position").alias("positions"))
        )
        matched_segments_df = segments_df.select("start", "levels").join(
            broadcast_if_small(segment_positions_df), "start"
        )
        return map_batches(
            matched_segments_df, _read_positions, "position long, token_id long"
        )


@dataclass(frozen=True)
class _SegmentWriter:
    encoder: TextEncoder
    end_id: int
    segment_bytes: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        end_token_bytes = self.end_id.to_bytes(4, "little")
        offset = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"], self.segment_bytes):
                encoded_docs = as_list(self.encoder(batch["text"][row_slice]))
                token_ids = np.frombuffer(
                    end_token_bytes.join([*encoded_docs, b""]), "<u4"
                )
                lengths = [len(encoded_doc) // 4 + 1 for encoded_doc in encoded_docs]
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                yield [
                    batch["shard"][:1],
                    [offset],
                    [len(token_ids)],
                    [doc_ids],
                    [lengths],
                    [codes.encode(token_ids)],
                ]
                offset += len(token_ids)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = SLICE_BYTES,
) -> TokenStore:
    """Tokenize the documents, append ``end_id`` to each and write them to a new directory in ``doc_id`` order.

    Each range partition becomes a shard, written by its own task. Each ``segment_bytes`` of text becomes a segment
    with chunk widths chosen for its data. Only the driver needs access to the tokenizer file.

    A null or empty text is stored as just ``end_id``, and long texts are never split. Null ids sort first, ties on
    the id are broken by a hash of the text, and duplicate rows are preserved. Extra columns are ignored. An
    empty table produces an empty store.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    writer = _SegmentWriter(
        TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
        end_id,
        segment_bytes,
    )
    map_batches(sorted_df, writer, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    # The aggregate has only one row per write task, so an unpartitioned window is safe for the running total.
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    shard_sizes_df = segments_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes_df.select("shard", shard_start.alias("start")).write.parquet(
        f"{path}/shards"
    )
    return TokenStore(spark, path)
