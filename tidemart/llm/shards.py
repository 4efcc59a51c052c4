"""Store a tokenised corpus as compressed wavelet-matrix shards that serve as both data and index.

A folder contains the shard files and ``manifest.parquet``, which records each file's ``start``
offset in the corpus. The manifest is written last; a folder without one is incomplete.

A file consists of ``MAGIC`` followed by sections, each a little-endian 64-bit length and a
checksummed Zstandard frame: document ids (int64), their null mask (bytes), document offsets
(int64), the alphabet (uint32), and one section per bit plane, most significant first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tidemart.llm.batches import lengths_to_offsets, slice_batches, split_buffer
from tidemart.llm.frames import doc_id
from tidemart.llm.text import sanitize_text
from tidemart.llm.tokens import ID_TYPE, Encoder, Vocabulary
from tidemart.llm.wavelet import BitPlane, WaveletMatrix
from tidemart.session import get_shuffle_partitions
from tidemart.storage.files import HadoopPath
from tidemart.storage.scratch import materialize

MAGIC = b"WAVELET1"
SHARD_TOKENS = 2**21


@dataclass(frozen=True)
class Shard:
    """A shard of complete documents. Document i covers tokens ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            self.bounds.astype("<i8").tobytes(),
            self.matrix.alphabet.astype(ID_TYPE).tobytes(),
            *(plane.packed for plane in self.matrix.planes),
        ]
        frames = map(zstandard.ZstdCompressor(write_checksum=True).compress, sections)
        return MAGIC + b"".join(
            len(frame).to_bytes(8, "little") + frame for frame in frames
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialise a shard.

        Raises ``ValueError`` or ``zstandard.ZstdError`` if the data is corrupt or not a shard.
        """
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        sections, offset = [], len(MAGIC)
        while offset < len(content):
            end = offset + 8 + int.from_bytes(content[offset : offset + 8], "little")
            sections.append(zstandard.decompress(content[offset + 8 : end]))
            offset = end
        doc_ids, null_mask, bounds, alphabet, *planes = sections
        bounds, alphabet = np.frombuffer(bounds, "<i8"), np.frombuffer(
            alphabet, ID_TYPE
        )
        if not planes or len(alphabet) > 2 ** len(planes):
            raise ValueError("the token shard is cut off")
        return cls(
            pa.array(
                np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
            ),
            bounds,
            WaveletMatrix(
                alphabet, [BitPlane(plane, int(bounds[-1])) for plane in planes]
            ),
        )

    @classmethod
    def load(cls, uri: str) -> Shard:
        fs, path = _resolve_file_system(uri)
        with fs.open_input_stream(path) as stream:
            return cls.from_bytes(stream.read())

    def save(self, uri: str) -> None:
        """Write to a temporary file and rename it, so failed or duplicate tasks are safe."""
        fs, path = _resolve_file_system(uri)
        temp_path = f"{path}.{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(self.to_bytes())
        fs.move(temp_path, path)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    """Encode whole documents in order, emitting a shard once it reaches ``shard_tokens`` tokens."""

    def build_shard() -> Shard:
        matrix = WaveletMatrix.of(np.concatenate(doc_tokens))
        return Shard(
            pa.array(doc_ids, pa.int64()),
            lengths_to_offsets(list(map(len, doc_tokens))),
            matrix,
        )

    doc_ids, doc_tokens, n_tokens = [], [], 0
    for batch in slice_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        for document_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_ids.append(document_id)
            doc_tokens.append(tokens)
            n_tokens += len(tokens)
            if n_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, doc_tokens, n_tokens = [], [], 0
    if doc_tokens:
        yield build_shard()


class TokenShards:
    """A folder of shards. Each query opens the files in parallel, one at a time per task."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = HadoopPath(spark, folder).qualified()

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary = Vocabulary(),
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenShards:
        """Encode all rows in ascending ``doc_id`` order into this folder, which must not exist.

        A null or empty text encodes to just the end id. Documents are never split across shards.
        Null ids sort first; rows that share an id are all written, ordered by text hash. Empty
        input produces an empty manifest. Other columns are ignored.
        """
        folder = self.folder
        target = HadoopPath(self._spark, self.folder)
        if target.exists():
            raise FileExistsError(folder)
        target.make_folder()
        vocabulary_broadcast = vocabulary.broadcast(self._spark)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            offset = 0
            shards = _build_shards(
                batches, Encoder.of(vocabulary_broadcast), shard_tokens
            )
            for index, shard in enumerate(shards):
                name = f"shard-{partition_id:06d}-{index:05d}.wavelet"
                n_tokens = len(shard.matrix)
                shard.save(f"{folder}/{name}")
                entry = {
                    "file": name,
                    "part": partition_id,
                    "offset": offset,
                    "n_tokens": n_tokens,
                }
                yield pa.RecordBatch.from_pylist([entry])
                offset += n_tokens

        # The input partition id is the final tie-breaker, so identical rows can span partitions.
        sort_columns = ["doc_id", "text_hash", "origin"]
        texts = docs.select(doc_id(), sanitize_text("text").alias("text")).withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        shard_entries = materialize(
            texts.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .mapInArrow(
                write_partition, "file string, part long, offset long, n_tokens long"
            ),
            "shards",
        )
        # The unpartitioned window is safe: it processes only one row per shuffle partition.
        partition_sizes = shard_entries.groupBy("part").agg(
            F.sum("n_tokens").alias("size")
        )
        partition_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        manifest = shard_entries.join(
            partition_sizes.select("part", partition_start.alias("before")), "part"
        )
        manifest.selectExpr(
            "file", "before + offset AS start", "n_tokens"
        ).write.parquet(f"{folder}/manifest.parquet")
        return self

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` and ``n_tokens``."""
        reader = self._spark.read.schema("file string, start long, n_tokens long")
        return reader.parquet(f"{self.folder}/manifest.parquet")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the corpus and token ``ids``."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            ids = split_buffer(shard.matrix.tokens(), shard.bounds)
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "ids": ids,
            }

        return self._ask(
            self.manifest(), decode_documents, "doc_id long, start long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, skipping other shards."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            offsets = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
            )
            return {
                "position": shard_start + offsets,
                "token": shard.matrix.access(offsets).astype(int),
            }

        start_column = col("start")
        overlapping_shards = self.manifest().filter(
            (start_column < end) & (start_column + col("n_tokens") > start)
        )
        return self._ask(overlapping_shards, read_tokens, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each given ``token`` without decoding sequences."""
        unique_tokens = np.unique(np.array(tokens, int))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token": unique_tokens,
                "count": np.fromiter(map(shard.matrix.count, unique_tokens), int),
            }

        shard_counts = self._ask(
            self.manifest(), count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every corpus ``position`` of ``token``, with its ``doc_id`` and ``offset``."""

        def locate_token(shard: Shard, shard_start: int) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._ask(
            self.manifest(), locate_token, "position long, doc_id long, offset long"
        )

    def _ask(
        self, manifest: DataFrame, query: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = self.folder

        def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.load(f"{folder}/{entry['file']}")
                    yield pa.record_batch(query(shard, entry["start"]))

        return manifest.repartition(get_shuffle_partitions(self._spark)).mapInArrow(
            query_shards, schema
        )
