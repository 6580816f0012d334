"""Binary token id files that a training job can read without a Spark session.

A dataset is a folder of ``.s8b`` files and a Parquet ``manifest`` table that lists them in order. Files not in the
manifest are ignored. Each task attempt writes unique file names, and Spark commits only the names from successful
attempts, so executor loss and task retries cannot drop or duplicate documents.

Each file contains these little-endian arrays, in order (see ``simple8b`` for words, escapes and their offsets):

    header           MAGIC, then the document, id, word and escape counts            8 bytes each
    doc_ids          one per document                                                int64
    doc_offsets      start offset of each document's ids, plus the end offset        int64
    words                                                                            uint64
    escapes                                                                          uint32
    word_offsets     one per block, plus the end offset                              uint32
    escape_offsets   one per block, plus the end offset                              uint32
    has_id           0 for a document whose id is null, else 1                       uint8
    checksum         CRC-32 of all preceding bytes                                   uint32
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.arrays import (
    to_binary_column,
    iter_row_chunks,
    sizes_to_offsets,
    slice_batches,
)
from skyledger.llm.corpus import with_start_offset
from skyledger.llm.simple8b import BLOCK_IDS, PackedIds, pack
from skyledger.llm.tasks import Columns, map_batches
from skyledger.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from skyledger.session import materialize, get_shuffle_partitions
from skyledger.sources.folders import Folder

MAGIC = b"S8BTOK01"
HEADER = struct.Struct("<8s4Q")
CHECKSUM = struct.Struct("<I")
MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"
IDS_PER_BATCH = 2**20


@dataclass(frozen=True, eq=False)
class TokenFile:
    """In-memory representation of one token file."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    packed: PackedIds

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this file."""
        return self.packed.unpack(*self.doc_offsets[index : index + 2].tolist())

    def to_bytes(self) -> bytes:
        """Serialize to the on-disk format."""
        packed = self.packed
        header = HEADER.pack(
            MAGIC,
            len(self.doc_ids),
            packed.count,
            len(packed.words),
            len(packed.escapes),
        )
        arrays = (
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_offsets,
            packed.words,
            packed.escapes,
            packed.word_offsets,
            packed.escape_offsets,
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
        )
        content = header + b"".join(
            array.astype(dtype).tobytes()
            for array, (dtype, _) in zip(arrays, _get_array_layout(header))
        )
        return content + CHECKSUM.pack(zlib.crc32(content))

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Deserialize a token file. Raises ``ValueError`` if the magic bytes or checksum do not match."""
        checksum = CHECKSUM.pack(zlib.crc32(memoryview(content)[: -CHECKSUM.size]))
        if not (content.startswith(MAGIC) and content.endswith(checksum)):
            raise ValueError("This is not a token file, or it is damaged.")
        arrays, position = [], HEADER.size
        for dtype, length in _get_array_layout(content):
            arrays.append(np.frombuffer(content, dtype, length, position))
            position += arrays[-1].nbytes
        doc_ids, doc_offsets, *packed_arrays, has_id = arrays
        return cls(
            pa.array(doc_ids, mask=has_id == 0),
            doc_offsets,
            PackedIds(int(doc_offsets[-1]), *packed_arrays),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    ids_per_file: int = 2**21,
) -> None:
    """Tokenize each full text, append ``end_id`` and write the ids to a new folder in ascending ``doc_id`` order.

    Rows are not deduplicated, since a data mix intentionally repeats some documents. Null ids sort first, and ties
    are broken by the MD5 of the text. Null or empty text produces only ``end_id``, and empty input produces no token
    files. Other columns are ignored. Documents are never split across files, so a file exceeds ``ids_per_file`` ids
    only if a single document does.

    ``path`` must be on a file system that PyArrow can open from every executor. A completed dataset is never
    overwritten.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    folder.create()
    # Salt with the source partition id so that large groups of identical rows can be split across range partitions.
    keyed_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT)",
        "text",
        "md5(text) AS digest",
        "spark_partition_id() AS origin",
    )
    sort_keys = ("doc_id", "digest", "origin")
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write = partial(
        _write_partition,
        folder.uri,
        broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id,
        ids_per_file,
    )
    manifest_df = materialize(map_batches(sorted_df, write, MANIFEST_SCHEMA))
    with_start_offset(manifest_df, "n_tokens", "file").write.parquet(
        (folder / "manifest").path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset into one row per document.

    Columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32 bytes).
    """
    folder = Folder(spark, path)
    manifest_df = spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        (folder / "manifest").path
    )
    partitioned_df = manifest_df.repartition(get_shuffle_partitions(spark), "file")
    return map_batches(
        partitioned_df,
        partial(_read_files, folder.uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _get_array_layout(header: bytes) -> list[tuple[str, int]]:
    """Return the dtype and length of each array in a file, given its header."""
    _, num_docs, num_ids, num_words, num_escapes = HEADER.unpack_from(header)
    offsets_layout = ("<u4", -(-num_ids // BLOCK_IDS) + 1)
    packed_layout = [
        ("<u8", num_words),
        ("<u4", num_escapes),
        offsets_layout,
        offsets_layout,
    ]
    return [("<i8", num_docs), ("<i8", num_docs + 1), *packed_layout, ("u1", num_docs)]


def _write_partition(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    filesystem, folder = FileSystem.from_uri(uri)
    for file_index, token_file in enumerate(
        _encode(tokenizer, end_id, ids_per_file, batches)
    ):
        file_name = (
            f"{TaskContext.get().partitionId():07}-{file_index:07}-{uuid4().hex}.s8b"
        )
        with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
            stream.write(token_file.to_bytes())
        yield {
            "file": [file_name],
            "n_documents": [len(token_file.doc_ids)],
            "n_tokens": [token_file.packed.count],
        }


def _encode(
    tokenizer: Broadcast,
    end_id: int,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[TokenFile]:
    def build_token_file(chunks: list[tuple]) -> TokenFile:
        doc_ids, sizes, ids = zip(*chunks)
        return TokenFile(
            pa.concat_arrays(doc_ids),
            sizes_to_offsets(np.concatenate(sizes)),
            pack(np.concatenate(ids)),
        )

    pending = []
    for batch in slice_batches(batches, "text", size=ENCODING_SLICE_BYTES):
        ids, offsets = encoder_for(tokenizer.value).ids(batch["text"])
        ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
        for rows in iter_row_chunks(offsets, ids_per_file // 8):
            chunk_ids = ids[offsets[rows.start] : offsets[rows.stop]]
            if (
                pending
                and sum(len(chunk[-1]) for chunk in pending) + len(chunk_ids)
                > ids_per_file
            ):
                yield build_token_file(pending)
                pending = []
            pending.append((batch["doc_id"][rows], np.diff(offsets)[rows], chunk_ids))
    if pending:
        yield build_token_file(pending)


def _read_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    filesystem, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_stream(f"{folder}/{entry['file']}") as stream:
            token_file = TokenFile.from_bytes(stream.read())
        for rows in iter_row_chunks(token_file.doc_offsets, IDS_PER_BATCH):
            offsets = token_file.doc_offsets[rows.start : rows.stop + 1]
            ids = token_file.packed.unpack(int(offsets[0]), int(offsets[-1])).astype(
                "<u4", copy=False
            )
            yield {
                "doc_id": token_file.doc_ids[rows],
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_column(ids, (offsets - offsets[0]) * ids.itemsize),
            }
