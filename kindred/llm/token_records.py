"""Write tokenised documents as length-delimited binary records and read them back.

Documents are range-sorted by doc_id; each task encodes its range and writes one
record file. A record is

    length of the payload (8 bytes), masked checksum of those 8 bytes (4 bytes),
    payload, masked checksum of the payload (4 bytes)

all little-endian; the payload is the doc_id (8 bytes) and the token ids, two
bytes each while the vocabulary fits in them, else four. Checksums are CRC-32,
rotated right by 15 bits plus 0xA282EAD8, so that checksums of data that holds
checksums stay useful. Beside each file an index file lists the offset of every
record (8 bytes each), so a loader can read records in any order (``read_record``).

A null text is encoded as an empty one: its record holds the end id alone.
Repeated doc_ids get a record each. Rows without a doc_id come first, under the
reserved id ``NO_DOC``, and are read back without one. An empty table makes no files.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm import files
from kindred.llm.spans import Texts, pieces
from kindred.llm.tables import Workspace, read_corpus

END_ID = 0
#: Stands for a null doc_id in records.
NO_DOC = -(1 << 63)
PIECE_BYTES = 8 << 20
#: Distinct pieces of text that are encoded as one.
_JOINED = 200
#: Distinct pieces whose ids an encoder remembers before it starts anew.
_REMEMBERED = 1 << 20


class Encoder:
    """Token ids of many texts at once; each distinct piece of text is encoded once.

    The byte-level pre-tokeniser always starts a new token at a space before a
    visible character, so texts may be cut there. Pieces repeat far more often
    than texts; Arrow finds the distinct ones, and their ids are remembered for
    the texts of later calls.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # a character stands for a byte
        # bytes that surely begin a visible character; some white space begins with C2, E1, E2 or E3
        self._visible = np.zeros(256, bool)
        self._visible[0x21:0x7F] = self._visible[0xC3:0xF5] = True
        self._visible[0xE1:0xE4] = False
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._lengths = np.zeros(0, self.dtype), np.zeros(0, np.int64)

    def _find(self, parts: pa.LargeStringArray) -> np.ndarray:
        """Where each of these distinct parts stands among the known ones; new ones are encoded and added."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        at = pc.index_in(parts, value_set=self._known)
        new = pc.is_null(at)
        at = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        at[new.to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(pc.sum(new).as_py())
        added = parts.filter(new)
        if len(added):
            ids, lengths = self._encode_distinct(added)
            self._known = pa.concat_arrays([self._known, added])
            self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        return at

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one more bound than texts)."""
        data, n = texts.data, len(texts.data)
        if not n:
            return np.zeros(0, self.dtype), np.zeros(texts.n + 1, np.int64)
        cut = np.zeros(n + 1, bool)
        cut[: n - 1] = (data[:-1] == 0x20) & self._visible[data[1:]]
        cut[texts.bounds] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        which = self._find(parts.dictionary)[parts.indices.to_numpy()]
        each = self._lengths[which]
        ends = np.cumsum(each)
        source = np.repeat((np.cumsum(self._lengths) - self._lengths)[which] - (ends - each), each) + np.arange(ends[-1])
        return self._ids[source], np.concatenate([[0], ends])[np.searchsorted(cuts, texts.bounds)]

    def _encode_distinct(self, parts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each has.

        Parts that begin with a space and a visible character may follow any
        text, so they are encoded joined, and the tokens' bytes tell them apart.
        """
        sizes = pc.binary_length(parts).to_numpy()
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(parts.buffers()[2], np.uint8)[: sizes.sum()]
        joinable = (sizes > 1) & (data[starts] == 0x20) & self._visible[data[np.minimum(starts + 1, len(data) - 1)]]
        alone = parts.filter(pa.array(~joinable)).to_pylist()
        joined = parts.filter(pa.array(joinable)).to_pylist()
        texts = ["".join(joined[k : k + _JOINED]) for k in range(0, len(joined), _JOINED)]
        encoded = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast([*alone, *texts], add_special_tokens=False)]
        first, then = encoded[: len(alone)], np.concatenate([np.zeros(0, self.dtype), *encoded[len(alone) :]])
        lengths = np.zeros(len(parts), np.int64)
        lengths[~joinable] = [len(x) for x in first]
        ends = np.searchsorted(np.cumsum(self._token_bytes[then]), np.cumsum(sizes[joinable])) + 1
        lengths[joinable] = np.diff(ends, prepend=0)
        flat = np.zeros(lengths.sum(), self.dtype)
        of_joined = np.repeat(joinable, lengths)
        flat[of_joined] = then
        flat[~of_joined] = np.concatenate([np.zeros(0, self.dtype), *first])
        return flat, lengths


def _mask(checksum: int) -> int:
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", _mask(zlib.crc32(length))), payload, struct.pack("<I", _mask(zlib.crc32(payload)))])


def read_record(stream: BinaryIO) -> bytes | None:
    """The payload of the record at the stream's position; None at its end. Raises where a checksum is wrong."""
    head = stream.read(12)
    if not head:
        return None
    length, checksum = struct.unpack("<QI", head) if len(head) == 12 else (0, -1)
    if _mask(zlib.crc32(head[:8])) != checksum:
        raise ValueError("the length of a record is damaged")
    payload, tail = stream.read(length), stream.read(4)
    if len(payload) < length or len(tail) < 4 or _mask(zlib.crc32(payload)) != struct.unpack("<I", tail)[0]:
        raise ValueError("a record is damaged")
    return payload


def write_records(docs: DataFrame, tokenizer_file: str, workspace: Workspace) -> DataFrame:
    """Encode ``docs`` (doc_id, text) to files; a row per file: file, index_file, id_bytes, first_doc, n_docs, n_ids."""
    with open(tokenizer_file, encoding="utf-8") as definition:
        shipped = docs.sparkSession.sparkContext.broadcast(definition.read())
    folder = os.path.join(workspace.path, "records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset, n_ids, first = None, 0, 0, None
        offsets = []
        for batch in pieces(batches, most=PIECE_BYTES):
            if encoder is None:
                encoder = Encoder(shipped.value)
                end = np.array([END_ID], encoder.dtype).tobytes()
                (name, out), (index_name, index) = files.create(folder, "tokens"), files.create(folder, "index")
            ids, bounds = encoder(Texts(batch.column("text")))
            for doc_id, low, high in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                first = doc_id if first is None else first
                record = frame(struct.pack("<q", doc_id) + ids[low:high].tobytes() + end)
                out.write(record)
                offsets.append(offset)
                offset += len(record)
            n_ids += len(ids) + batch.num_rows
        if encoder is not None:
            index.write(np.array(offsets, "<u8").tobytes())
            out.close()
            index.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "index_file": index_name, "id_bytes": len(end), "first_doc": first, "n_docs": len(offsets), "n_ids": n_ids}])

    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC)).alias("doc_id"), F.col("text").cast("string"))
    written = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "file string, index_file string, id_bytes long, first_doc long, n_docs long, n_ids long")
    return workspace.keep(written, "record_files")


def read_records(record_files: DataFrame) -> DataFrame:
    """Every record of the files in ascending doc_id order: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all records before it, ``ids_crc32`` is the
    CRC-32 of the ids as four-byte integers.
    """
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    n_files = record_files.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start, out = row["file_start"], []
            with files.read(row["file"]) as stream:
                while (payload := read_record(stream)) is not None:
                    ids = np.frombuffer(payload, f"<u{row['id_bytes']}", offset=8)
                    (doc_id,) = struct.unpack("<q", payload[:8])
                    out.append((None if doc_id == NO_DOC else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (
        record_files.withColumn("file_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
        .select("file", "id_bytes", "file_start").repartition(max(n_files, 1))
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files, read back from them."""
    documents = read_corpus(spark, source_dir, "documents")
    return read_records(write_records(documents, default_tokenizer(), Workspace(spark, "tokens")))
