"""Token ids in binary files of independent zstandard frames with a seek table.

A file holds, one after another: zstandard frames, each with the ids of some
whole documents; an index of the documents; a seek table with the compressed
size, size and crc32 of every frame; and a footer of fixed length. Index and
table stand in skippable frames, so any zstandard reader can still unpack the
whole file. A reader of few documents reads footer, table and index, and then
unpacks only the frames that hold them.

Documents are written in ascending id order. Each task writes one file under a
name of its own and reports it in the manifest; files of failed or repeated
tasks are in no manifest and are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.llm.common import new_folder, stored

SKIPPABLE = 0x184D2A5E
MAGIC = b"TOKFRAME"
FOOTER = struct.Struct("<IIQ8s")  # frames, bytes per id, where the index starts
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("crc32", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("offset", "<u4"), ("n_tokens", "<u4")])
#: Bytes of ids that close a frame. A longer document has a frame of its own.
FRAME_BYTES = 1 << 18


class FrameWriter:
    """Writes documents to an open binary file."""

    def __init__(self, file, id_bytes: int = 4, frame_bytes: int = FRAME_BYTES, level: int = 3):
        import zstandard

        self.file, self.id_bytes, self.frame_bytes = file, id_bytes, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)
        self.open, self.size, self.at = [], 0, 0
        self.frames, self.documents = [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        raw = ids.astype(f"<u{self.id_bytes}").tobytes()
        if self.open and self.size + len(raw) > self.frame_bytes:
            self._close_frame()
        self.documents.append((doc_id, len(self.frames), self.size // self.id_bytes, len(ids)))
        self.open.append(raw)
        self.size += len(raw)

    def _write(self, raw: bytes) -> None:
        self.file.write(raw)
        self.at += len(raw)

    def _close_frame(self) -> None:
        raw = b"".join(self.open)
        packed = self.packer.compress(raw)
        self._write(packed)
        self.frames.append((len(packed), len(raw), zlib.crc32(raw)))
        self.open, self.size = [], 0

    def finish(self) -> None:
        if self.open:
            self._close_frame()
        index_at = self.at
        index = zlib.compress(np.array(self.documents, DOCUMENT).tobytes(), 1)
        self._write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        table = np.array(self.frames, FRAME).tobytes() + FOOTER.pack(len(self.frames), self.id_bytes, index_at, MAGIC)
        self._write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads documents from an open, seekable binary file."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, 2)
        if end < FOOTER.size:
            raise ValueError("not a token file: it is too short")
        file.seek(end - FOOTER.size)
        n, self.id_bytes, index_at, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file: its footer is missing")
        file.seek(end - FOOTER.size - n * FRAME.itemsize)
        self.frames = np.frombuffer(file.read(n * FRAME.itemsize), FRAME)
        file.seek(index_at)
        _, size = struct.unpack("<II", file.read(8))
        self.documents = np.frombuffer(zlib.decompress(file.read(size)), DOCUMENT)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])

    def frame(self, i: int) -> np.ndarray:
        import zstandard

        self.file.seek(int(self.starts[i]))
        raw = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.frames["packed"][i])))
        if zlib.crc32(raw) != self.frames["crc32"][i]:
            raise ValueError(f"frame {i} is damaged")
        return np.frombuffer(raw, f"<u{self.id_bytes}")

    def read(self, doc_ids=None) -> Iterator[tuple[int, np.ndarray]]:
        """Ids of the wanted documents, or of all, in file order; one frame is in memory at a time."""
        wanted = self.documents if doc_ids is None else self.documents[np.isin(self.documents["doc_id"], doc_ids)]
        at, ids = -1, None
        for doc_id, frame, offset, n in wanted.tolist():
            if frame != at:
                at, ids = frame, self.frame(frame)
            yield doc_id, ids[offset : offset + n]


def filesystem(uri: str):
    """The file system of a path, and the path there: local, HDFS or an object store."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_token_files(
    docs: DataFrame,
    encoder: Callable[[], Callable[[list[str | None]], list[np.ndarray]]],
    id_bytes: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode whole texts and write them in ascending id order; returns the manifest.

    ``encoder`` is called once in each task and gives the function from texts
    to ids. The manifest has one row per file: file, first_id, n_docs, n_tokens
    and first_token, the number of ids in all files before it. Rows without an
    id are not written. An empty table gives an empty manifest.
    """
    folder = new_folder(docs.sparkSession, "token-files")

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, writer, total, first = encoder(), None, 0, None
        for part in parts:
            for at in range(0, len(part), 500):
                rows = part.iloc[at : at + 500]
                for doc_id, ids in zip(rows["id"].tolist(), encode(rows["text"].tolist()), strict=True):
                    if writer is None:
                        system, path = filesystem(folder)
                        system.create_dir(path, recursive=True)
                        name, first = f"{uuid.uuid4().hex}.tokens", doc_id
                        file = system.open_output_stream(f"{path}/{name}")
                        writer = FrameWriter(file, id_bytes)
                    writer.add(doc_id, ids)
                    total += len(ids)
        if writer is not None:
            writer.finish()
            file.close()
            yield pd.DataFrame(
                {"file": [f"{folder}/{name}"], "first_id": [first], "n_docs": [len(writer.documents)], "n_tokens": [total]}
            )

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.filter("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInPandas(write, "file string, first_id long, n_docs long, n_tokens long"), "manifest")
    # One row per file, so a single ordered window is small.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read every document back: doc_id, start, n_tokens, ids_crc32 and the file that holds it."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                system, path = filesystem(row.file)
                with system.open_input_file(path) as file:
                    start, rows = row.first_token, []
                    for doc_id, ids in FrameReader(file).read():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), row.file))
                        start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32", "file"])

    spread = manifest.select("file", "first_token").repartition(max(1, manifest.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")
