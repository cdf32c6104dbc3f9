"""Tokenized documents as binary record files with an offset index.

A record holds one document. All numbers are little-endian::

    length    8 bytes  bytes in the payload
    check     4 bytes  masked CRC-32 of the length field
    payload            1 byte id width (2 or 4), 1 byte whether doc_id is set,
                       8 bytes doc_id, then the token ids at that width
    check     4 bytes  masked CRC-32 of the payload
    newline   1 byte

The mask rotates a checksum by 15 bits and adds a constant, so that data which
itself holds checksums is still checked well. Spark's own text writer writes
the records (hence the newline), so files go to any file system that Spark
reaches and a lost executor's files are written again. Part files follow each
other in doc_id order, null ids first. The index is a Parquet table beside
them: a loader that reads in shuffled order seeks to ``offset`` in ``file``.

Null and empty texts give a record with the end id alone. Rows that share a
doc_id each get a record.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
_DOC = struct.Struct("<BBq")

#: Text bytes that go to one record file.
FILE_TEXT_BYTES = 48 << 20

#: Remembered words in one Python worker, about 300 bytes each; beyond it the memory starts anew.
REMEMBERED = 350_000


def masked(checksum: int) -> int:
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record around token ids that are already ``width`` bytes each."""
    payload = _DOC.pack(width, doc_id is not None, doc_id or 0) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _CHECK.pack(masked(zlib.crc32(length))), payload, _CHECK.pack(masked(zlib.crc32(payload))), b"\n"))


def record_at(data: bytes | memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """(doc_id, token ids, offset of the next record) of the record at ``offset``."""
    length, check = _HEAD.unpack_from(data, offset)
    begin = offset + _HEAD.size
    payload = data[begin : begin + length]
    if check != masked(zlib.crc32(data[offset : offset + 8])) or _CHECK.unpack_from(data, begin + length)[0] != masked(zlib.crc32(payload)):
        raise ValueError(f"damaged record at byte {offset}")
    width, known, doc_id = _DOC.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_DOC.size)
    return doc_id if known else None, ids, begin + length + 5


class WordIds(dict):
    """Token ids (as bytes) of each white-space delimited word, filled in as words appear.

    The tokenizer must drop white space and treat each word by itself. A word
    of Latin letters and then punctuation goes straight to the tokenizer's
    model, for which its normalizer and splitter leave nothing to do.
    """

    _PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.parts: dict[str, bytes] = {"": b""}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]
        self.shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}

    def pack(self, ids: list[int]) -> bytes:
        # Most words have a few ids, for which an array costs more than the tokenizer does.
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            shown = part if part.isascii() else "".join(self.shown[b] for b in part.encode())
            found = self.parts[part] = self.pack([t.id for t in self.model.tokenize(shown)])
        return found

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := self._PLAIN.fullmatch(text):
            ids = self.part(plain[1].lower()) + self.part(plain[2])
        else:
            ids = self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        if len(self) + len(self.parts) > REMEMBERED:
            self.clear()
            self.parts = {"": b""}
        return b"".join(map(self.__getitem__, text.encode().split())) if text else b""


_loaded: dict[str, WordIds] = {}


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as record files and their index under ``path``; returns the index.

    The index has file, offset and length (bytes) of every record, its doc_id,
    n_tokens with the end id, start (ids in all records before it) and
    ids_crc32 (of the ids as 32-bit integers). It is made from the files as
    read back, each record's checksums tested; ``read_index`` reads it again.
    """
    spark = docs.sparkSession
    tokenizer = Path(tokenizer_path).read_text()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _loaded.get(tokenizer) or _loaded.setdefault(tokenizer, WordIds(tokenizer))
        end = words.pack([end_id])
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                ids, texts = (c.to_pylist() for c in batch.slice(begin, 500).columns)
                records = [frame(i, words.text(t) + end, words.width)[:-1] for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    tie = F.xxhash64("text")
    (
        docs.select("doc_id", "text")
        .repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id", tie)
        .sortWithinPartitions("doc_id", tie)
        .mapInArrow(encode, "record binary")
        .select(F.col("record").cast("string"))
        .write.text(f"{path}/records")
    )
    scan_records(spark, path).write.parquet(f"{path}/index")
    return read_index(spark, path)


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record found in the files under ``path``; start counts within the file."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                data, offset, start, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, following = record_at(data, offset)
                    rows.append((offset, following - offset, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, start = following, start + len(ids)
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(rows)), *columns], ["file", "offset", "length", "doc_id", "start", "n_tokens", "ids_crc32"])

    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
        .select("path", "content")
        .mapInArrow(scan, "file string, offset long, length long, doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index under ``path``, with start counted over all files."""
    records = spark.read.parquet(f"{path}/index")
    # One row per file goes through this window, not one per record. File numbers gain a digit after 99999.
    files = records.groupBy("file").agg(F.sum("n_tokens").alias("_n")).select(
        "file", (F.sum("_n").over(Window.orderBy(F.length("file"), "file")) - F.col("_n")).alias("_before")
    )
    return records.join(files, "file").withColumn("start", F.col("start") + F.col("_before")).drop("_before")
