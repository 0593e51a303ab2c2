"""Token ids in files that give any token without decoding a block.

Every id is split into chunks of CHUNK_BITS bits, lowest first.  Level 0 holds
the first chunk of all ids, level 1 the second chunk of those that have one,
and so on.  A level's bitmap has a 1 where an id goes on; the number of ones
before a position, helped by a directory of counts per 512 bits, is the id's
place in the next level.

File layout, little-endian: the magic bytes, number of ids, number of levels;
per level its size, its chunks, its bitmap (64-bit words) and its directory.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.files import new_file, open_file
from playmetrics.session import materialize, scratch_path

MAGIC = b"DACTOKN1"
CHUNK_BITS = 8
#: Bitmap words counted together by one directory entry.
WORDS_PER_COUNT = 8

#: Ids put into one file before it is written; bounds a task's memory.
IDS_PER_FILE = 8_000_000
#: Ids read at a time to check documents, unless one alone has more.
IDS_PER_READ = 1_000_000
#: Words whose ids a worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 40


def encode_ids(ids: np.ndarray) -> Iterator[bytes]:
    """The file's bytes for an array of non-negative ids."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> np.uint32(CHUNK_BITS)
        levels.append(((rest & np.uint32((1 << CHUNK_BITS) - 1)).astype(np.uint8), more > 0))
        rest = more[more > 0]
    yield MAGIC + struct.pack("<QQ", len(ids), len(levels))
    for chunks, goes_on in levels:
        n_words = -(-len(chunks) // (64 * WORDS_PER_COUNT)) * WORDS_PER_COUNT
        bits = np.zeros(n_words * 8, np.uint8)
        packed = np.packbits(goes_on, bitorder="little")
        bits[: len(packed)] = packed
        ones = np.bitwise_count(bits.view("<u8")).reshape(-1, WORDS_PER_COUNT).sum(axis=1, dtype=np.uint64)
        yield struct.pack("<Q", len(chunks)) + chunks.tobytes() + bits.tobytes()
        yield (np.cumsum(ones) - ones).astype("<u8").tobytes()


class TokenFile:
    """Random access to the ids of one file; reads only the bytes it needs."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self.n_ids, n_levels = struct.unpack("<QQ", self.file.read(16))
        self.levels, at = [], 24
        for _ in range(n_levels):
            (size,) = struct.unpack("<Q", self.file.read_at(8, at))
            n_counts = -(-size // (64 * WORDS_PER_COUNT))
            bits = at + 8 + size
            counts = bits + n_counts * WORDS_PER_COUNT * 8
            self.levels.append((at + 8, bits, counts))
            at = counts + 8 * n_counts

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def _rank(self, level: int, position: int) -> int:
        """Ones in the level's bitmap before a position."""
        _, bits, counts = self.levels[level]
        group, rest = divmod(position, 64 * WORDS_PER_COUNT)
        if not rest:
            group, rest = (group - 1, 64 * WORDS_PER_COUNT) if group else (0, 0)
        if not rest:
            return 0
        before = struct.unpack("<Q", self.file.read_at(8, counts + 8 * group))[0]
        words = self.file.read_at(-(-rest // 8), bits + group * WORDS_PER_COUNT * 8)
        return before + (int.from_bytes(words, "little") & ((1 << rest) - 1)).bit_count()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids [start, stop)."""
        ids = np.zeros(stop - start, np.uint32)
        which = np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if start == stop:
                break
            part = np.frombuffer(self.file.read_at(stop - start, chunks + start), np.uint8)
            ids[which] |= part.astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            first = start // 8
            packed = np.frombuffer(self.file.read_at(-(-stop // 8) - first, bits + first), np.uint8)
            goes_on = np.unpackbits(packed, bitorder="little")[start - 8 * first :][: stop - start]
            which = which[goes_on > 0]
            start = self._rank(level, start)
            stop = start + len(which)
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


class WordIds(dict):
    """Ids of words (UTF-8, A-Z lower-cased) as little-endian 32-bit numbers, worked out when asked for.

    Right for tokenizers that lower-case, drop white space, never join across
    it, keep letters apart from punctuation, and have a byte-level vocabulary.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({b"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():  # ASCII letters are written as they are
            ids = array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        else:
            text = word.decode()
            lower = text.lower()
            # Letters alone are one piece, which goes to the model byte by byte.  The final
            # sigma is the one letter that the tokenizer and Python lower-case differently.
            if lower.isalpha() and "Σ" not in text and is_normalized("NFC", text):
                piece = lower.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
            else:
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text."""
        data = text.encode()
        if b"<|" in data:  # perhaps a special token, which is known by its exact spelling
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, data.translate(_PLAIN).split(b" ")))


#: Byte-level vocabularies write a printable byte as itself and the others, in order, from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: Lower-cases A-Z and makes the common kinds of white space one.
_PLAIN = bytes(range(256)).translate(bytes.maketrans(b"\n\t\r", b"   ")).lower()

_encoders: dict[str, WordIds] = {}


def encoder(path: str) -> WordIds:
    """This worker's encoder; it outlives tasks, so its words stay known."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, order: list[str], end_id: int, key: str = "doc_id"
) -> DataFrame:
    """Write the ids of all texts, by ``order``, and return where each document's lie.

    Returns key, file (URI), file_order (files by it are in order), offset in
    the file and n_tokens.  Each document ends with ``end_id``; a NULL text is
    only that.  The result is computed once, so no file is written twice for it.
    """
    schema = docs.select(key).schema.add("file", "string").add("file_order", "long").add(
        "offset", "long").add("n_tokens", "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0

        def flush() -> pa.RecordBatch:
            with new_file(folder, f"{part:06d}-{number:06d}.dac") as (uri, stream):
                for piece in encode_ids(np.frombuffer(b"".join(ids), "<u4")):
                    stream.write(piece)
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            return pa.record_batch([
                pa.array(keys, arrow_schema), pa.array([uri] * len(ids)),
                pa.array(np.full(len(ids), (part << 32) + number)), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
            ], names=schema.names)

        keys, ids, size = [], [], 0
        for batch in batches:
            arrow_schema = batch.column(0).type
            for row_key, text in zip(batch.column(0), batch.column(1), strict=True):
                keys.append(row_key.as_py())
                ids.append(words.encode(text.as_py() or "") + end)
                size += len(ids[-1]) // 4
                if size >= IDS_PER_FILE:
                    yield flush()
                    keys, ids, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    ordered = docs.sort(*order).select(key, "text")
    return materialize(ordered.mapInArrow(write, schema))


def read_token_files(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, start, n_tokens, ids_crc32 of each document, read back from its file.

    start counts the ids of all documents before it; ids_crc32 is over the ids
    as little-endian 32-bit numbers.
    """
    before = Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file", "file_order").agg(F.sum("n_tokens").alias("n")).select(
        F.col("file").alias("_file"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    schema = index.select(key, "file", "offset", "n_tokens").schema.add("ids_crc32", "long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, offsets, sizes = (batch.column(i).to_pylist() for i in (1, 2, 3))
            sums, first = [], 0
            while first < len(names):
                last = first + 1
                while last < len(names) and names[last] == names[first] and (
                    offsets[last] + sizes[last] - offsets[first] <= IDS_PER_READ
                ):
                    last += 1
                start = offsets[first]
                with TokenFile(names[first]) as tokens:
                    ids = tokens.read(start, offsets[last - 1] + sizes[last - 1]).astype("<u4")
                sums += [zlib.crc32(ids[o - start : o - start + n]) for o, n in
                         zip(offsets[first:last], sizes[first:last], strict=True)]
                first = last
            yield pa.record_batch([*batch.columns, pa.array(sums, pa.int64())], names=schema.names)

    checked = index.select(key, "file", "offset", "n_tokens").mapInArrow(read, schema)
    return checked.join(files, F.col("file") == F.col("_file")).select(
        key, (F.col("_before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, order: list[str] | None = None, end_id: int = 2, key: str = "doc_id"
) -> DataFrame:
    """Write token files of ``docs`` to a new shared folder and return what read_token_files finds there.

    ``order`` is the key unless given.  An empty table writes no file.  Rows
    with equal keys are separate documents.
    """
    folder = scratch_path(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, order or [key], end_id, key), key)
