"""Byte-pair encoding and decoding of text columns, many words at a time.

A text is cut into words by the pattern that byte-level vocabularies share, and
each word's bytes are merged pair by pair, the lowest rank first.  The symbols
of all new words of a block stand in one flat array.  In each round every word
merges its lowest-ranked pair, wherever that stands in it; ranks are found by
binary search over the sorted pair keys.  A worker keeps the ids of what it
has met, so most of a text is only looked up.

Decoding puts the bytes of all ids side by side and reads them as UTF-8.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.llm.words import row_blocks

#: Contractions, letters, numbers, other signs (each with a space before it), white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall

#: A space at the end or before white space; pieces of texts without and with one.
LOOSE_SPACE = re.compile(r" (?!\S)").search
BETWEEN_SPACES = re.compile(r" ?[^ ]+").findall
BEFORE_SPACE = re.compile(r"(?= \S)").split

#: Bytes of known pieces at which a worker starts afresh, and what a piece takes besides its text.
KNOWN_BYTES, PIECE_BYTES = 96 << 20, 250

#: Ids decoded at a time.
IDS_TOGETHER = 200_000

_NO_RANK = np.iinfo(np.int64).max


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1 ... of each run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Vocabulary:
    """Merges and token bytes of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"]
        plain = not content["normalizer"] and not any(
            model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not plain or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"not a plain byte-level vocabulary: {path}")
        ids, letters = model["vocab"], letter_bytes()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.size = max([*ids.values(), *(t["id"] for t in content["added_tokens"])]) + 1
        made = np.full(self.size, -1)
        made[pairs[:, 2]] = np.arange(len(pairs))
        if (np.arange(len(pairs))[:, None] <= made[pairs[:, :2]]).any() or len(set(pairs[:, 2])) < len(pairs):
            raise ValueError(f"a token of {path} is merged before its parts or in two ways")
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[:, 2]
        #: Tokens found in a text by their spelling, before it is cut into words.
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * self.size
        for token, i in (ids | self.special).items():
            known = all(c in letters for c in token)
            tokens[i] = bytes(letters[c] for c in token) if known else token.encode()
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, _NO_RANK for pairs that never merge."""
        keys = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], _NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of each word's ids."""
        sizes = np.array([len(w) for w in words])
        done, of_word = [], []
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        inside = np.append(word[1:] == word[:-1], False) if len(word) else np.zeros(0, bool)
        rank = np.where(inside, self._ranks(symbols, np.append(symbols[1:], 0)), _NO_RANK)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            over = lowest == _NO_RANK
            if over.any():
                done.append(symbols[over])
                of_word.append(word[over])
                symbols, word, rank, lowest = (x[~over] for x in (symbols, word, rank, lowest))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == lowest)
            # Of hits side by side, as in "aaa", every other one merges.
            new_run = np.r_[True, np.diff(hits) > 1]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            symbols, word, rank, changed = (x[stays] for x in (symbols, word, rank, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(symbols) - 1)
            joined = (word[at] == word[after]) & (at < after)
            rank[at] = np.where(joined, self._ranks(symbols[at], symbols[after]), _NO_RANK)
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        of_word = np.concatenate(of_word)
        return np.concatenate(done)[np.argsort(of_word, kind="stable")], np.bincount(of_word, minlength=len(words))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of runs of ids; ids that the vocabulary lacks are left out."""
        known = (ids >= 0) & (ids < self.size)
        ids = np.where(known, ids, 0)
        sizes = self.token_sizes[ids] * known
        data = self.token_bytes[ragged(self.token_starts[ids], sizes)].tobytes()
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


class _Numbers(dict):
    """Numbers of strings in order of appearance; ``new`` lists strings until someone takes them."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        self.new.append(text)
        return number

    def of(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))


class Encoder:
    """Encodes texts and remembers the ids of their pieces.

    A piece starts where a space stands before other than white space.  No word
    crosses such a place, so each piece is cut into words by itself.
    """

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        special = "|".join(map(re.escape, sorted(self.vocabulary.special, key=len, reverse=True)))
        self.special = re.compile(f"({special})") if special else None
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.numbers, self.known_bytes = _Numbers(), 0
        self.numbers.update({token: i for i, token in enumerate(special)})
        self.ids, self.sizes = np.array(list(special.values()), np.int64), np.ones(len(special), np.int64)

    def _pieces(self, text: str) -> list[str]:
        if any(token in text for token in self.vocabulary.special):
            parts = self.special.split(text)
            return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self._pieces(part))]
        return BEFORE_SPACE(text) if LOOSE_SPACE(text) else BETWEEN_SPACES(text)

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces."""
        # Pieces that start at a space are cut into words together.
        alone = np.array([p[:1] != " " or LOOSE_SPACE(p) is not None for p in pieces])
        order = np.r_[np.flatnonzero(alone), np.flatnonzero(~alone)]
        split = [WORDS(pieces[i]) for i in np.flatnonzero(alone)]
        joined = [pieces[i] for i in np.flatnonzero(~alone)]
        found = WORDS("".join(joined))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))) + 1
        counts = np.r_[np.fromiter(map(len, split), np.int64, len(split)), np.diff(last, prepend=0)]

        words = _Numbers()
        used = words.of([word for part in split for word in part] + found)
        ids, sizes = self.vocabulary.merge_words([w.encode() for w in words.new])
        starts, ends = np.cumsum(sizes) - sizes, np.r_[0, np.cumsum(sizes[used])]
        first, last = ends[np.cumsum(counts) - counts], ends[np.cumsum(counts)]
        ids = ids[ragged(starts[used], sizes[used])]
        in_order = np.argsort(order)
        sizes = (last - first)[in_order]
        self.ids = np.concatenate([self.ids, ids[ragged(first[in_order], sizes)]])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.known_bytes += sum(map(len, pieces)) + PIECE_BYTES * len(pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of each text's ids."""
        used, counts = [np.zeros(0, np.int64)], [0]
        for text in texts:
            used.append(self.numbers.of(self._pieces(text)))
            counts.append(len(used[-1]))
        new, self.numbers.new = self.numbers.new, []
        if new:
            self._learn(new)
        used = np.concatenate(used)
        sizes = self.sizes[used]
        ids = self.ids[ragged((np.cumsum(self.sizes) - self.sizes)[used], sizes)]
        if self.known_bytes > KNOWN_BYTES:
            self._forget()
        return ids, np.diff(np.r_[0, np.cumsum(sizes)][np.cumsum(counts)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder of a vocabulary file; it outlives tasks, so its words stay known."""
    return Encoder(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, in place of ``text``.

    ``path`` names a byte-level vocabulary file that executors can open.  A
    token that the file lists as special is found by its exact spelling.  A
    NULL or empty text has no ids.  All other columns stay; one named ``ids`` is
    replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]
    schema = T.StructType([*docs.select(*others).schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path)
        for batch in batches:
            for first, last in row_blocks(batch.column(0)):
                part = batch.slice(first, last - first)
                ids, counts = known.encode(part.column(0).fill_null("").to_pylist())
                ids = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), ids.astype(np.int32))
                yield pa.record_batch([*part.columns[1:], ids], names=schema.names)

    return docs.select("text", *others).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text``, what its ``ids`` stand for, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD.  NULL ids give an empty text.
    A column named ``text`` is replaced.
    """
    others = [c for c in encoded.columns if c != "text"]
    schema = T.StructType([*encoded.select(*others).schema.fields, T.StructField("text", T.StringType())])
    at = others.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(path).vocabulary
        for batch in batches:
            lists = batch.column(at)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            ends, first = np.r_[0, np.cumsum(counts)], 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + IDS_TOGETHER, "right")) - 1)
                texts = vocabulary.decode(ids[ends[first] : ends[last]], counts[first:last])
                yield pa.record_batch([*batch.slice(first, last - first).columns, pa.array(texts, pa.string())],
                                      names=schema.names)
                first = last

    return encoded.select(*others).mapInArrow(decode, schema)


def encoding_report(docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """key, n_tokens, ids_sha256, decoded_sha256: digests of each text's ids and of what they decode to.

    The first is over the decimal ids, joined by commas.
    """
    decoded = decode_ids(encode_texts(docs.select(key, "text"), path), path)
    return decoded.select(
        key,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
