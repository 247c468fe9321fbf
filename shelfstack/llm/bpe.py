"""Byte-level BPE encoding and decoding with forced boundaries.

A merge can only join two bytes that stand side by side in some token.  Where
a text has a byte pair that no token contains, every encoding has a cut.  A
text is split at these cuts, each fragment is encoded by itself, and the ids are
put together again.  Fragments are short and recur, so a task encodes each new
one once and keeps a bounded number of them.

The cut must also be one that the tokenizer's own splitting into words cannot
see across, so a cut is never taken after white space (which looks at what follows)
nor before an apostrophe (which can open a contraction).
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shelfstack.llm.rows import add_columns

#: Bytes of fragments that a worker remembers before it starts anew.
MEMORY = 3 << 20

#: The second-last UTF-8 byte of every white-space character outside ASCII.
BEFORE_SPACE_END = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

#: How byte-level tokenizers of this kind split a text into words before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that are merged without splitting first: on very long ones the splitter runs out of stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def byte_values() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Tokens of a byte-level BPE file: bytes of each id, order of merges, special strings.

    Raises ValueError for files whose rules the cuts don't hold for.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model, added = spec.get("pre_tokenizer") or {}, spec["model"], spec.get("added_tokens", [])
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if spec.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} changes texts before it splits them")
        value = byte_values()
        self.special = {t["content"].encode(): t["id"] for t in added}
        ids = {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if token.encode() not in self.special}
        merged = [bytes(value[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part) for m in model["merges"]]
        order = [bytes([b]) for b in range(256)] + merged
        if len(set(order)) != len(order) or set(order) != set(ids):
            raise ValueError(f"{path} has tokens that are not made by exactly one merge")
        self.ranks = {token: rank for rank, token in enumerate(order)}
        #: Id of each rank.
        self.ids = np.array([ids[token] for token in order], dtype=np.int32)
        by_id = {i: token for token, i in (ids | self.special).items()}
        sizes = [len(by_id.get(i, b"")) for i in range(max(by_id) + 1)]
        #: Bytes of all tokens in the order of their ids, and where each begins.
        self.bytes = np.frombuffer(b"".join(by_id.get(i, b"") for i in range(len(sizes))), dtype=np.uint8)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each worker."""
    return Vocabulary(path)


def cut_table(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes whether a text may be cut between them, as a flat table of 65,536."""
    cut = np.zeros((256, 256), dtype=bool)
    cut[0x21:, :] = True
    cut[:, ord("'")] = False
    cut[:, 0x80:0xC0] = False  # inside a character
    for token in tokens:
        pairs = np.frombuffer(token, dtype=np.uint8)
        cut[pairs[:-1], pairs[1:]] = False
    return cut.ravel()


def gathered(starts: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows one after the other, and where each row's end."""
    sizes = starts[rows + 1] - starts[rows]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[rows] - (ends - sizes), sizes)
    return values[at], ends


class FragmentEncoder:
    """Encodes texts fragment by fragment and remembers the ids of fragments."""

    def __init__(self, words: Vocabulary):
        import tiktoken

        self.cuts = cut_table(list(words.ranks))
        self.not_space = ~np.isin(np.arange(256), BEFORE_SPACE_END)
        self.ids, self.special = words.ids, words.special
        self.find_special = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        self.words = tiktoken.Encoding("fragments", pat_str=SPLIT, mergeable_ranks=words.ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        """Start with no fragments."""
        self.known: dict[bytes, int] = {}
        self.flat, self.starts, self.held = array("i"), array("q", [0]), 0

    def fragments(self, text: bytes) -> list[bytes]:
        """The text in pieces that can be encoded one by one; special strings are pieces of their own."""
        if self.find_special is None or not self.find_special.search(text):
            return self._split(text)
        parts = [part for part in self.find_special.split(text) if part]
        return [f for part in parts for f in ([part] if part in self.special else self._split(part))]

    def _split(self, text: bytes) -> list[bytes]:
        data = np.frombuffer(text, dtype=np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8
        pairs |= data[1:]
        cut = self.cuts[pairs]
        cut[1:] &= (data[1:-1] < 0x80) | self.not_space[data[:-2]]
        at = (np.flatnonzero(cut) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *at], [*at, len(text)])]

    def merge(self, text: str) -> list[int]:
        """Ranks of the tokens of a text without special strings."""
        ranks, start = [], 0
        for found in LONG_SPACE.finditer(text):
            # Its last character belongs to what follows, if anything does.
            end = found.end() - (found.end() < len(text))
            ranks += self.words.encode_ordinary(text[start : found.start()]) + self.words._encode_single_piece(text[found.start() : end])
            start = end
        return ranks + self.words.encode_ordinary(text[start:])

    def _add(self, fragment: bytes) -> int:
        if fragment in self.special:
            self.flat.append(self.special[fragment])
        else:
            self.flat.extend(self.ids[self.merge(fragment.decode("utf-8"))].tolist())
        self.starts.append(len(self.flat))
        self.held += len(fragment)
        return len(self.starts) - 2

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's end; an empty or missing one has none."""
        if self.held > MEMORY:
            self.forget()
        known, rows, ends = self.known, array("q"), [0]
        for text in texts:
            for fragment in self.fragments(text) if text else ():
                row = known.get(fragment)
                if row is None:
                    row = known[fragment] = self._add(fragment)
                rows.append(row)
            ends.append(len(rows))
        ids, after = gathered(np.array(self.starts), np.array(self.flat, dtype=np.int32), np.array(rows, dtype=np.int64))
        return ids, np.concatenate([[0], after])[ends[1:]]


@lru_cache(maxsize=1)
def encoder(path: str) -> FragmentEncoder:
    """The encoder of a file, made once by each worker."""
    return FragmentEncoder(vocabulary(path))


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of every whole text; a NULL or empty text has none.

    ``tokenizer`` is the path of a tokenizer file on the machine that starts
    the job; Spark sends it to the executors.
    """
    name = _ship(df, tokenizer)

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        own = encoder(SparkFiles.get(name))
        for part in parts:
            flat, ends = own.encode(part.to_pylist())
            yield [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat, pa.int32()))]

    return add_columns(df, text, f"{ids} array<int>", run, keep_text)


def decode_ids(words: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids."""
    sizes = np.asarray(ids.value_lengths().fill_null(0))
    data, after = gathered(words.starts, words.bytes, np.asarray(ids.flatten()))
    ends = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(sizes)])]
    raw = data.tobytes()
    return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, special strings included.

    Bytes that are not UTF-8 become U+FFFD; no ids, or NULL, give an empty text.
    """
    name = _ship(df, tokenizer)

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        words = vocabulary(SparkFiles.get(name))
        for part in parts:
            yield [decode_ids(words, part)]

    return add_columns(df, ids, f"{text} string", run, keep_source=False)


def encode_and_check(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", same: str = "decodes") -> DataFrame:
    """Add the token ids of every whole text and whether they decode to it; the text itself is not returned.

    Both steps share a worker, which needs half the memory of ``encode`` and ``decode``.  A NULL text counts as an empty one.
    """
    name = _ship(df, tokenizer)

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        own = encoder(SparkFiles.get(name))
        words = vocabulary(SparkFiles.get(name))
        for part in parts:
            flat, ends = own.encode(part.to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat, pa.int32()))
            back = decode_ids(words, lists).cast(pa.binary())
            yield [lists, pa.compute.equal(back, part.fill_null(b""))]

    return add_columns(df, text, f"{ids} array<int>, {same} boolean", run, keep_source=False)


def _ship(df: DataFrame, tokenizer: str) -> str:
    """Send the file to the executors, once per path, and return its name there."""
    df.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]
