"""Packing of tokenized documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so however many
documents there are, the packing problem is a histogram of bounded size.
``plan_sequences`` solves it on that histogram by linear grouping: large
lengths are cut into groups of equal cardinality and rounded up to the
longest of their group, which leaves few sizes; well-filled configurations of
these sizes are found by dynamic programming and applied as often as
documents last; the actual lengths take the places of the rounded ones, and
small documents go where they fit best.  Spark numbers the documents of each
length, and each looks its place up in the plan.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table
from vitalclean.workspace import materialize

TOKENIZER = "word_bpe_49k.json"


class TokenBytes(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers, remembered by word.

    For tokenizers that lower-case text and never join words across white
    space.  A word is passed in UTF-8 with A-Z lower-cased.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.pieces: dict[str, bytes] = {}
        self.letters: dict[str, str] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
            self.pieces.clear()
        core = word[:-1] if word[-1] in b".," else word
        text = core.decode("utf-8", "replace")
        if text.isalpha() and (core.isascii() or unicodedata.is_normalized("NFC", text) and text == text.lower()):
            ids = self.piece(text if core.isascii() else "".join(map(self.letter, text)))
            if core is not word:
                ids += self.piece(word[-1:].decode())
        else:
            text = self.tokenizer.normalizer.normalize_str(word.decode("utf-8", "replace"))
            ids = b"".join([self.piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)])
        self[word] = ids
        return ids

    def letter(self, letter: str) -> str:
        """The letter in the tokenizer's spelling of bytes."""
        if letter not in self.letters:
            self.letters[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        return self.letters[letter]

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        return ids

    def of(self, text: str | None) -> bytes:
        text = text or ""
        if "<|" in text:  # may hold one of the tokenizer's special tokens
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").lower().split()))


@lru_cache(1)
def token_bytes(path: str) -> TokenBytes:
    """One reader for all tasks of a worker process."""
    return TokenBytes(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered within each task and length; written out."""
    kept = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, number long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, seen, part = token_bytes(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = reader.of(text) + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length])
                    rows.append((*row, np.frombuffer(own, "<u4").astype("i4")) if with_ids else row)
                    seen[length] += 1
            names = [c.split()[0] for c in kept.split(", ")] + ["ids"] * with_ids
            out = pd.DataFrame(rows, columns=names)
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, kept + ", ids array<int>" * with_ids)
    return materialize(pieces, "pieces")


def best_configuration(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """How many of each size fill ``capacity`` best together with one of size ``first``."""
    room = capacity - sizes[first]
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    via: dict[int, tuple[int, int]] = {}
    for i, size in enumerate(sizes):
        before = np.flatnonzero(reached)
        for n in range(1, min(left[i] - (i == first), room // size) + 1):
            new = before[before <= room - n * size] + n * size
            new = new[~reached[new]]
            reached[new] = True
            via.update(dict.fromkeys(new.tolist(), (i, n)))
    uses, at = {first: 1}, int(np.flatnonzero(reached)[-1])
    while at:
        i, n = via[at]
        uses[i] = uses.get(i, 0) + n
        at -= n * sizes[i]
    return uses


def plan_sequences(lengths: Mapping[int, int], capacity: int, groups: int = 96) -> np.ndarray:
    """Places for ``lengths[n]`` documents of each length n from 1 to ``capacity``.

    Rows of (length, first, count, sequence, offset): the documents of that
    length numbered from ``first`` on go to consecutive sequences from
    ``sequence`` on, each at ``offset``.  Lengths over an eighth of the
    capacity are grouped.
    """
    places: list[tuple[int, int, int, int, int]] = []
    used: Counter[int] = Counter()
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    n_sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], count, sequence, offset))
        used[length] += count

    large = sorted((n for n in lengths if 8 * n > capacity and lengths[n]), reverse=True)
    share = -(-sum(lengths[n] for n in large) // groups)
    queues: list[deque[tuple[int, int]]] = []
    for length in large:
        count = lengths[length]
        while count:
            if not queues or sum(c for _, c in queues[-1]) >= share:
                queues.append(deque())
            taken = min(count, share - sum(c for _, c in queues[-1]))
            queues[-1].append((length, taken))
            count -= taken
    sizes, left = [q[0][0] for q in queues], [sum(c for _, c in q) for q in queues]

    while any(left):
        uses = best_configuration(sizes, left, next(i for i, n in enumerate(left) if n), capacity)
        runs = [(n_sequences, times := min(left[i] // n for i, n in uses.items()), 0)]
        n_sequences += times
        for i in [i for i, n in uses.items() for _ in range(n)]:
            left[i] -= times
            after = []
            for sequence, count, filled in runs:
                while count:
                    length, there = queues[i].popleft()
                    taken = min(there, count)
                    if there > taken:
                        queues[i].appendleft((length, there - taken))
                    put(length, taken, sequence, filled)
                    after.append((sequence, taken, filled + length))
                    sequence, count = sequence + taken, count - taken
            runs = after
        for sequence, count, filled in runs:
            rooms[capacity - filled].append((sequence, count))

    open_rooms = bytearray(bool(r) for r in rooms)
    for length in sorted((n for n in lengths if 8 * n <= capacity), reverse=True):
        count = lengths[length]
        while count:
            room = open_rooms.find(1, length)
            if room < 0:
                room, new = capacity, -(-count // (capacity // length))
                rooms[room].append((n_sequences, new))
                n_sequences += new
            sequence, there = rooms[room].pop()
            open_rooms[room] = bool(rooms[room])
            taken = min(there, count)
            copies = max(1, min(room // length, count // taken))
            if there > taken:
                rooms[room].append((sequence + taken, there - taken))
                open_rooms[room] = 1
            for i in range(copies):
                put(length, taken, sequence, capacity - room + i * length)
            count -= copies * taken
            rooms[room - copies * length].append((sequence, taken))
            open_rooms[room - copies * length] = 1
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Where each document's tokens go in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file that every worker can read.  A document's tokens end with
    id 0, so a null or empty text has that one.  Only longer documents are
    cut.  Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and with ``with_ids`` the token ``ids``.  Repeated rows are
    packed as often as they occur.
    """
    pieces = tokenized_pieces(docs, tokenizer, capacity, with_ids)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows
    plan = plan_sequences(lengths, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "part"]).withColumn("number", F.col("first") + F.col("number"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 48) + number.to_numpy(np.int64)
        at = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + key - keys[at], "offset": plan[at, 4]})

    columns = ["doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32"]
    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(*columns, "place.*", *["ids"] * with_ids)


def join_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and its whole ``ids``, from pieces packed with ``with_ids``."""
    own = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(own, lambda p: p["ids"])).alias("ids"))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_path())
