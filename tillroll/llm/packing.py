"""Packing tokenised documents into fixed windows by best-fit decreasing.

Documents longer than a window are first cut into full windows.  What is left is packed longest
first, each piece into the open window with the least room that still holds it.  A segment tree
over the possible amounts of room finds that window in a few steps.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

#: How byte-level vocabularies of this family divide text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder's pattern runs out of stack on much longer runs of white space.
LONG_SPACE = 100_000

GROUP_PIECES = 50_000
PIECE = "id long, start long, length long, ids_crc32 long, doc_tokens long"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _patient_encoder(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of ``text``; special tokens in it count as such."""
    if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return np.array(_patient_encoder(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return load_encoder(path).encode_to_numpy(text, allowed_special="all")


@functools.lru_cache(maxsize=2)
def load_encoder(path: str):
    """A fast encoder with the vocabulary and special tokens of a tokenizers file for byte-level BPE."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _cut(batches: Iterator[pa.RecordBatch], path: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encode(text.as_py() or "", path), end_id).astype("<u4")
            for start in range(0, len(ids), window):
                piece = ids[start:start + window]
                rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
        names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
        columns = list(zip(*rows)) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


class OpenWindows:
    """Windows by remaining room; ``tightest`` finds the least room of at least a given size."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, number: int) -> None:
        self.windows[room].append(number)
        self._change(room, 1)

    def take(self, room: int) -> int:
        self._change(room, -1)
        return self.windows[room].pop()

    def tightest(self, length: int) -> int | None:
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece; the pieces must come longest first."""
    rooms, numbers, offsets, used = OpenWindows(window), [], [], 0
    for length in lengths:
        room = rooms.tightest(length)
        if room is None:
            room, number, used = window, used, used + 1
        else:
            number = rooms.take(room)
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            rooms.add(room - length, number)
    return numbers, offsets


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document is its token ids followed by ``end_id``; ``start`` and ``length`` say which of them a
    piece holds, ``sequence_id`` and ``offset`` where they go.  Sequences have no gaps.  A null or
    empty text is the end id alone.  Rows that repeat an id are packed like any other; rows with a
    null id keep it; other columns are ignored.  ``tokenizer`` is the path of a byte-level BPE file, present on every worker.
    Pieces are packed in groups of about 50,000, dealt by hash, so a group fits in one task.
    """
    checkpoint_root(docs.sparkSession)
    pieces = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(lambda batches: _cut(batches, tokenizer, end_id, window),
                          PIECE).checkpoint())
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        numbers, offsets = best_fit(group["length"].to_pylist(), window)
        base = group["group"][0].as_py() << 32
        return (group.drop_columns("group")
                .append_column("sequence_id", pa.array(np.array(numbers, dtype=np.int64) + base))
                .append_column("offset", pa.array(offsets, pa.int64())))

    group = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(groups)).alias("group")
    packed = (pieces.select("*", group).groupBy("group")
              .applyInArrow(pack, f"{PIECE}, sequence_id long, offset long"))
    return packed.withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
