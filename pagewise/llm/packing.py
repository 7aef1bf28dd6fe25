"""Pack tokenised documents into sequences of a fixed length.

Every task tokenises the documents of its input split and packs them on the
spot, so no text and no tokens are shuffled.  A sequence holds documents of
one split only; what that costs is at most the unfilled end of the sequences
that are still open when the split ends.

Packing is bounded-space online best-fit: a fixed number of sequences is open
at a time, found through a bitset with one bit for each amount of free space.
A piece goes where it leaves the least room.  If it fits nowhere, the fullest
sequence closes to make place for a new one.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
OPEN_SEQUENCES = 4096
ROWS_OUT = 500

#: How the byte-level vocabulary cuts a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on overflow the fast tokenizer's stack.
LONG_BLANK = r"\s{2000}"

PIECES = ("doc_id long, piece int, start long, length long, ids binary, "
          "sequence_id long, offset long")


class OpenSequences:
    """A fixed number of partly filled sequences, found by their free space."""

    def __init__(self, capacity: int, most: int, first_id: int = 0):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free_bits, self.count = 0, 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        taken = sequences.pop()
        if not sequences:
            self.free_bits ^= 1 << free
        self.count -= 1
        return taken

    def place(self, length: int) -> tuple[int, int]:
        """(sequence id, offset) for a piece of ``length`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def load_encoder(folder: str):
    """A function from a text to its token ids, those of the tokenizers library."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Texts with these strings, or with very long runs of white space, take the slower way.
    added = [re.escape(token.content) for token in exact.get_added_tokens_decoder().values()]
    slower = re.compile("|".join([LONG_BLANK, *added]))

    def encode(text: str) -> list[int]:
        if slower.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = total % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text still has its end token.  Repeated rows are packed each.  ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit numbers.
    """

    def pack(batches):
        from pyspark import TaskContext

        encode = load_encoder(tokenizer_dir)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 36)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(text) + [END_TOKEN], dtype="<u4")
                pieces += [(doc_id, k, start, length, ids[start:start + length].tobytes())
                           for k, (start, length) in enumerate(cut(len(ids), capacity))]
            # Large pieces first: the small ones of the batch then fill the gaps.
            pieces.sort(key=lambda p: -p[3])
            for at in range(0, len(pieces), ROWS_OUT):
                yield pd.DataFrame([(*p, *sequences.place(p[3])) for p in pieces[at:at + ROWS_OUT]],
                                   columns=["doc_id", "piece", "start", "length", "ids",
                                            "sequence_id", "offset"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(pack, PIECES)
