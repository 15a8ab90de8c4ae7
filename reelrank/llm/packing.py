"""Packing tokenised documents into training sequences of several context sizes.

Each task tokenises its documents and packs them as they come, so no text or
token crosses the network.  A document first fills whole windows of the longest
size; what is left of it belongs to the smallest context size that holds it.
Windows are then filled longest size first: a window opened by a piece of its
own size takes the largest shorter pieces that fit, and the last gap is closed
with the beginning of another piece.  Only the last window of a task can stay
open.  Windows of one size are dealt into step groups of equal token counts.

Defined results: a null text is an empty one and consists of the closing token;
repeated rows are separate documents; an empty table gives no pieces.  A task
holds the tokens of one text and of ``POOL`` document ends at most.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelrank.llm.texts import strings

SIZES = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 16
POOL = 4096
CLOSING_TOKEN = 0
END_OF_TEXT = "<|endoftext|>"
#: How the public byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The splitting pattern can't go back over white space as long as this; the slower encoder of the same vocabulary can.
LONG_SPACE = re.compile(r"\s{100000}")

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("context_size", pa.int32()), ("step_group", pa.int64()),
])
SPARK_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                "offset long, context_size int, step_group long")


def load_encoding(tokenizer_dir: str):
    """The byte-level 50k vocabulary of ``tokenizer_dir``, its end-of-text mark included."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def load_encoder(tokenizer_dir: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for texts of any kind and length."""
    encoding, slow = load_encoding(tokenizer_dir), []

    def encode(text: str) -> np.ndarray:
        if len(text) < 100_000 or not LONG_SPACE.search(text):
            return encoding.encode_to_numpy(text, allowed_special="all")
        if not slow:
            from tokenizers import Tokenizer

            slow.append(Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
        return np.array(slow[0].encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


class Packer:
    """Fills windows from document ends; ``rows`` holds the finished pieces."""

    def __init__(self, task: int, sizes: tuple[int, ...] = SIZES, step_tokens: int = STEP_TOKENS):
        self.sizes, self.step_tokens = sorted(sizes), step_tokens
        self.first_id = task << 36
        self.windows: Counter = Counter()
        self.waiting: list[tuple] = []  # (length, order, doc_id, start, ids, doc_tokens), shortest first
        self.order = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, total = self.sizes[-1], len(ids)
        for start in range(0, total - total % longest, longest):
            self._close(longest, [(longest, 0, doc_id, start, ids[start:start + longest], total)])
        if total % longest:
            self._wait(doc_id, total - total % longest, ids[total - total % longest:].copy(), total)

    def _wait(self, doc_id, start: int, ids: np.ndarray, total: int) -> None:
        self.order += 1
        insort(self.waiting, (len(ids), self.order, doc_id, start, ids, total))

    def _close(self, size: int, window: list[tuple]) -> None:
        sequence = self.first_id + self.windows.total()
        step = self.first_id + (size.bit_length() << 30) + self.windows[size] * size // self.step_tokens
        self.windows[size] += 1
        offset = 0
        for length, _, doc_id, start, ids, total in window:
            crc = zlib.crc32(ids.astype("<u4", copy=False).tobytes())
            self.rows.append((doc_id, start, length, crc, total, sequence, offset, size, step))
            offset += length

    def fill(self, last: bool = False) -> None:
        """Pack what waits.  Unless it is the ``last`` time, a window that can't be filled waits on."""
        while self.waiting:
            opened = self.waiting.pop()
            size = next(s for s in self.sizes if s >= opened[0])
            window, gap = [opened], size - opened[0]
            while gap and self.waiting:
                at = bisect_right(self.waiting, (gap, float("inf"))) - 1
                if at >= 0:
                    window.append(self.waiting.pop(at))
                else:
                    _, order, doc_id, start, ids, total = self.waiting.pop(0)
                    window.append((gap, order, doc_id, start, ids[:gap], total))
                    self._wait(doc_id, start + gap, ids[gap:], total)
                gap -= window[-1][0]
            if gap and not last:
                for piece in window:
                    insort(self.waiting, piece)
                return
            self._close(size, window)

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(SCHEMA)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack (doc_id, text) into sequences; one row for each piece of a document.

    ``tokenizer_dir`` holds the vocabulary on every executor; the default is the
    environment variable TOKENIZER_DIR.  ``sequence_id`` is unique in the result.
    A sequence that isn't full to its ``context_size`` is the last of its task.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(folder)
        packer = Packer(TaskContext.get().partitionId())
        closing = np.array([CLOSING_TOKEN], dtype=np.uint32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), strings(batch.column(1)), strict=True):
                packer.add(doc_id, np.concatenate([encode(text), closing]))
                if len(packer.waiting) >= POOL:
                    packer.fill()
                    yield packer.taken()
        packer.fill(last=True)
        yield packer.taken()

    return docs.select("doc_id", "text").mapInArrow(pack, SPARK_SCHEMA)
