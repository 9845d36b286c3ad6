"""Byte-pair encoding and decoding with forced boundaries.

A byte pair that no vocabulary token contains can never end up inside one
token, so the text may be cut there before any merging.  The fragments
between such cuts are encoded independently and their ids concatenated,
which gives the same ids as encoding the text as a whole, while fragments
repeat often enough to be encoded once and looked up afterwards.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.llm import kernels as k

#: How byte-level vocabularies split a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with one vocabulary, read from a tokenizer's JSON file.

    ``keep`` bounds the looked-up fragments held in memory; beyond it the
    table is emptied and fills again, which changes nothing but speed.
    """

    def __init__(self, definition: str, keep: int = 400_000):
        self.definition, self.keep = definition, keep

    @cached_property
    def tables(self) -> tuple[dict[bytes, int], dict[tuple[int, int], tuple[int, int]], list[bytes], dict[str, int]]:
        """Ids by bytes, merges by id pair, bytes by id, and the added tokens."""
        spec = json.loads(self.definition)
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        raw = [b""] * (max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for token, i in ids.items():
            raw[i] = token
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            merges[ids[left], ids[right]] = (rank, ids[left + right])
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in added.items():
            raw[i] = text.encode()
        return ids, merges, raw, added

    @cached_property
    def joined(self) -> np.ndarray:
        """Whether some token holds byte a followed by byte b."""
        out = np.zeros((256, 256), bool)
        for token in self.tables[0]:
            for a, b in pairwise(token):
                out[a, b] = True
        return out

    @cached_property
    def known(self) -> Fragments:
        return Fragments(self)

    @cached_property
    def added_pattern(self) -> regex.Pattern | None:
        added = sorted(self.tables[3], key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def merge(self, fragment: bytes) -> list[int]:
        """Merge the lowest-ranked neighbouring pair, the leftmost first, until none is left."""
        ids, merges, _, _ = self.tables
        out = [ids[fragment[i : i + 1]] for i in range(len(fragment))]
        if len(out) > 64:
            return self._merge_long(out)
        while len(out) > 1:
            best, where = None, -1
            for i in range(len(out) - 1):
                found = merges.get((out[i], out[i + 1]))
                if found and (best is None or found < best):
                    best, where = found, i
            if best is None:
                break
            out[where : where + 2] = [best[1]]
        return out

    def _merge_long(self, out: list[int]) -> list[int]:
        """The same merges by a queue of pairs, for runs too long to search again each time."""
        merges = self.tables[1]
        after, before = list(range(1, len(out) + 1)), list(range(-1, len(out) - 1))
        queue = [(*merges[pair], i, *pair) for i, pair in enumerate(pairwise(out)) if pair in merges]
        heapify(queue)
        while queue:
            _, new, i, left, right = heappop(queue)
            j = after[i]
            if out[i] != left or j >= len(out) or out[j] != right:
                continue  # one of the two was merged meanwhile
            out[i], out[j], after[i] = new, -1, after[j]
            if after[i] < len(out):
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(out)
                if b < len(out) and (out[a], out[b]) in merges:
                    heappush(queue, (*merges[out[a], out[b]], a, out[a], out[b]))
        return [i for i in out if i >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        added = self.tables[3]
        parts = self.added_pattern.split(text) if any(t in text for t in added) else [text]
        known, split = self.known, _split.findall
        if len(known) > self.keep:
            known.clear()
        out = []
        for part in parts:
            if part in added:
                out.append(added[part].to_bytes(4, "little"))
            else:
                out.extend(map(known.__getitem__, split(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tables[2].__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_split = regex.compile(SPLIT)


class Fragments(dict):
    """Ids of the words met so far; a new word is cut at its forced boundaries and encoded."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        if len(raw) > 64:  # long runs may hold thousands of cuts: find them together
            at = np.frombuffer(raw, np.uint8)
            cuts = (np.flatnonzero(~self.codec.joined[at[:-1], at[1:]]) + 1).tolist()
        else:
            joined = self.codec.joined
            cuts = [i for i in range(1, len(raw)) if not joined[raw[i - 1], raw[i]]]
        ids: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(raw)], strict=True):
            ids += self.codec.merge(raw[start:end])
        out = np.array(ids, "<u4").tobytes()
        if len(raw) <= 64:
            self[word] = out
        return out


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    digests: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id_col``, the columns in ``keep``, ``n_tokens`` and either ``ids`` (array of int) and
    ``decoded``, or with ``digests`` their SHA-256 as lowercase hex
    (``ids_sha256`` over little-endian unsigned 32-bit ids,
    ``decoded_sha256`` over UTF-8).  A null text counts as empty.  Repeated
    rows are encoded each by itself; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = F.struct(F.lit(None).cast("int").alias("none"), *(F.col(c) for c in keep))
    rows = docs.select(F.col(id_col).alias("id"), kept.alias("kept"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for part, _, _ in k.blocks(batches, "text"):
            lengths, ids, texts = [], [], []
            for text in part.column("text").to_pylist():
                coded = codec.encode(text or "")
                text = codec.decode(coded)
                lengths.append(len(coded) // 4)
                if digests:
                    ids.append(hashlib.sha256(coded).hexdigest())
                    texts.append(hashlib.sha256(text.encode()).hexdigest())
                else:
                    ids.append(np.frombuffer(coded, "<i4"))
                    texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("kept"),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.string() if digests else pa.list_(pa.int32())),
                    pa.array(texts, pa.string()),
                ],
                names,
            )

    names = ["id", "kept", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    types = (kind, rows.schema["kept"].dataType.simpleString(), "long", "string" if digests else "array<int>", "string")
    out = rows.mapInArrow(encode, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))
    return out.select(F.col("id").alias(id_col), *(F.col("kept")[c].alias(c) for c in keep), *names[2:])
