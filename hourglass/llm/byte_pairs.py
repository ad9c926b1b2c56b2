"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

An encoding is right when each pair of neighbouring tokens is: merging the bytes of
the two gives back the two. So the last token of a prefix follows from the last
tokens of shorter prefixes, at most one longest token back. That length is the
lookahead: later bytes can only build on that many prefixes. A token that all of them
have in common is final and leaves the buffer, so memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split text before merging (a public pattern; it must match the vocabulary).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 400_000
CACHED_LENGTH = 48


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder of one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols = byte_symbols()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = max(map(len, self.ids))
        self.longest: dict[bytes, int] = {}  # longest token by its first three bytes
        for token in self.ids:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.split = regex.compile(SPLIT)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self.pieces = _Pieces(self)

    def merged(self, piece: bytes) -> list[bytes]:
        """Apply the merge list to a short run of bytes, best rank first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), none)
        return parts

    def stand_together(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay as they are when their bytes are merged together."""
        known = self.together.get((left, right))
        if known is None:
            if len(self.together) >= CACHED_PIECES:
                self.together.clear()
            known = self.together[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def whole(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece that lies in the buffer as a whole.

        Takes the longest token that stands with the one before, and steps back where none
        does. A position stepped back from is no token boundary, so it is not tried again.
        """
        path: list[bytes] = []
        at, end, closed, ids, together = 0, len(piece), set(), self.ids, self.together
        before, longest = b"", self.longest
        size = min(end, longest.get(piece[:3], 2))
        while at < end:
            while size:
                token = piece[at : at + size]
                if token in ids and at + size not in closed:
                    known = together.get((before, token))
                    if known or (known is None and self.stand_together(before, token)):
                        break
                size -= 1
            if size:
                path.append(token)
                before = token
                at += size
                size = min(end - at, longest.get(piece[at : at + 3], 2))
            else:
                closed.add(at)
                size = len(path.pop()) - 1
                at -= size + 1
                before = path[-1] if path else b""
        return path

    def stream(self, data: Iterable[bytes]) -> Iterator[bytes]:
        """Tokens of one piece of text that arrives in chunks, each as soon as it is final."""
        buffer, last = b"", [b""]  # last[i]: the last token of the first i buffered bytes
        before = b""  # the token already emitted in front of the buffer
        for chunk in data:
            for value in chunk:
                buffer += bytes((value,))
                end = len(buffer)
                for size in range(min(self.lookahead, end), 0, -1):
                    token = buffer[end - size :]
                    previous = last[end - size] or before
                    if token in self.ids and (size == end or last[end - size]) and self.stand_together(previous, token):
                        last.append(token)
                        break
                if end >= 4 * self.lookahead:
                    final = self._common(last, end)
                    for token in final:
                        yield token
                        before = token
                    cut = sum(map(len, final))
                    buffer, last = buffer[cut:], [b"", *last[cut + 1 :]]
        yield from self._path(last, len(buffer))

    def _path(self, last: list[bytes], end: int) -> list[bytes]:
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _common(self, last: list[bytes], end: int) -> list[bytes]:
        """The tokens that every prefix still open to later bytes begins with."""
        common = self._path(last, end)
        for other in range(end - self.lookahead + 1, end):
            path = self._path(last, other)
            same = 0
            while same < min(len(path), len(common)) and path[same] == common[same]:
                same += 1
            common = common[:same]
        return common

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split_special.split(text) if self.split_special else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += map(self.pieces.__getitem__, self.split.findall(part))
        return b"".join(out)

    def decode(self, ids: Sequence[int], block: int = 65_536) -> Iterator[str]:
        """Text of a run of token ids, block by block; bytes of a split character wait for the rest."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), block):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids[start : start + block])))
        yield state.decode(b"", final=True)


class _Pieces(dict):
    """Encoded pieces by their text; short ones are kept, up to a fixed number."""

    def __init__(self, codec: BytePairs):
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        data, codec = piece.encode(), self.codec
        # A piece within the lookahead is complete before any of its tokens must be final.
        tokens = codec.whole(data) if len(data) <= codec.lookahead else codec.stream([data])
        ids = b"".join(map(codec.packed.__getitem__, tokens))
        if len(data) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every text with the byte-level vocabulary in the file `vocabulary`, and decode it again.

    Returns `others` (a struct of the columns but the text), `ids` (little-endian
    unsigned 32-bit integers; null unless `with_ids`), `n_tokens`, and the SHA-256 of the
    ids and of the decoded text. A null text is empty. Special tokens that a text spells out
    are encoded as such. The file is read once, where the query is built.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ids, counts, id_digests, text_digests = [], [], [], []
            for value in batch.column("text"):
                encoded = codec.encode(value.as_py() or "")
                decoded = sha256()
                for part in codec.decode(memoryview(encoded).cast("I")):
                    decoded.update(part.encode())
                ids.append(encoded if with_ids else None)
                counts.append(len(encoded) // 4)
                id_digests.append(sha256(encoded).hexdigest())
                text_digests.append(decoded.hexdigest())
            columns = [batch.column("others"), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["others", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("others"), "text")
    kind = rows.schema["others"].dataType.simpleString()
    return rows.mapInArrow(encode, f"others {kind}, ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string")
