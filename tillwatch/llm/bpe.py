"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The BPE encoding of every prefix of a piece ends in exactly one token.  Storing
that token for each prefix encodes a piece in one pass from left to right, lets
text be appended without starting again, and gives the encoding by walking back
from the end.  A token may follow another only if BPE would leave both standing
side by side; that is decided once per pair of tokens and remembered.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: How a text is cut into pieces; each piece is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The letters, numbers and white space among the code points below U+0250, for
#: the same split by the faster standard engine on text that has no others.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_LATIN_SPLIT = (
    rf" ?[{_LETTERS}]+| ?[{_NUMBERS}]+|'(?:s|t|re|ve|m|ll|d)"
    rf"| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)

#: Pieces whose ids a task remembers, and the longest piece worth remembering.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40

#: Texts whose ids are held at once; few, since every core has a process of its own.
TEXTS_AT_ONCE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes text by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            self.reach[token[-4:]] = max(self.reach.get(token[-4:], 0), len(token))
        self.parents: dict[int, tuple[int, int] | None] = {}
        self.edges: dict[tuple[int, bool], list[int]] = {}
        self.follows: dict[int, bool] = {}
        self.memory: dict[str, tuple[int, ...]] = {}
        self._latin, self._any = re.compile(_LATIN_SPLIT), regex.compile(SPLIT)

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, in order; joined they are the text."""
        latin = text.isascii() or max(text) < "ɐ"
        return (self._latin if latin else self._any).findall(text)

    def _merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte, or if merging never makes it."""
        if token not in self.parents:
            whole = self.tokens[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
                if rank == len(self.ranks):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.parents[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.parents[token]

    def _growth(self, token: int, last: bool) -> list[int]:
        """The tokens that stand at one end of ``token`` while it is being merged, from a byte to the whole."""
        key = (token, last)
        if key not in self.edges:
            pair = self._merged_from(token)
            self.edges[key] = ([] if pair is None else self._growth(pair[last], last)) + [token]
        return self.edges[key]

    def _stands(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Follows both tokens as they grow towards their common border, in the
        order of the merges.  They stand unless the two parts that touch the
        border would be merged with each other before either grows on.
        """
        a, b, i, j, never = self._growth(left, True), self._growth(right, False), 0, 0, len(self.ranks)
        stands = True
        while stands:
            next_a = a[i + 1] if i + 1 < len(a) else never
            next_b = b[j + 1] if j + 1 < len(b) else never
            across = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], never)
            if across < next_a and across <= next_b and across < never:
                stands = False
            elif next_a == next_b == never:
                break
            elif next_a <= next_b:
                i += 1
            else:
                j += 1
        return stands

    def last_token(self, piece: bytes, end: int, table: list[int | None]) -> int:
        """The last token of the encoding of ``piece[:end]``; ``table`` keeps it, and those it depends on.

        A table starts as ``[-1]``, for the empty prefix.  It stays right when
        bytes are appended to the piece, so only new prefixes are computed.
        """
        if len(table) <= end:
            table += [None] * (end + 1 - len(table))
        if table[end] is not None:
            return table[end]
        ranks, follows = self.ranks, self.follows
        for start in range(max(0, end - self.reach.get(piece[end - 4 : end], 3) if end > 3 else 0), end):
            token = ranks.get(piece[start:end])
            if token is None:
                continue
            before = table[start]
            if before is None:
                before = self.last_token(piece, start, table)
            pair = before << 32 | token
            fits = follows.get(pair)
            if fits is None:
                made = end - start == 1 or self._merged_from(token) is not None
                fits = follows[pair] = made and (start == 0 or self._stands(before, token))
            if fits:
                break
        table[end] = token
        return token

    def encode_piece(self, piece: bytes, table: list[int | None] | None = None) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        table = [-1] if table is None else table
        for end in range(64, len(piece), 64):  # keeps the recursion shallow
            self.last_token(piece, end, table)
        ids, end = [], len(piece)
        while end:
            ids.append(self.last_token(piece, end, table))
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        ids = self.memory.get(piece)
        if ids is None:
            ids = tuple(self.encode_piece(piece.encode("utf-8")))
            if len(piece) <= REMEMBERED_CHARS:
                if len(self.memory) >= REMEMBERED:
                    self.memory.clear()
                self.memory[piece] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text, without special tokens; none for null."""
        if not text:
            return []
        ids: list[int] = []
        known, of = self.memory.get, self._piece_ids
        for piece in self.split(text):
            ids += known(piece) or of(piece)
        return ids

    def encode_edit(self, text: str, ids: list[int], start: int, end: int, new: str) -> list[int]:
        """Ids of ``text`` with ``text[start:end]`` replaced by ``new``, given the ids of ``text``.

        Only pieces near the edit are encoded again: those before it that could
        not see it keep their ids, and so do all from the first old border after
        it where the pieces meet again.
        """
        edited = text[:start] + new + text[end:]
        shift, borders, at, count = len(edited) - len(text), {}, 0, 0
        head = (0, 0)
        for piece in self.split(text) if text else []:
            at += len(piece)
            count += len(self._piece_ids(piece))
            if at + 2 <= start:
                head = (at, count)
            elif at >= end:
                borders[at + shift] = count
        at, middle = head[0], []
        pattern = self._latin if edited.isascii() or max(edited, default="") < "ɐ" else self._any
        for match in pattern.finditer(edited, at):
            if match.start() in borders and match.start() >= start + len(new):
                return ids[: head[1]] + middle + ids[borders[match.start()] :]
            middle += self._piece_ids(match.group())
        return ids[: head[1]] + middle

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_tokens`` and ``ids`` to the columns ``keep`` (default: all but the text).

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers.  Null
    and empty texts have no tokens.  Rows are independent: repeated rows give
    repeated results, an empty table gives an empty one, and columns already
    named ``n_tokens`` or ``ids`` are replaced.  Very long texts are encoded whole.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (text, "n_tokens", "ids")]
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = StructType([source.schema[c] for c in keep] + [StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = [np.array(codec.encode(t), "<u4").tobytes() for t in part["__text"].to_pylist()]
                added = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *added], [*keep, "n_tokens", "ids"])

    return source.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes that ``ids`` stand for; null ids decode to no bytes."""
    source = encoded.drop("decoded")
    schema = StructType([*source.schema, StructField("decoded", BinaryType())])
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(decoded=[b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in batch["ids"]])

    return source.mapInPandas(decode, schema)
