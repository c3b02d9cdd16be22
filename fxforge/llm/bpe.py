"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that different tasks pre-tokenise and
encode. Neighbouring chunks are stitched at the first place in their overlap where
both have a pre-token boundary: from there on the split pattern, which never looks
back, gives the same pre-tokens for both. Every overlap reaches past a change from a
visible character to white space, where no pre-token can continue, so such a place
always exists. Texts shorter than one chunk are encoded where they are.

Token ids are stored as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT = regex.compile(SPLIT_PATTERN)
_WORD_END = regex.compile(r"\S(?=\s)")

CHUNK_CHARS = 1 << 16
ID_BYTES = 4
# Pre-tokens remembered by one worker, about 200 bytes each; the memory starts afresh beyond it.
CACHED_PIECES = 30_000


class PieceEncoder(dict):
    """Maps a pre-token to its packed token ids, remembering frequent ones."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)
        }
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encoding.encode_ordinary(piece), dtype="<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, _SPLIT.findall(text))) if text else b""

    def decode(self, ids: bytes | None) -> bytes:
        """Raw bytes of the tokens, concatenated."""
        numbers = np.frombuffer(ids or b"", dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> PieceEncoder:
    return PieceEncoder(rank_file)


def read_rank_file(path: str) -> bytes:
    """The vocabulary, one ``base64(token) rank`` line per token (under a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def overlapping_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> list[tuple[int, str]]:
    """``(start, chunk)`` pairs; each chunk overlaps the next past a certain boundary.

    A run without white space that is longer than a chunk is in one chunk only, so that
    the chunks together stay within a few times the text.
    """
    chunks, start = [], 0
    while True:
        cut = start + chunk_chars
        meeting = _WORD_END.search(text, cut) if cut < len(text) else None
        if meeting is None:
            chunks.append((start, text[start:]))
            return chunks
        chunks.append((start, text[start : meeting.end() + 1]))
        start = cut if meeting.start() < cut + chunk_chars else meeting.start()


def encode_chunk(encoder: PieceEncoder, start: int, chunk: str) -> dict:
    """Token ids of one chunk and its pre-token boundaries.

    ``bounds`` are positions in the whole text, ``offsets`` the ids' bytes before them.
    The chunk's own end is not a boundary, because its last pre-token may go on.
    """
    pieces = _SPLIT.findall(chunk)
    ids = [encoder[piece] for piece in pieces]
    return {
        "start": start,
        "ids": b"".join(ids),
        "bounds": start + np.cumsum([0] + [len(p) for p in pieces[:-1]], dtype=np.int64),
        "offsets": np.cumsum([0] + [len(i) for i in ids[:-1]], dtype=np.int64),
    }


def stitch(chunks: list[dict]) -> bytes:
    """Join encoded chunks of one text where their pre-token boundaries coincide."""
    chunks = sorted(chunks, key=lambda c: c["start"])
    joined, begin = [], 0
    for left, right in zip(chunks, chunks[1:]):
        _, at_left, at_right = np.intersect1d(left["bounds"], right["bounds"], return_indices=True)
        joined.append(left["ids"][begin : left["offsets"][at_left[0]]])
        begin = right["offsets"][at_right[0]]
    joined.append(chunks[-1]["ids"][begin:])
    return b"".join(joined)


def encode_texts(
    docs: DataFrame, rank_file: str, text: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace the text column by ``token_ids``; all other columns stay.

    A NULL or empty text gives empty ids; repeated rows are encoded each. A column
    already named ``token_ids`` is replaced. The vocabulary (under a megabyte) is
    broadcast.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(ranks.value)
        return texts.map(encoder.encode, na_action=None)

    @F.pandas_udf("array<struct<start:long,chunk:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: [{"start": s, "chunk": c} for s, c in overlapping_chunks(t, chunk_chars)]
        )

    @F.pandas_udf("struct<start:long,ids:binary,bounds:array<long>,offsets:array<long>>")
    def encode_one(starts: pd.Series, chunks: pd.Series) -> pd.DataFrame:
        encoder = _encoder(ranks.value)
        return pd.DataFrame(
            [encode_chunk(encoder, s, c) for s, c in zip(starts, chunks)],
            columns=["start", "ids", "bounds", "offsets"],
        )

    @F.pandas_udf("binary")
    def join_chunks(encoded: pd.Series) -> pd.Series:
        return encoded.map(lambda chunks: stitch(list(chunks)))

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "token_ids")]
    short = F.coalesce(F.length(text), F.lit(0)) <= chunk_chars
    whole = docs.where(short).select(*others, encode(F.col(text)).alias("token_ids"))
    chunks = (
        docs.where(~short)
        # Numbered before the texts are cut, so that the chunks of one share its number.
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*(others or [F.lit(0)])).alias("others"),
            cut(F.col(text)).alias("cut"),
        )
        .select("row", "others", F.explode("cut").alias("part"))
        .repartition("row", "part.start")
        .select("row", "others", encode_one("part.start", "part.chunk").alias("part"))
        .groupBy("row")
        # The chunks of one text, which was one row before.
        .agg(F.first("others").alias("others"), F.collect_list("part").alias("parts"))
    )
    kept = [c for c in docs.columns if c not in (text, "token_ids")]
    stitched = chunks.select(
        *[F.col("others").getField(c).alias(c) for c in kept], join_chunks("parts").alias("token_ids")
    )
    return whole.unionByName(stitched)


def decode_tokens(session, ids: Column, rank_file: str) -> Column:
    """Raw bytes of packed token ids (NULL gives empty bytes)."""
    ranks = session.sparkContext.broadcast(read_rank_file(rank_file))

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        encoder = _encoder(ranks.value)
        return packed.map(encoder.decode, na_action=None)

    return decode(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")
