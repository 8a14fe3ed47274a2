"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring text parts form a monoid. Its elements are a part's text with its
tokens, and joining two of them gives the element of the joined text. A long text is halved until
its parts are short, the parts are encoded on their own, and neighbours are joined up the tree.

Only tokens near a seam can change in a join. The split pattern never matches across a place
where a character other than white space is followed by a space or line feed, so the tokens on
each side of such a place do not depend on the other side. A join therefore looks for the
nearest such place on either side of the seam, in windows that double until they hold one or
reach the end of the part, encodes the text between both anew, and keeps all other tokens.
The result equals that of encoding the whole text at once, for every text.

Defined results: a null text counts as empty and has no tokens. Rows with repeated or null ids are
kept as they are. Columns that are not named in a call are ignored.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read
from churnwise.llm.texts import slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's own split pattern.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Parts of at most this many characters are leaves of the tree.
LEAF_CHARS = 16_384

_SEAM = re.compile(r"(?<=\S)(?=[ \n])")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class TreeCodec:
    """Encodes and decodes single texts by the ranks of one vocabulary."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.widths = np.array([len(token) for token in self.token_bytes], np.int64)
        self.leaf_chars = leaf_chars

    def _leaf(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of ``text`` from those of its parts before and after ``middle``."""
        radius, start = 64, None
        while start is None:
            low = max(0, middle - radius)
            seams = [m.start() for m in _SEAM.finditer(text, low, middle + 1) if m.start() <= middle]
            start = seams[-1] if seams else (0 if low == 0 else None)
            radius *= 2
        radius, end = 64, None
        while end is None:
            high = min(len(text), middle + radius)
            seam = _SEAM.search(text, max(middle, 1), high)
            end = seam.start() if seam else (high if high == len(text) else None)
            radius *= 2
        kept = len(left) - self._tokens_over(left[::-1], text[start:middle])
        dropped = self._tokens_over(right, text[middle:end])
        return np.concatenate([left[:kept], self._leaf(text[start:end]), right[dropped:]])

    def _tokens_over(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids spell as many bytes as ``text`` has."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.widths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for, concatenated up the tree."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=1)
def codec(path: str) -> TreeCodec:
    """The codec of a rank file, loaded once in each worker process."""
    return TreeCodec(path)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path: str | None = None) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids``, the unsigned 32-bit little-endian token ids."""
    path = path or ranks_path()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in slices(batches):
            ids = [own.encode(text or "").tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "n_tokens", "ids"])

    kind = chosen.schema["id"].dataType.simpleString()
    return (chosen.mapInArrow(encode, f"id {kind}, n_tokens long, ids binary")
            .withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, ids_col: str = "ids", path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids_col`` stand for; null ids give null."""
    path = path or ranks_path()

    @F.pandas_udf("binary")
    def decoded(ids):
        own = codec(path)
        return ids.map(lambda x: own.decode(np.frombuffer(x, "<u4")), na_action="ignore")

    return encoded.withColumn("decoded", decoded(ids_col))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the text they decode to, to compare corpora and tokenizers."""
    coded = decode_ids(encode_texts(read(spark, data_dir, "documents")))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
