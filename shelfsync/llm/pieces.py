"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protobuf message. Its pieces, scores and normaliser
settings are read here and rebuilt as a fast tokenizer; the ids are those that
the original library gives. Texts are cut before each run of spaces, where no piece
can span, and each distinct chunk is encoded once per task. Every chunk is also
encoded by the original library, whose ids count should they ever differ.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words

_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)
MARK = "▁"


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, message[at:at + size]
        at += size


class PieceModel:
    """Pieces, scores and settings of a model file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            parts = list(fields(f.read()))
        self.pieces: list[tuple[str, float, int]] = []
        for n, value in parts:
            if n == 1:
                piece = dict(fields(value))
                self.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
        trainer = dict(fields(next((v for n, v in parts if n == 2), b"")))
        normaliser = dict(fields(next((v for n, v in parts if n == 3), b"")))
        self.unigram = trainer.get(3, 1) == 1
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normaliser.get(2, b"")
        self.prefix, self.squeeze, self.escape = (bool(normaliser.get(k, 1)) for k in (3, 4, 5))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == _UNKNOWN)

    def tokenizer(self):  # type: ignore[no-untyped-def]
        """The same model for the ``tokenizers`` library."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        if any(kind == _USER for _, _, kind in self.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        if self.unigram:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        else:
            vocab = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            usual = {p: s for p, s, kind in self.pieces if kind == _NORMAL}
            merges = [(-s, vocab[p[:k]], vocab[p[k:]], p[:k], p[k:]) for p, s in usual.items()
                      for k in range(1, len(p)) if p[:k] in usual and p[k:] in usual]
            model = models.BPE(vocab, [m[3:] for m in sorted(merges)], unk_token=self.pieces[self.unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARK)] if self.prefix else []
        steps += [normalizers.Replace(" ", MARK)] if self.escape else []
        out = Tokenizer(model)
        out.normalizer = normalizers.Sequence(steps)
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                         decoders.Strip(" ", 1, 0)])
        return out


class PieceCodec:
    """Encodes and decodes batches of texts. ``differing`` counts chunks where the libraries disagreed."""

    _CHUNK = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
    _KEPT_CHUNKS = 400_000
    _KEPT_LENGTH = 40

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import normalizers

        model = PieceModel(path)
        self.original = SentencePieceProcessor(model_file=path)
        self.chunked = model.prefix and model.escape and not any(MARK in p.lstrip(MARK) for p, _, _ in model.pieces)
        self.fast = model.tokenizer()
        self.normalise = self.fast.normalizer.normalize_str
        self.fast.normalizer = normalizers.Sequence([])
        self.known: dict[str, bytes] = {}
        self.differing = 0
        self.raw = [bytes([int(p[3:5], 16)]) if kind == _BYTE else b"" if kind == _CONTROL
                    else " \u2047 ".encode() if kind == _UNKNOWN else p.replace(MARK, " ").encode()
                    for p, _, kind in model.pieces]
        self.is_byte = np.array([kind == _BYTE for _, _, kind in model.pieces])

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks, encoded by the library's threads and compared with the original library."""
        own = [e.ids for e in self.fast.encode_batch_fast(chunks, add_special_tokens=False)]
        if self.chunked:  # the original library puts the first mark in front itself, but not for an empty text
            plain = lambda c: c[1:].replace(MARK, " ")
            long = [k for k, c in enumerate(chunks) if len(c) > 1]
            for k, ids in zip(long, self.original.encode([plain(chunks[k]) for k in long])):
                if own[k] != ids:
                    self.differing += 1
                    own[k] = ids
        return {c: np.array(i, "<u4").tobytes() for c, i in zip(chunks, own)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers."""
        texts = [self.normalise(t) if t else "" for t in texts]
        parts = [self._CHUNK.findall(t) if self.chunked else [t] * bool(t) for t in texts]
        if len(self.known) > self._KEPT_CHUNKS:
            self.known = {}
        fresh = self._learn(list({c for p in parts for c in p if c not in self.known}))
        self.known |= {c: i for c, i in fresh.items() if len(c) <= self._KEPT_LENGTH}
        ids = self.known | fresh if any(len(c) > self._KEPT_LENGTH for c in fresh) else self.known
        return [np.frombuffer(b"".join([ids[c] for c in p]), "<u4") for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec per process and model file."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode the whole text of every document with a SentencePiece model file.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_pieces``, ``n_byte_pieces`` (bytes of
    characters that the vocabulary lacks), ``ids_crc32`` of the ids as
    little-endian 32-bit numbers, and ``restored``, whether decoding gives the
    text back. A null text counts as empty and has no pieces. ``model`` is a
    file that every executor can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in words.slices(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = own.encode(texts)
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([int(own.is_byte[i].sum()) for i in ids], pa.int64()),
                 pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                 pa.array([own.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())],
                ["doc_id", "n_pieces", "n_byte_pieces", "ids_crc32", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_pieces long, n_byte_pieces long, ids_crc32 long, restored boolean")
