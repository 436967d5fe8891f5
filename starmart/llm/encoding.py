"""BPE encoding and decoding that reuses chunks shared by documents.

A rolling hash over the bytes cuts texts where their content says so, so a
passage that occurs in several documents yields the same chunks in each. A
chunk is encoded once and kept. Cuts may split a word: where two chunks meet,
the pieces on both sides are joined up to the next white space and encoded
anew, after which the ids equal those of the whole text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.text import Texts, release_unused, texts
from starmart.sources.storage import local_path

#: Bytes the rolling hash sees, and the share of places where it cuts: one in 2**CUT_BITS.
HASH_BYTES = 16
CUT_BITS = 10
#: Words and chunks kept by one task. When full, the store of chunks starts afresh; words that
#: are used again outlast two fillings.
KEPT_WORDS = 100_000
KEPT_CHUNKS = 4_000

_WHITE = b" \t\n\r\x0b\x0c"


def cut_points(part: Texts) -> np.ndarray:
    """Byte positions at which the content before them asks for a cut."""
    starts = np.arange(max(len(part.data) - HASH_BYTES + 1, 0))
    rolling = part.span_hash(part.prefix_hash(), starts, starts + HASH_BYTES)
    return np.flatnonzero(rolling >> np.uint64(64 - CUT_BITS) == 0) + HASH_BYTES


class ChunkEncoder:
    """Encodes and decodes whole texts with a tokenizer that drops white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids("a b") != self._ids("a") + self._ids(" b") or self._ids(" a") != self._ids("a\n"):
            raise ValueError("chunks can be joined only for a tokenizer that drops white space")
        # Without a decoder of its own, a tokenizer puts a space between tokens.
        self.joined_by_space = self.tokenizer.decoder is None
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        # Only packed ids are kept; the text follows from them.
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        # Reading the definition takes more memory than the tokenizer that comes of it.
        release_unused()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Add words to the store, from its older half where they are there."""
        if len(self.words) > KEPT_WORDS:
            self.older_words, self.words = self.words, {}
        new = []
        for word in words:
            if word in self.older_words:
                self.words[word] = self.older_words[word]
            else:
                new.append(word)
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            ids = found.ids
            self.words[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, words: list[bytes]) -> bytes:
        """Packed ids of whole words."""
        try:
            found = [self.words[w] for w in words]
        except KeyError:
            self._learn([w for w in set(words) if w not in self.words])
            if any(w not in self.words for w in words):
                self._learn(list(set(words)))
            found = [self.words[w] for w in words]
        return b"".join(found)

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """First piece of a word, ids of the whole words, last piece; None without white space."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        words = chunk.split()
        if len(words) == 1 and len(words[0]) == len(chunk):
            entry = None
        else:
            lead = words.pop(0) if words and chunk[0] not in _WHITE else b""
            tail = words.pop() if words and chunk[-1] not in _WHITE else b""
            entry = lead, self._encode(words), tail
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        self.chunks[chunk] = entry
        return entry

    def run(self, chunks: list[bytes]) -> tuple[bytes, str]:
        """Packed ids and decoded text of the document that the chunks make up."""
        ids, open_word = [], b""
        for chunk in chunks:
            entry = self._chunk(chunk)
            if entry is None:
                open_word += chunk
                continue
            lead, inner, tail = entry
            if open_word or lead:
                ids.append(self._encode([open_word + lead]))
            ids.append(inner)
            open_word = tail
        if open_word:
            ids.append(self._encode([open_word]))
        packed = b"".join(ids)
        found = np.frombuffer(packed, "<u4").tolist()
        if self.joined_by_space:
            return packed, " ".join(map(self.tokens.__getitem__, found))
        return packed, self.tokenizer.decode(found, skip_special_tokens=False)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian unsigned
    32-bit integers) and ``decoded``, equal to what the tokenizer gives for the
    whole text without special tokens added. One row per row of ``docs``; a
    null text counts as empty. The tokenizer file is read once, by the driver;
    its size is that of a vocabulary.
    """
    with open(local_path(tokenizer_file), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker outlives the task; what the encoder keeps should not.
        encoder = ChunkEncoder(definition.value)
        for batch in batches:
            for part in texts(batch.column(1)):
                places = np.union1d(part.offsets, cut_points(part))
                where = np.searchsorted(places, part.offsets)
                data, places = part.data.tobytes(), places.tolist()
                out = [
                    encoder.run([data[places[i] : places[i + 1]] for i in range(lo, hi)])
                    for lo, hi in zip(where[:-1], where[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array([len(ids) // 4 for ids, _ in out], pa.int64()),
                        pa.array([ids for ids, _ in out], pa.binary()),
                        pa.array([text for _, text in out], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )
        del encoder
        release_unused()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string"
    )
