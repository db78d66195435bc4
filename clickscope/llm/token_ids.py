"""Texts to token ids, fast enough for whole corpora."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Letters, then what starts with an ASCII character that is none: these encode apart as well.
_STEM = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<tail>[\x00-@\[-`{-~](?s:.*))$"

#: Text split into words at once: more words recur in longer slices, which take more memory.
_BYTES_AT_ONCE = 8 << 20
#: Few, since the tokenizer's own results take many times the memory of the text.
_TEXTS_AT_ONCE = 200
_WORDS_AT_ONCE = 5_000


class _Remembered:
    """Pieces of text with their ids, as Arrow arrays of some 25 bytes a piece.

    Holds the first ``most`` pieces that came at least ``least`` times in a slice.
    """

    def __init__(self, most: int, least: int = 1):
        self.most, self.least = most, least
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def look_up(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Ids of distinct pieces, and where among them those of each piece are.

        ``encode`` gets each piece that is not remembered once.
        """
        known = len(self.pieces)
        found = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays([self.ids, encode(found.dictionary[known:])])
        at = found.indices.to_numpy()[known:]
        if known < self.most:
            often = np.bincount(at, minlength=len(ids))[known:] >= self.least
            kept = pa.array(np.append(np.arange(known), known + np.flatnonzero(often))[: self.most])
            self.pieces, self.ids = found.dictionary.take(kept), ids.take(kept)
        return ids, at


class TextEncoder:
    """Encodes texts with a tokenizer file.

    As in the tokenizer itself, a text that spells out a control token yields
    it; with ``literal`` it is encoded as plain text.

    In a byte-level vocabulary a space that no other white space touches starts
    a new token, so the words between spaces encode one by one: each distinct
    one once in a slice, and frequent ones are remembered. Results equal the
    tokenizer's own on the whole text. Other tokenizers, and texts with loose
    white space, are encoded directly.
    """

    def __init__(self, path: str, literal: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.marks = [t.content for t in added if not (literal and t.special)]
        self.words = _Remembered(100_000, least=2)  # as they stand after a space
        self.stems = _Remembered(400_000)  # likewise
        self.tails = _Remembered(50_000)  # what follows the letters of a word
        vocab = self.tokenizer.get_vocab()
        self.id_type = _id_type(self.tokenizer)
        self.starts = np.zeros(max(vocab.values()) + 1, bool)
        self.starts[[i for t, i in vocab.items() if t.startswith("Ġ")]] = True
        by_word = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and not self.tokenizer.normalizer
        by_word = by_word and not self.tokenizer.pre_tokenizer.add_prefix_space
        self.by_word = by_word and not any(" " in m for m in self.marks)

    def _plain(self, texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts[at : at + _TEXTS_AT_ONCE].to_pylist()
            made = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found += [np.array(x.ids, dtype=self.id_type).tobytes() for x in made]
        return pa.array(found, pa.binary())

    def _after_space(self, words: pa.Array) -> pa.Array:
        """Ids of words without loose white space, each with the space before it."""
        found = [pa.array([], pa.binary())]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            text = " ".join(["", *words[at : at + _WORDS_AT_ONCE].to_pylist()])
            (made,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(made.ids, dtype=self.id_type)
            ends = np.append(np.flatnonzero(self.starts[ids]), len(ids)) * self.id_type.itemsize
            buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]
            found.append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers))
        return pa.concat_arrays(found)

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Ids of words, letters and tails looked up apart; null for loose white space."""
        tidy = pc.and_(pc.equal(pc.utf8_trim_whitespace(words), words), pc.not_equal(words, ""))
        words = words.filter(tidy)
        split = pc.extract_regex(words, _STEM)
        stems = pc.if_else(split.is_valid(), split.field("stem"), words)
        tails = pc.if_else(split.is_valid(), split.field("tail"), "")
        parts = [
            ids.take(pa.array(at))
            for ids, at in (self.stems.look_up(stems, self._after_space), self.tails.look_up(tails, self._plain))
        ]
        ids = pc.binary_join_element_wise(*parts, b"")
        return pc.replace_with_mask(pa.nulls(len(tidy), pa.binary()), tidy, ids)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Ids of each text, little-endian, in ``id_type``."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        if not self.by_word or not len(texts):
            return self._plain(texts).to_pylist()
        # Texts with a control token are encoded whole.
        whole = np.zeros(len(texts), bool)
        for mark in self.marks:
            whole |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        words, starts = split.flatten(), split.offsets.to_numpy()
        first = starts[:-1]
        ids, at = self.words.look_up(words, self._new_words)
        heads = words.take(pa.array(first))
        loose = ids.is_null().to_numpy(zero_copy_only=False)[at]
        loose[first] = [x[-1:].isspace() for x in heads.to_pylist()]
        whole |= np.logical_or.reduceat(loose, first)
        heads = self._plain(pc.if_else(pa.array(whole), texts, heads))
        # The first word follows no space; a text encoded whole stands in its place.
        pieces = pa.concat_arrays([ids, heads, pa.array([b""], pa.binary())])
        at = np.where(np.repeat(whole, np.diff(starts)), len(pieces) - 1, at)
        at[first] = len(ids) + np.arange(len(texts))
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, pieces.take(pa.array(at))), b"").to_pylist()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path)


def map_token_ids(
    docs: DataFrame, tokenizer: str, rows: Callable[[pa.Array, list[bytes]], pa.RecordBatch], schema: str
) -> DataFrame:
    """Encode (doc_id, text) in tasks and build result rows from ids and texts' ids.

    Null texts count as empty. ``rows`` gets the ids of a slice of documents
    and their token ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every core has its own task; threads of the tokenizer would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = encoder(tokenizer).encode
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.string()), "")
            slices = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BYTES_AT_ONCE
            starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
            for start, end in pairwise([*starts, len(texts)]):
                yield rows(batch.column(0)[start:end], encode(texts[start:end]))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def id_type(tokenizer: str) -> np.dtype:
    """How ``map_token_ids`` lays out the ids of a tokenizer: in two bytes where
    its vocabulary allows it, else in four."""
    return _id_type(Tokenizer.from_file(tokenizer))


def _id_type(tokenizer: Tokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
