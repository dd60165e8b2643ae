"""Turning documents into token ids, cut into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from playtally.llm.arrays import chunk_slices, lengths_to_offsets, spread
from playtally.llm.corpus import valid_text
from playtally.llm.memo import WordCache, cache_per_worker

ID_BYTES = 4
_CHUNK_BYTES = 2**22
_TEXTS_PER_CALL = 512
_WORDS_PER_TEXT = 256
_REMEMBERED_WORDS = 2**20
_PROBE_TEXT = " It's one,\ttwo\n\n 33 é \N{COMBINING ACUTE ACCENT}x a-b. unheardofness Ends. it'll, 3.5!.\r\n"
_ROUTES = _PLAIN, _LETTERS, _PUNCTUATED, _OTHER = range(4)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Each document's token ids, followed by `end_id`, in pieces of `capacity` of which only the last is shorter.

    A piece has `doc_id`, its number `piece` from 0, the `start` and `length` of its range of the document's ids,
    and the `ids` as little-endian unsigned 32-bit integers.

    A null or empty text is the end id alone. Each row is encoded whole and on its own, without a shuffle, so
    repeated rows and null ids stay and an empty table gives no rows. Other columns are ignored.

    Args:
        tokenizer: A JSON file of the `tokenizers` library. It is read here and sent to the executors.
        by_word: Encode each distinct word once, which is several times faster. This gives the same ids if the
            tokenizer splits at ASCII white space and drops it, splits off a full stop or comma after a letter, and
            hands a word of the letters a to z to its model unchanged. One that is seen not to do so is refused.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer).read_text(encoding="utf-8")
    if by_word:
        probed = _WordEncoder(definition)
        if probed.ids(pa.array([_PROBE_TEXT])) != _Encoder.ids(
            probed, pa.array([_PROBE_TEXT])
        ):
            raise ValueError(
                f"{tokenizer} cannot be applied word by word, as it does not just split at white space"
            )
    encoder = cache_per_worker(
        docs.sparkSession, definition, _WordEncoder if by_word else _Encoder
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for rows in chunk_slices(batch["text"], _CHUNK_BYTES):
                ended = pc.binary_join_element_wise(
                    encoder().ids(batch["text"][rows]), pack("<I", end_id), b""
                )
                yield _split_into_chunks(batch["doc_id"][rows], ended, capacity)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", valid_text("text").alias("text")).mapInArrow(
        tokenize, schema
    )


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = _load_tokenizer(definition)

    def ids(self, texts: pa.Array) -> pa.Array:
        return pa.array(_encode(self._tokenizer, texts.to_pylist()), pa.binary())


class _WordEncoder(_Encoder):
    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._model_only = Tokenizer(self._tokenizer.model)
        self._model_only.pre_tokenizer = CharDelimiterSplit(" ")
        self._ends_word = _end_of_word_mask(self._tokenizer)
        self._memo = WordCache(self._unseen_words, _REMEMBERED_WORDS)

    def ids(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        of_word = pa.array(
            self._memo(coded.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, of_word.take(coded.indices)), b""
        )

    def _unseen_words(self, words: list[str]) -> Iterator[bytes]:
        """Most are letters alone, of which plain ones need no normalising, or a known word that ends a sentence."""
        routes = list(map(_classify_word, words))
        plain, letters, punctuated, others = (
            list(compress(words, map(route.__eq__, routes))) for route in _ROUTES
        )
        encoded = (
            self._joined(self._model_only, plain),
            self._joined(self._tokenizer, letters),
            self._punctuated(punctuated),
            _encode(self._tokenizer, others),
        )
        return map(next, map(encoded.__getitem__, routes))

    def _joined(self, tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
        """Encode many words as one text, which halves the cost, and part the ids after those that end a word.

        Where there is not one such id per word, as when normalising splits a word, each is encoded on its own.
        """
        for first in range(0, len(words), _WORDS_PER_TEXT):
            run = words[first : first + _WORDS_PER_TEXT]
            (ids,) = _encode(tokenizer, [" ".join(run)])
            ends = ID_BYTES * (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1
            )
            if len(ends) == len(run):
                yield from [
                    ids[start:end] for start, end in pairwise([0, *ends.tolist()])
                ]
            else:
                yield from _encode(tokenizer, run)

    def _punctuated(self, words: list[str]) -> Iterator[bytes]:
        marks = dict(zip(".,", self._memo(".,")))
        for word, stem in zip(words, self._memo([word[:-1] for word in words])):
            yield stem + marks[word[-1]]


def _classify_word(word: str) -> int:
    if word.isalpha():
        return _PLAIN if word.isascii() and word.islower() else _LETTERS
    return (
        _PUNCTUATED
        if word.endswith((".", ",")) and "a" <= word[-2:-1] <= "z"
        else _OTHER
    )


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether the vocabulary marks it as the last of a word."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends = np.zeros(max(vocabulary.values()) + 1, np.bool_)
    ends[
        [
            number
            for token, number in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return ends


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for first in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[first : first + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            yield pack(f"<{len(encoding)}I", *encoding.ids)


def _split_into_chunks(
    doc_ids: pa.Array, ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    """The pieces of consecutive documents. They lie end to end as the documents do, so no id is copied."""
    totals = pc.binary_length(ids).to_numpy() // ID_BYTES
    document, piece = spread((totals + capacity - 1) // capacity)
    lengths = np.minimum(totals[document] - piece * capacity, capacity)
    borders = pa.py_buffer(lengths_to_offsets(lengths * ID_BYTES).astype(np.int32))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, borders, ids.buffers()[2]]
            ),
        }
    )
