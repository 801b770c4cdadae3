"""Token ids of texts, computed in Arrow batches with a public tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quarry.llm.common import slices

# Words whose ids one Python worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 600_000
# Text that is tokenized at once; a longer text stands alone.
SLICE_BYTES = 1 << 20
# Unknown words that are tokenized as one text.
WORDS_AT_ONCE = 100

# A space that white space precedes and no word follows: there a plain split at spaces would cut a
# run of white space that the tokenizer reads as a whole.
_SPACE = r"[\s\v\x1c-\x1f\x85\p{Z}]"
_INSIDE_RUN = rf"{_SPACE} ({_SPACE}|$)"
_BEFORE_WORD = re.compile(r" (?=\S)")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, each word tokenized once while it is remembered.

    Tokenizers that drop white space give a text the ids of its words in a row. The others read a
    space as part of the word after it, so there the ids of all words but a text's first are those
    of the word with a space before it.
    """

    def __init__(self, path: str):
        super().__init__()
        # Spark runs a task on every core already; the tokenizer's own threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.space = " " if self.tokenizer.encode(" ", add_special_tokens=False).ids else ""
        self.mark_id, mark = next((i, t) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.mark = mark.content

    def ids_of(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Tokenize the unknown ones of ``words`` together, kept apart by a special token."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in words if w not in self and self.mark not in w]
        groups = [new[at : at + WORDS_AT_ONCE] for at in range(0, len(new), WORDS_AT_ONCE)]
        joined = [self.mark.join([self.space + w for w in group]) + self.mark for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends, data, start = np.flatnonzero(ids == self.mark_id) * 4, ids.tobytes(), 0
            for word, end in zip(group, ends.tolist(), strict=True):
                self[word] = data[start:end]
                start = end + 4

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.ids_of(self.space + word)
        return found

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Ids of each text. Each distinct word is looked up once; Arrow then puts the ids in the words' places."""
        lists = pc.split_pattern(texts if self.space else pc.replace_substring(texts, "\n", " "), " ")
        words, starts = lists.values.dictionary_encode(), lists.offsets.to_numpy()
        distinct, places = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        self.learn(distinct)
        ids = [self[w] for w in distinct]
        if self.space:
            # No space stands before the first word of a text.
            first = lists.values.take(lists.offsets[:-1]).dictionary_encode()
            places = places.copy()
            places[starts[:-1]] = len(ids) + first.indices.to_numpy()
            ids += map(self.ids_of, first.dictionary.to_pylist())
        joined = pa.array(ids, pa.binary()).take(pa.array(places))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[starts] if len(joined) else np.zeros(len(texts) + 1, np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.tobytes()), joined.buffers()[2]])
        runs = pc.match_substring_regex(texts, _INSIDE_RUN)
        if self.space and pc.any(runs).as_py():
            found = pc.replace_with_mask(found, runs, pa.array(map(self.with_runs, texts.filter(runs).to_pylist()), pa.binary()))
        return found

    def with_runs(self, text: str) -> bytes:
        """Ids of a text with longer runs of white space, which is cut only before words."""
        first, *words = _BEFORE_WORD.split(text)
        return self.ids_of(first) + b"".join(map(self.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    """One memory of words per tokenizer file and Python worker, kept from task to task."""
    return WordIds(path)


def token_ids(texts: pa.Array, path: str, end_id: int | None = None) -> pa.BinaryArray:
    """Ids of each text by the tokenizer file ``path``, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty. ``end_id`` is appended to every text when given.
    """
    tail = b"" if end_id is None else end_id.to_bytes(4, "little")
    return pc.binary_join_element_wise(word_ids(path).encode(pc.fill_null(texts, "")), tail, b"")


def with_token_ids(docs: DataFrame, path: str, text: str = "text", end_id: int | None = None) -> DataFrame:
    """Replace the column ``text`` by ``ids``: its token ids, packed as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer file. A null text counts as empty. ``end_id`` is appended to every
    text when given. All other columns are kept; a column already called ``ids``
    is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "ids")]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), token_ids(batch[text], path, end_id)], [*others, "ids"])

    return docs.select(*others, text).mapInArrow(encode, schema)
