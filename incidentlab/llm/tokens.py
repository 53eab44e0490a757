"""Token ids and token counts of whole texts for a vocabulary whose words end at blanks.

Such a tokenizer forgets everything at a blank, and between a letter and a mark such as a comma,
so it is a transducer that is back in its resting state after every piece between these places.
The machine is compiled piece by piece: the tokenizer library is asked once for each distinct piece
of a batch, and the transition for that piece carries the ids it emits. A text is then a path
through known transitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Bytes of text handled at a time, and pieces given to the library at a time.
SLICE_BYTES, PIECES = 8 << 20, 20_000
#: Letters that stay one letter each in a tokenizer's normal form, and where a word of them ends though no blank follows.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
WORD_END = f"({LETTER})([.,;:?!])"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts have about `most` bytes, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Transducer:
    """Emits a text's token ids or their number from transitions labelled with blank-free pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if mark := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True
        whole, parts = "it's a\n b2, so.so: <a;>", ["it's", "a", "b2,", "so", ".so", ":", "<a", ";>"]
        if self.tokenizer.encode(whole, add_special_tokens=False).ids != self._one_by_one(parts)[0].tolist():
            raise ValueError(f"{path} does not start anew at blanks and after words")

    def _one_by_one(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each piece has."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(pieces), PIECES):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[k : k + PIECES], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for x in found for i in x), np.uint32, int(counts[-1].sum())))
        return np.concatenate(ids), np.concatenate(counts)

    def _in_a_row(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that are one word each: tokens that end words tell them apart."""
        rows = pa.LargeListArray.from_arrays(np.append(np.arange(0, len(words), 100), len(words)), words)
        ids = self._one_by_one(pc.binary_join(rows, pa.scalar(" ", words.type)).to_pylist())[0]
        ends = np.flatnonzero(self.last[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._one_by_one(words.to_pylist())

    def _emit(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that the pieces emit, where each piece's ids begin among them, and how many it has."""
        letters = pc.match_substring_regex(pieces, f"^{LETTER}+$")
        ids, counts = self._in_a_row(pieces.filter(letters))
        more_ids, more_counts = self._one_by_one(pieces.filter(pc.invert(letters)).to_pylist())
        order = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")
        emitted = np.concatenate([counts, more_counts])
        begin, count = np.empty_like(emitted), np.empty_like(emitted)
        begin[order], count[order] = np.cumsum(emitted) - emitted, emitted
        return np.concatenate([ids, more_ids]), begin, count

    def _path(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The transitions that the texts take, and where each text begins among them."""
        texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), WORD_END, r"\1 \2")
        pieces = pc.ascii_split_whitespace(texts)
        first = pieces.offsets.to_numpy()
        return pieces.flatten().dictionary_encode(), first - first[0]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text: a prefix sum over what its transitions emit."""
        path, first = self._path(texts)
        emitted = self._emit(path.dictionary)[2][path.indices.to_numpy()]
        sums = np.concatenate([[0], np.cumsum(emitted)])
        return sums[first[1:]] - sums[first[:-1]]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text begins in them."""
        path, first = self._path(texts)
        ids, begin, counts = self._emit(path.dictionary)
        taken = path.indices.to_numpy()
        emitted = counts[taken]
        sums = np.concatenate([[0], np.cumsum(emitted)])
        source = np.repeat(begin[taken] - sums[:-1], emitted) + np.arange(sums[-1])
        return ids[source], sums[first]


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The machine for a vocabulary, loaded once for all tasks that a Python worker runs."""
    return Transducer(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than `limit` tokens.

    A null text counts as empty and has no tokens; repeated rows are counted each; columns other
    than doc_id and text are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(vocabulary)
        for part in slices(batches):
            tokens = machine.counts(part.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_bytes": pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array(tokens > limit),
            })

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
