"""Drop lines whose template recurs across a corpus, such as banners, footers and log lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incidentlab.llm.shared_keys import into_blocks, totals
from incidentlab.llm.words import hash_words, mix, rolling, text_buffer

SCHEMA = "doc_id bigint, n_lines bigint, n_removed bigint, removed array<int>, kept_text string"


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, leading: int = 2, fixed_share: float = 0.7, min_words: int = 3) -> DataFrame:
    """Remove each line whose template occurs in `min_docs` documents or more.

    Lines are parsed by a tree of fixed depth: first the number of words, then the `leading` words.
    Among the lines of one leaf, a word that stands at its place in `min_docs` documents is fixed, and
    any other is a variable field; digits always are. A line's template is its leaf with the fixed words
    in place. Lines under `min_words` words, and those with a smaller part of fixed words than
    `fixed_share`, have no template and stay. So do lines in leaves of fewer documents, whose words
    aren't counted.

    Copies of a document count as documents, so remove exact copies first where their text should stay.
    A null text has no lines; a blank line stays and isn't counted; repeated rows count each. Returns
    the number of lines with words, the numbers (from 0, by line breaks) of removed lines and the text left.
    """
    blocks = into_blocks(docs, highest=min_docs)
    width = blocks.width

    def parse(texts):
        """Word hashes, and for each line its first word, size, leaf, text and number in the text."""
        words = hash_words(texts, fold_case=True, fold_digits=True)
        data, offsets = text_buffer(texts)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        line = breaks[words.starts]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        size, owner = np.diff(np.append(first, len(line))), owner[first]
        leaf = mix(rolling(words.hashes, first, first + np.minimum(size, leading)) + size.astype(np.uint64))
        return words.hashes, first, size, leaf, owner, line[first] - breaks[offsets[:-1]][owner]

    def once(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Each document's distinct keys."""
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        return keys[new]

    def leaf_keys(table: pa.Table) -> np.ndarray:
        _, _, size, leaf, owner, _ = parse(table.column("text"))
        return once(leaf[size >= min_words], owner[size >= min_words])

    def spots(parsed, answers):
        """The lines in leaves of enough documents, and a key for each of their words at its place."""
        hashes, first, size, leaf, _, _ = parsed
        lines = np.flatnonzero(size >= min_words)
        lines = lines[totals(leaf[lines], answers, 0, width) >= min_docs]
        size = size[lines]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        words = hashes[np.repeat(first[lines], size) + place]
        return lines, mix(words ^ mix(np.repeat(leaf[lines], size) + place.astype(np.uint64)))

    def spot_keys(table: pa.Table, answers: pa.Table) -> np.ndarray:
        parsed = parse(table.column("text"))
        lines, keys = spots(parsed, answers)
        return once(keys, np.repeat(parsed[4][lines], parsed[2][lines]))

    def templates(parsed, answers):
        """The lines with enough fixed words, and their templates."""
        lines, keys = spots(parsed, answers)
        size = parsed[2][lines]
        fixed = totals(keys, answers, 1, width) >= min_docs
        ends = np.cumsum(size)
        sums = np.concatenate([[0], np.cumsum(fixed)])
        words = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(fixed, keys, np.uint64(0)))])
        enough = sums[ends] - sums[ends - size] >= fixed_share * size
        return lines[enough], mix(parsed[3][lines] ^ mix(words[ends] - words[ends - size]))[enough]

    def template_keys(table: pa.Table, answers: pa.Table) -> np.ndarray:
        parsed = parse(table.column("text"))
        lines, keys = templates(parsed, answers)
        return once(keys, parsed[4][lines])

    def drop(table: pa.Table, answers: pa.Table) -> pa.Table:
        parsed = parse(table.column("text"))
        owner, number = parsed[4:]
        lines, keys = templates(parsed, answers)
        gone = np.zeros(len(owner), bool)
        gone[lines[totals(keys, answers, 2, width) >= min_docs]] = True
        cuts = np.searchsorted(owner, np.arange(len(table) + 1))
        removed = [number[a:b][gone[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]
        kept = []
        for text, lines in zip(table.column("text").to_pylist(), removed):
            out = set(lines.tolist())
            kept.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in out) if out else text)
        return pa.table({
            "doc_id": table.column("doc_id"), "n_lines": pa.array(np.diff(cuts), pa.int64()),
            "n_removed": pa.array([len(x) for x in removed], pa.int64()),
            "removed": pa.array([x.astype(np.int32) for x in removed], pa.list_(pa.int32())), "kept_text": pa.array(kept, pa.string()),
        })

    known = blocks.count(leaf_keys, rough=True)
    known = known.unionAll(blocks.count(spot_keys, known, question=1))
    return blocks.visit(drop, SCHEMA, known.unionAll(blocks.count(template_keys, known, question=2)))
