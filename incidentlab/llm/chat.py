"""Format conversations for training: one marked text each, its token ids, and a mask of the tokens to learn.

A turn is written as `<turn>role<says>text</turn>`. The three marks are tokens of their own, so a token never
holds both a mark and text, and the mask fits turns exactly. A mark's name inside a role or text gets a
backslash after its `<`, or one more if it has some; reading takes one away.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import AddedToken, Tokenizer

OPEN, SAYS, CLOSE = MARKS = "<turn>", "<says>", "</turn>"
PLAIN_MARK = re.compile(r"<(\\*)(turn|says|/turn)>")
ESCAPED_MARK = re.compile(r"<\\(\\*)(turn|says|/turn)>")
TURN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}", re.DOTALL)

FORMATTED = "conv_id bigint, formatted string, tokens array<int>, learn array<boolean>"
READ = "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, learnt array<string>"


def escape(text: str) -> str:
    return PLAIN_MARK.sub(r"<\\\1\2>", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1\2>", text)


def render(turns: list[tuple[str, str]], role: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the texts of one role stand in it."""
    parts, spans, at = [], [], 0
    for who, text in turns:
        head, body = f"{OPEN}{escape(who)}{SAYS}", escape(text)
        at += len(head)
        if who == role and body:
            spans.append((at, at + len(body)))
        at += len(body) + len(CLOSE)
        parts += [head, body, CLOSE]
    return "".join(parts), spans


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by start and end, share a character with any of the sorted spans."""
    mask = np.zeros(len(offsets), bool)
    if spans:
        begin, end = np.array(spans).T
        for first, last in zip(np.searchsorted(offsets[:, 1], begin, "right"), np.searchsorted(offsets[:, 0], end, "left")):
            mask[first:last] = True
    return mask


@lru_cache(maxsize=2)
def encoder(path: str) -> Tokenizer:
    """A byte-level vocabulary with the marks added behind its own ids; loaded once in a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # their names in a text are text
    tokenizer.add_tokens([AddedToken(mark, normalized=False) for mark in MARKS])
    odd = "\\n <é́🙂> İ\x00 \n\n"
    if tokenizer.decode(tokenizer.encode(odd, add_special_tokens=False).ids, skip_special_tokens=False) != odd:
        raise ValueError(f"{path} doesn't give texts back as they were")
    return tokenizer


def format_conversations(turns: DataFrame, vocabulary: str, role: str = "assistant") -> DataFrame:
    """One row for each conversation: its formatted text, its token ids, and which of them to learn from.

    Only tokens of the texts of `role` are to be learnt; marks, role names and all other texts are context.

    Turns are ordered by `turn`, those without a number first, and equal numbers by role and text. A null role or
    text is empty. Repeated rows are turns each. Rows without a conv_id make up one conversation. An empty
    table gives an empty one; other columns are ignored. A conversation is held in memory whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                texts, spans = zip(*(render([(x["role"], x["text"]) for x in row], role) for row in part.column("turns").to_pylist()))
                found = tokenizer.encode_batch(list(texts), add_special_tokens=False)
                masks = [token_mask(np.array(x.offsets, np.int64).reshape(-1, 2), y) for x, y in zip(found, spans)]
                yield pa.RecordBatch.from_arrays([
                    part.column("conv_id"), pa.array(texts), pa.array([x.ids for x in found], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())),
                ], ["conv_id", "formatted", "tokens", "learn"])

    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(encode, FORMATTED)


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """The turns of each conversation from its formatted text, and the texts to learn from its tokens and mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(vocabulary)
        for part in batches:
            turns = [[{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(x)] for x in part.column("formatted").to_pylist()]
            learnt = []
            for ids, learn in zip(part.column("tokens"), part.column("learn")):
                ids, edges = ids.values.to_numpy(), np.flatnonzero(np.diff(np.concatenate([[False], learn.values.to_numpy(zero_copy_only=False), [False]]).astype(np.int8)))
                runs = [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])]
                learnt.append([unescape(x) for x in tokenizer.decode_batch(runs, skip_special_tokens=False)])
            yield pa.RecordBatch.from_arrays([
                part.column("conv_id"), part.column("formatted"), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learnt, pa.list_(pa.string())),
            ], ["conv_id", "formatted", "turns", "learnt"])

    return formatted.select("conv_id", "formatted", "tokens", "learn").mapInArrow(read, READ)
