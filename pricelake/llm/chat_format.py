"""Format conversations for chat training with a loss mask.

A conversation is rendered once as a whole and encoded once with offsets.  The
turn markers are tokens of their own, so the token spans line up with the turn
spans, and a binary search of the sorted spans finds the tokens to train on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

#: A turn is ROLE, its role, TEXT, its text, END.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(rf"{re.escape(ROLE)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
BATCH = 256
FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start: int, stop: int>>"


def escape(text: str) -> str:
    """Put a backslash into everything that could read as a marker."""
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[dict], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation and the spans of the texts to train on."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"{ROLE}{escape(role)}{TEXT}"
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def overlapping(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which of the sorted token spans lie in one of the sorted text spans."""
    mask = np.zeros(len(offsets), bool)
    if len(offsets):
        starts, stops = np.array(spans, np.int64).reshape(-1, 2).T
        first = np.searchsorted(offsets[:, 1], starts, side="right")
        last = np.searchsorted(offsets[:, 0], stops, side="left")
        for a, b in zip(first, last):
            mask[a:b] = True
    return mask


@lru_cache(maxsize=2)
def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer with the markers as tokens of their own, after its other ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(marker, normalized=False) for marker in (ROLE, TEXT, END)])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_json: str, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: its text, token ids, and what to train on.

    ``loss_mask`` marks the tokens and ``loss_spans`` the character ranges of
    ``formatted`` that hold texts of ``trained_role``.  Turns are in the order of
    ``turn``, then role and text, NULLs first; repeated rows are turns of their
    own.  A NULL text or role counts as empty.  Rows without ``conv_id`` form one
    conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_json)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                rows = batch.slice(first, BATCH)
                rendered = [render(turns, trained_role) for turns in rows.column("turns").to_pylist()]
                found = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks, ranges = [], []
                for encoding, (_, spans) in zip(found, rendered):
                    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
                    mask = overlapping(offsets, spans)
                    masks.append(mask)
                    ranges.append(covered(offsets[mask]))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("conv_id"),
                        pa.array([text for text, _ in rendered]),
                        pa.array([e.ids for e in found], pa.list_(pa.int32())),
                        pa.array(masks, pa.list_(pa.bool_())),
                        pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    ],
                    names=["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"],
                )

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    rows = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
    return rows.mapInArrow(run, FORMATTED)


def covered(offsets: np.ndarray) -> list[dict[str, int]]:
    """Character ranges that sorted token spans cover; tokens of one character share its span."""
    if not len(offsets):
        return []
    new = np.flatnonzero(np.append(True, offsets[1:, 0] > offsets[:-1, 1]))
    stops = np.append(offsets[new[1:] - 1, 1], offsets[-1, 1])
    return [{"start": a, "stop": b} for a, b in zip(offsets[new, 0].tolist(), stops.tolist())]


def read_back(formatted: DataFrame) -> DataFrame:
    """The ``turns`` (role and text) and ``loss_text`` that formatted conversations hold."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, texts = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)])
                texts.append("".join(unescape(text[s["start"] : s["stop"]]) for s in spans))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            size = pa.array([len(t) for t in batch.column("formatted").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(texts, pa.string()), size],
                names=["conv_id", "turns", "loss_text", "formatted_chars"],
            )

    kinds = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(parse, kinds)
