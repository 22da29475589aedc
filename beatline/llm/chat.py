"""Chat conversations as training text with token-exact loss masks.

A conversation is rendered whole, encoded once with character offsets, and the
loss mask is found by intersecting the sorted spans of the assistant's texts
with the sorted token spans by binary search.

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|end|>

The markers are special tokens, so token edges and text edges coincide. Inside
roles and texts, every ``<|`` becomes ``<\\|`` (and ``<\\|`` one backslash more),
so no text can fake a marker, and reading back is exact.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Formatted(NamedTuple):
    text: str
    token_ids: np.ndarray
    token_starts: np.ndarray
    token_ends: np.ndarray
    loss: np.ndarray


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns, and the spans to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def tokens_in(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the sorted token spans lie in any of the sorted text spans."""
    edges = np.zeros(len(starts) + 1, dtype=np.int32)
    if spans:
        lows, highs = np.array(spans).T
        np.add.at(edges, np.searchsorted(starts, lows, "left"), 1)
        np.add.at(edges, np.maximum(np.searchsorted(ends, highs, "right"), np.searchsorted(starts, lows, "left")), -1)
    return np.cumsum(edges[:-1]) > 0


# Where the vocabulary's texts are split before bytes are joined to tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of white space that the pattern keeps in one part, too long for its look-ahead.
_LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{100000,})(?![\S\x1c-\x1f])")


class ChatTokenizer:
    """Byte-level BPE over a file of ranks, with the markers as special tokens.

    Their ids leave one free after the ranks, the usual place of an end-of-text token.
    """

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        first = max(tokens.values()) + 2
        markers = {marker: first + i for i, marker in enumerate((TURN, TEXT, END))}
        self._texts = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=markers)
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=tokens, special_tokens={})
        self._sizes = np.zeros(first + len(markers), dtype=np.int64)
        for token, i in [*tokens.items(), *((m.encode(), i) for m, i in markers.items())]:
            self._sizes[i] = len(token)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._texts.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts = _LONG_BLANK.split(text)
            if len(parts) == 1:
                raise
        coders = cycle((self._texts, self._blanks))
        return np.concatenate([c.encode_to_numpy(part, allowed_special="all") for c, part in zip(coders, parts)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids with the start and end of the characters that each token has a part of."""
        ids, raw = self.ids(text), np.frombuffer(text.encode(), dtype=np.uint8)
        ends = np.cumsum(self._sizes[ids])
        starts = ends - self._sizes[ids]
        if len(raw) > len(text):
            character = np.cumsum(raw & 0xC0 != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return ids, starts, ends


@lru_cache(maxsize=2)
def chat_tokenizer(ranks: str) -> ChatTokenizer:
    return ChatTokenizer(ranks)


def format_turns(turns: list[tuple[str | None, str | None]], tokenizer: ChatTokenizer) -> Formatted:
    text, spans = render(turns)
    ids, starts, ends = tokenizer.encode(text)
    return Formatted(text, ids, starts, ends, tokens_in(spans, starts, ends))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def learned_text(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """All text under the loss mask, unescaped: runs of masked tokens in order."""
    edges = np.diff(np.concatenate([[0], loss.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    return "".join(unescape(text[a:b]) for a, b in zip(starts[first], ends[last]))


FORMATTED_TYPE = (
    T.StructType()
    .add("text", T.StringType())
    .add("token_ids", T.ArrayType(T.IntegerType()))
    .add("token_starts", T.ArrayType(T.IntegerType()))
    .add("token_ends", T.ArrayType(T.IntegerType()))
    .add("loss", T.ArrayType(T.BooleanType()))
)


def read_ranks(path: str | None = None) -> str:
    """A vocabulary as ranked tokens; by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    values = np.concatenate([np.empty(0, dtype=kind.to_pandas_dtype()), *rows])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), pa.array(values, kind))


def format_conversations(conversations: DataFrame, ranks: str | None = None) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, a struct of the rendered text, its
    token ids, their character offsets and the loss mask.

    Turns are ordered by ``turn``, then role and text; a null turn comes first.
    A null role or text is rendered as empty. Other columns are ignored.
    """
    ranks = ranks or read_ranks()

    @F.arrow_udf(FORMATTED_TYPE)
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        tokenizer = chat_tokenizer(ranks)
        rows = [format_turns(list(zip(r.as_py(), t.as_py())), tokenizer) for r, t in zip(roles, texts)]
        columns = [pa.array([r.text for r in rows], pa.string())]
        columns += [list_column([r[i] for r in rows], pa.int32()) for i in (1, 2, 3)]
        columns.append(list_column([r.loss for r in rows], pa.bool_()))
        return pa.StructArray.from_arrays(columns, ["text", "token_ids", "token_starts", "token_ends", "loss"])

    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("_turns"))
    return grouped.select("conv_id", formatted("_turns.role", "_turns.text").alias("formatted"))


DIGEST_TYPE = (
    T.StructType()
    .add("n_turns", T.LongType())
    .add("turns_sha256", T.StringType())
    .add("loss_chars", T.LongType())
    .add("loss_sha256", T.StringType())
    .add("formatted_chars", T.LongType())
)


@F.arrow_udf(DIGEST_TYPE)
def read_back(formatted: pa.Array) -> pa.Array:
    """Digests of what a formatted conversation says, read from its output only."""
    rows = []
    for text, _, starts, ends, loss in zip(*(formatted.field(i) for i in range(5))):
        text = text.as_py()
        turns = read_turns(text)
        arrays = [x.values.to_numpy(zero_copy_only=False) for x in (starts, ends, loss)]
        learned = learned_text(text, *arrays)
        said = "".join(f"{role}\n{body}\n" for role, body in turns)
        rows.append({
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
            "loss_chars": len(learned),
            "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
            "formatted_chars": len(text),
        })
    fields = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
              ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    return pa.array(rows, pa.struct(fields))


def conversation_digests(conversations: DataFrame, ranks: str | None = None) -> DataFrame:
    """Format every conversation and digest its turns and its learned text."""
    done = format_conversations(conversations, ranks)
    return done.select("conv_id", read_back("formatted").alias("_d")).select("conv_id", "_d.*")
