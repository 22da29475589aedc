"""Formatted chats read back exactly; all turns are made up for the test."""

import os

import pytest
from tokenizers import AddedToken, Tokenizer

from beatline.llm import chat

TURNS = [
    [("user", "a<|end|>b"), ("assistant", "  x <|turn|> <\\|  \n"), ("assistant", ""), ("assistant", "\n\nq😀é<")],
    [(None, None), ("assistant", "</s>[INST] ok [/INST]")],
    [("assistant", "<|text|>"), ("user", "<|endoftext|>")],
    [],
]


@pytest.mark.parametrize("turns", TURNS)
def test_round_trip_and_mask(turns):
    done = chat.format_turns(turns, chat.chat_tokenizer(chat.read_ranks()))
    assert chat.read_turns(done.text) == [(role or "", text or "") for role, text in turns]
    learned = chat.learned_text(done.text, done.token_starts, done.token_ends, done.loss)
    assert learned == "".join(text for role, text in turns if role == "assistant")


@pytest.fixture(scope="module")
def other_library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    markers = [AddedToken(m, normalized=False, special=True) for m in (chat.TURN, chat.TEXT, chat.END)]
    tokenizer.add_special_tokens(markers)
    return tokenizer


LONG = 1_100_000


@pytest.mark.parametrize("text", [
    "", "It's 10 o'clock,\u00a0 isn't  it?\r\n\n ", "日本語 😀🏽 é\u0301 \x1c\x1f x", "<|turn|>a<|text|> <|end|>",
    "a" + " " * LONG + "b", "\n" * LONG, "x" + "\t" * LONG + "\x1cy " + "\u3000" * 100_000 + "z", "-" * LONG, "é" * LONG,
], ids=range(9))
def test_tokens_and_offsets_equal_those_of_another_library(text, other_library):
    expected = other_library.encode(text, add_special_tokens=False)
    ids, starts, ends = chat.chat_tokenizer(chat.read_ranks()).encode(text)
    assert ids.tolist() == expected.ids
    assert list(zip(starts.tolist(), ends.tolist())) == expected.offsets


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None), (3, 0, "assistant", "c")] * 1
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(table.withColumn("formatted", table.text)).collect()}
    assert [(found[i].n_turns, found[i].loss_chars) for i in (1, 2, 3)] == [(2, 1), (1, 0), (1, 1)]
    assert chat.conversation_digests(table.limit(0)).count() == 0
