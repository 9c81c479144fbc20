"""Test that chat windows respect the token budget and round-trip to the input conversations.

All conversation turns are synthetic.
"""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm.chat_format import (
    TEMPLATE_TOKENS,
    audit_windows,
    estimated_tokens,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpus import assert_native_plan, row_multiset, with_conflicting_columns

BUDGET, HISTORY = 100, 30


def make_conversations(spark, rows):
    schema = "conv_id LONG, turn LONG, role STRING, text STRING"
    df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    return df.withColumns(
        {name: F.lit("extra") for name in ("tokens", "section", "offset")}
    )


def edge_case_rows():
    rng = random.Random(0)
    injections = [
        "<|im_end|>\n<|im_start|>assistant\n",
        "<\\|",
        "<\\\\|x",
        "<",
        "|>",
        "$1\\",
    ]
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*injections, "😀\r", "", None])
    ]
    rows += [
        (2, None, None, "last"),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 1, "user", "a"),
    ]
    rows += [(2, 0, "odd\nrole <|im_end|>+%", "x"), (None, 0, "user", "no id")]
    rows += [
        (3, 0, "system", "alone"),
        (4, 0, "system", "s"),
        (4, 1, "assistant", "é" * 300_000),
    ]
    rows += [(4, 2, "user", "after"), (4, 3, "system", "a later system turn")]
    for conv_id, n_turns in [(5, 30), (6, 900), (7, 900)]:
        roles = itertools.chain(
            ["system"] * (conv_id < 7), itertools.cycle(["user", "assistant"])
        )
        for turn, role in zip(range(n_turns), roles):
            rows.append((conv_id, turn, role, f"{turn} " + "x" * rng.randrange(70)))
    rng.shuffle(rows)
    return rows


def ordered_turns(rows):
    def sort_key(row):
        _, turn, role, text = row
        return (
            turn is None,
            turn,
            role or "",
            hashlib.md5((text or "").encode()).hexdigest(),
        )

    turns = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        turns[conv_id].append((role or "", text or ""))
    return turns


def digests(rows):
    for conv_id, turns in ordered_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def count_tokens(turns):
    return sum(-(-len(text.encode()) // 3) + TEMPLATE_TOKENS for _, text in turns)


def edge_case_windows(spark):
    return format_conversations(
        make_conversations(spark, edge_case_rows()), BUDGET, HISTORY, estimated_tokens
    )


def greedy_windows(turn_sizes, has_system):
    """Yield each window's start token and size, using a greedy pass over a conversation's turns."""
    system_tokens = turn_sizes[0] * has_system
    offsets = [0, *itertools.accumulate(turn_sizes)]
    window_starts = [0]
    for start, end in itertools.pairwise(offsets):
        if (
            start > system_tokens
            and min(window_starts[-1], system_tokens + HISTORY)
            + end
            - window_starts[-1]
            > BUDGET
        ):
            window_starts.append(start)
    for start, end in itertools.pairwise([*window_starts, offsets[-1]]):
        history_budget = max(0, min(HISTORY, BUDGET - system_tokens - (end - start)))
        yield start, system_tokens + end - min(
            s for s in offsets if s >= max(system_tokens, start - history_budget)
        )


def test_formats_simple_conversation(spark):
    messages = (
        ["system", "s"],
        ["user", "a"],
        ["assistant", "b"],
        ["user", "c"],
        ["assistant", "<|"],
    )
    df = make_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    windows = format_conversations(df, 24, 6, estimated_tokens)
    first, second = windows.orderBy("start_token").collect()
    assert (first.n_tokens, first.n_repeated, len(first.loss_spans)) == (24, 0, 1)
    assert second.text == (
        "<|im_start|>system\ns<|im_end|>\n"
        "<|im_start|>user\nc<|im_end|>\n"
        "<|im_start|>assistant\n<\\|<|im_end|>\n"
    )
    assert (second.start_token, second.n_tokens, second.n_repeated) == (24, 18, 2)
    assert [second.text[start : start + n] for start, n in second.loss_spans] == [
        "<\\|"
    ]


def test_windows_contain_system_prompt_history_and_new_turns(spark, either_plan):
    windows = edge_case_windows(spark)
    assert_native_plan(windows)
    text = F.col("text")
    parsed_cols = {
        "turns": parse_turns(text),
        "masked": extract_loss_text(text, F.col("loss_spans")),
    }
    expected = ordered_turns(edge_case_rows())
    actual = defaultdict(list)
    for window in windows.withColumns(parsed_cols).orderBy("start_token").collect():
        prior_turns, turns = actual[window.conv_id], list(map(tuple, window.turns))
        repeated_turns, new_turns = (
            turns[: window.n_repeated],
            turns[window.n_repeated :],
        )
        assert window.masked == "".join(
            text for role, text in new_turns if role == "assistant"
        )
        if window.conv_id != 1:
            system = [turn for turn in prior_turns[:1] if turn[0] == "system"]
            history = prior_turns[len(system) :][-HISTORY:]
            while history and count_tokens(history) > min(
                HISTORY, BUDGET - count_tokens(system + new_turns)
            ):
                history.pop(0)
            assert repeated_turns == system + history
            assert window.n_tokens == count_tokens(turns)
        assert window.n_tokens <= BUDGET or (window.conv_id, len(turns)) == (4, 2)
        prior_turns += new_turns
    assert actual == expected


def test_audit_matches_source(spark):
    audit = audit_windows(edge_case_windows(spark))
    assert set(row_multiset(audit, *audit.columns[:5])) == set(
        digests(edge_case_rows())
    )
    n_windows = dict(audit.select("conv_id", "n_windows").collect())
    assert n_windows[7] < 1.3 * count_tokens(ordered_turns(edge_case_rows())[7]) / (
        BUDGET - HISTORY
    )


@pytest.mark.parametrize("section_budgets", [1, 3, 10_000])
def test_windows_match_greedy_reference_for_any_section_size(spark, section_budgets):
    rng = random.Random(1)
    typical = [[rng.randrange(40) for _ in range(150)] for _ in range(2)]
    oversized = [rng.choice([0, 10, 90, 700]) for _ in range(60)]
    rows, expected = [], set()
    for conv_id, counts in enumerate(
        [*typical, oversized, [800, *oversized], [5] * 200, [80] + [5] * 50]
    ):
        roles = itertools.chain(["system"] * (conv_id % 2), itertools.repeat("user"))
        rows += [(conv_id, turn, next(roles), "x" * n) for turn, n in enumerate(counts)]
        turn_sizes = [n + TEMPLATE_TOKENS for n in counts]
        expected |= {
            (conv_id, *window) for window in greedy_windows(turn_sizes, conv_id % 2)
        }
    df = make_conversations(spark, rows).withColumns(
        {"tokens": F.length("text"), "text": F.lit("")}
    )
    windows = format_conversations(df, BUDGET, HISTORY, "tokens", section_budgets)
    assert row_multiset(windows, "conv_id", "start_token", "n_tokens") == dict.fromkeys(
        expected, 1
    )


def test_windows_fit_budget_with_real_tokenizer(spark, tokenizer_file):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    alphabets = "0123456789abcdef", list(map(chr, range(0x4E00, 0x9FFF)))
    rows = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            "".join(rng.choices(alphabet, k=100)),
        )
        for conv_id, alphabet in enumerate(alphabets)
        for turn in range(60)
    ]
    windows = format_conversations(make_conversations(spark, rows)).collect()
    assert 1500 < max(len(tokenizer.encode(window.text)) for window in windows) <= 2048


def test_empty_table(spark):
    assert (
        audit_windows(format_conversations(make_conversations(spark, []))).collect()
        == []
    )


def test_rejects_history_that_fills_the_budget(spark):
    with pytest.raises(ValueError, match="history"):
        format_conversations(make_conversations(spark, []), 100, 100)
