"""All chat turns in this file are synthetic test data."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tarmac.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from tarmac.llm.queries import chat_round_trip
from tarmac.llm.reply_trees import select_best_paths
from tests.helpers import assert_same_rows, create_df, rows_of

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in ("tree", "depth", "branch", "above")}
    )


def brute_force_paths(rows, top_k):
    results = []
    for conv_id in {row[0] for row in rows}:
        tree = {row[1]: row for row in rows if row[0] == conv_id}
        candidates = []
        for leaf in set(tree) - {row[2] for row in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            candidates.append(
                (-sum(row[5] or 0 for row in path) / len(path), -len(path), leaf, path)
            )
        for branch, (neg_score, _, _, path) in enumerate(sorted(candidates)[:top_k], 1):
            results += [
                (conv_id, branch, -neg_score, d, r[1], r[3], r[4])
                for d, r in enumerate(path)
            ]
    return results


@pytest.mark.parametrize("keep", [2, None])
def test_best_paths_match_brute_force(spark, keep):
    rng, rows = random.Random(12), []
    for conv_id, size, lookback in [
        (None, 5, 2),
        (1, 1, 1),
        (2, 17, 1),
        (3, 30, 3),
        (4, 90, 90),
    ]:
        ids = rng.sample(range(1_000), size)
        for i, message_id in enumerate(ids):
            parent_id = rng.choice(ids[max(0, i - lookback) : i] or [None, -1])
            score = rng.choice([None, 0.0, 1.0, 2.0])
            rows.append(
                (conv_id, message_id, parent_id, "user", f"text {message_id}", score)
            )
    invalid_ids = [(5, 1, 2), (5, 2, 1), (5, 3, 1), (6, 1, 1), (7, None, None)]
    invalid_rows = [(*ids, "user", "lost", 0.0) for ids in invalid_ids]
    messages = with_conflicting_columns(
        create_df(spark, rows + rows[:9] + invalid_rows, MESSAGES_SCHEMA)
    )
    assert_same_rows(select_best_paths(messages, keep), brute_force_paths(rows, keep))


def test_formats_highest_scoring_branch(spark):
    rows = [(1, 1, None, "user", "Hi", 0.0), (1, 2, 1, "assistant", "No.", 0.0)]
    rows.append((1, 3, 1, "assistant", "😀 </turn>", 1.0))
    text = "### user:\nHi</turn>\n### assistant:\n😀 <\\/turn></turn>\n"
    expected = [(1, 1, 0.5, text, [{"start": 35, "end": 45}])]
    assert (
        rows_of(format_conversations(create_df(spark, rows, MESSAGES_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|:", "<|end|>")]
)
def test_template_round_trips_content_and_escapes_markers(spark, template):
    rng = random.Random(13)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        *"\\#<|:\n$😀",
        "/turn>",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            {"role": rng.choice(["assistant", random_text()]), "text": random_text()}
            for _ in range(n % 6)
        ]
        for n in range(400)
    ]
    turns = create_df(
        spark, zip(chats), "turns array<struct<role string, text string>>"
    )
    rendered = turns.select(template.render(col("turns")).alias("chat")).select(
        "chat.*"
    )
    text = col("text")
    loss_spans = col("loss_spans")
    actual = rows_of(
        rendered.select(text, template.parse(text), extract_loss_text(text, loss_spans))
    )
    for chat, (text, parsed, loss_text) in zip(chats, actual, strict=True):
        assert parsed == chat
        assert text.count(template.opening) == text.count(template.closing) == len(chat)
        assert loss_text == "".join(
            turn["text"] for turn in chat if turn["role"] == "assistant"
        )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="overlaps itself"):
        ChatTemplate(closing="\n\n")


def test_round_trip_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é\\" * 200_000
    rows = [
        (1, 0, None, "a"),
        (1, 2, "assistant", None),
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
    ]
    rows += [(1, 7, "assistant", long_text), (1, None, "assistant", "end")]
    turns = with_conflicting_columns(create_df(spark, rows[::-1], TURNS_SCHEMA))
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, long_text + "end")
    ]
    actual = chat_round_trip(turns).drop("formatted_chars")
    assert rows_of(actual) == [(1, 6, digests[0], len(long_text) + 3, digests[1])]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(chat_round_trip(create_df(spark, [], TURNS_SCHEMA))) == []
