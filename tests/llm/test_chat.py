import random

from reelmark.llm import queries
from reelmark.llm.chat import ChatTemplate, format_chats

# All conversation turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def test_drops_duplicate_and_prefix_conversations(table):
    rng = random.Random(6)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "né")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(150)]
    # Turn numbers differ between conversations; only their relative order matters.
    rows = [
        (conv_id, (conv_id + 1) * position, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    actual = {}
    for part in (
        format_chats(table(SCHEMA, rows), PLAIN_TEMPLATE, turns_per_part=2)
        .orderBy("part")
        .collect()
    ):
        assert part.n_turns <= 2
        actual[part.conv_id, part.n_copies] = (
            actual.get((part.conv_id, part.n_copies), "") + part.text
        )
    prefixes = {chat[:size] for chat in chats for size in range(len(chat))}
    assert actual == {
        (chats.index(chat), chats.count(chat)): "".join(
            f"[{role}]{text};" for role, text in chat
        )
        for chat in set(chats) - prefixes
    }


def test_trained_spans_cover_assistant_replies(table):
    turns = [
        ("system", "Be brief."),
        ("user", "2 + 2? 🙂"),
        ("assistant", "4"),
        ("user", "Sure?"),
        ("assistant", "Yes"),
    ]
    (chat,) = format_chats(
        table(SCHEMA, [(1, position, *turn) for position, turn in enumerate(turns)])
    ).collect()
    assert chat.text.startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "4<|im_end|>\n",
        "Yes<|im_end|>\n",
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(table):
    long_text = "x" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
    ]
    rows += [
        (1, 1, "assistant", "a"),
        (None, 0, "user", "lost"),
        (2, 5, "unknown", ""),
        (3, 0, "user", long_text),
    ]
    turns = table(
        f"{SCHEMA}, part int, position int, content int",
        [(*row, 7, 8, 9) for row in rows],
    )
    actual = {
        row.conv_id: row.text for row in format_chats(turns, PLAIN_TEMPLATE).collect()
    }
    assert actual == {
        1: "[unknown];[assistant]a;[user]b;[user]last;",
        3: f"[user]{long_text};",
    }


def test_empty_input_returns_no_rows(table):
    assert format_chats(table(SCHEMA, [])).count() == 0


def test_query_renders_every_turn(spark, sample):
    rendered = "".join(
        row.text for row in queries.rendered_chats(spark, sample).collect()
    )
    assert all(
        turn.text in rendered
        for turn in queries.read_table(spark, sample, "conversations").collect()
    )
