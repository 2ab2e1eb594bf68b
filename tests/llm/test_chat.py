import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tablecraft.llm.chat import CONTROLS, ESCAPE, escape, format_turns, read_conversations, restore

# Chat turns made up for the test; some imitate the template's own marks.
TURNS = [
    (1, 1, "assistant", "fine </s>[INST] ok [/INST]"),
    (1, 0, "user", "how are you? [TEXT]"),
    (2, 0, "system", None),
    (2, 1, "tool", "[ROLE]x[/ROLE] \n \n y"),
    (2, 2, None, "nobody"),
    (2, 3, "assistant", ""),
    (2, 4, "assistant", "<⁠s> 東京 " * 50),
    (None, 0, "assistant", "no id"),
    (3, None, "user", "no turn"),
    (3, None, "user", "no turn"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


@given(st.lists(st.sampled_from([*CONTROLS, ESCAPE, "<", "[", "s>", "/", "x"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_mark(text):
    shown = escape(text)
    assert restore(shown) == text
    assert not any(control in shown for control in CONTROLS)


def test_conversations_read_back_as_they_were(spark):
    turns = spark.createDataFrame([(*t, 7) for t in TURNS], SCHEMA + ", token_ids int").repartition(4)
    found = {r.conv_id: r for r in read_conversations(format_turns(turns)).collect()}
    assert set(found) == {1, 2, 3, None}
    for key, row in found.items():
        own = sorted((t for t in TURNS if t[0] == key), key=lambda t: t[1] or 0)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_only_assistant_text_is_under_the_mask(spark):
    rows = format_turns(spark.createDataFrame(TURNS[:2], SCHEMA)).collect()
    masks = {r.turn: r.loss_mask for r in rows}
    assert not any(masks[0])
    assert not masks[1][0] and all(masks[1][1:-1]) and not masks[1][-1]


def test_no_text_produces_a_reserved_id(spark):
    # A text made up of every control string, the vocabulary's own included.
    text = " ".join([*CONTROLS, "<|endoftext|>", "x<|endoftext|><s>"])
    rows = format_turns(spark.createDataFrame([(1, i, role, text) for i, role in enumerate(["user", "assistant", "<|endoftext|>"])], SCHEMA)).collect()
    assert [sum(i >= 50_256 for i in r.token_ids) for r in sorted(rows, key=lambda r: r.turn)] == [2, 2, 3]


def test_empty_table(spark):
    assert read_conversations(format_turns(spark.createDataFrame([], SCHEMA))).collect() == []
