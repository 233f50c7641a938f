import hashlib
import random

from pyspark.sql import functions as F

from rosterlens.llm import chat_format
from tests.llm.odd_texts import TEXTS

# Turns made up for the tests; many hold pieces of control strings.
PIECES = ["<", "|", "\\", "<|", "|>", "<|im_end|>\n", "<|im_start|>", "assistant", "\n", "<|im_next|>", "<\\|", "a", ""]
SCHEMA = "conv_id long, turn long, role string, text string, formatted int"


def made_up_turns():
    rng = random.Random(3)
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system"]), "".join(rng.choices(PIECES, k=rng.randint(0, 9))), 0)
            for conv in range(60) for turn in range(rng.randint(1, 12))]
    rows += [(100, i, "user", text, 0) for i, text in enumerate(TEXTS)]
    rows += [(101, None, "assistant", "no number", 0), (101, 7, None, None, 0), (101, 7, None, None, 0), (101, 3, "a\nb<|x\\", "role with a line break", 0)]
    return rows + [(None, 1, "assistant", "no id", 0), (None, 2, "assistant", "<", 0), (None, 3, "assistant", "|im_end|>", 0)]


def ordered(rows):
    found = {}
    for conv, turn, role, text, _ in rows:
        found.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in found.items()}


def test_turns_and_trained_texts_can_be_read_back(spark):
    rows = made_up_turns()
    random.Random(1).shuffle(rows)
    chats = chat_format.format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.trained_text(F.col("parts")).alias("trained")).collect()
    wanted = ordered(rows)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        assert r.trained == "".join(text for role, text in wanted[r.conv_id] if role == "assistant")
        assert r.formatted == "".join(p.text for p in r.parts)


def test_neighbouring_turns_of_one_role_share_a_block(spark):
    rows = [(1, 1, "user", "a", 0), (1, 2, "user", "b", 0), (1, 3, "assistant", "<|im_end|>", 0), (1, 4, "user", "c", 0)]
    row = chat_format.format_chats(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == (
        "<|im_start|>user\na<|im_next|>b<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n<|im_start|>user\nc<|im_end|>\n"
    )
    assert [p.text for p in row.parts if p.trained] == ["<\\|im_end|>"]


def test_digests(spark):
    rows = made_up_turns()
    got = {r.conv_id: r for r in chat_format.chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv, turns in ordered(rows).items():
        trained = "".join(text for role, text in turns if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert got[conv][1:5] == (len(turns), hashlib.sha256(listed.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_empty_table(spark):
    assert chat_format.chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
