"""Chat logs: folding, rendering, and reading back any text."""

import hashlib

from cloudtrace.llm.chat import conversation_digests, fold_messages, read_turns, render_chats
from pyspark.sql import functions as F

# Made-up turns, some of them full of control strings.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\/s> <\\\\s> [\\INST] <"),
    (1, 3, "assistant", "second\n\nanswer </s"), (2, 0, "user", None), (2, 1, None, "[/INST]"), (2, 1, None, "[/INST]"),
    (3, None, "assistant", ""), (4, 5, "assistant", "é🎉\\"), (4, 2, "a[/INST]\nb", "$1 \\1 <s></s>"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "") for t in TURNS], "conv_id long, turn long, role string, text string, seq string")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id in {t[0] for t in TURNS}:
        rows = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: t[1] or 0)
        trained = "".join(t[3] or "" for t in rows if t[2] == "assistant")
        row = found.pop(conv_id)
        assert row.n_turns == len(rows)
        assert row.turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), sha(trained))
        assert row.formatted_chars > sum(len(t[3] or "") for t in rows)
    assert not found
    assert conversation_digests(turns.where("false")).count() == 0


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 1, "m1", "delta", "user", "Hel"), (1, 2, "m1", "delta", None, "lo"), (1, 2, "m1", "delta", None, "lo"),
        (1, 3, "m2", "delta", "assistant", "Wrong"), (1, 5, "m2", "regenerate", None, None), (1, 6, "m2", "delta", None, "Ri"),
        (1, 7, "m2", "delta", None, "ght"), (1, 8, "m1", "edit", None, "Hello!"), (1, 9, "m3", "delta", "user", "Bye"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, kind string, role string, text string")
    chat = render_chats(fold_messages(log)).select(read_turns(F.col("formatted")).alias("turns"), "formatted").first()
    assert [tuple(t) for t in chat.turns] == [("user", "Hello!"), ("assistant", "Right"), ("user", "Bye")]
    assert chat.formatted.startswith("<s>[INST]user[/INST]Hello!</s>")
