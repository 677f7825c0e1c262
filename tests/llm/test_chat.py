import hashlib
from itertools import groupby

from ledgerbook.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Digests made from the rows themselves, without formatting them."""
    found = {}
    key = lambda r: (r[0] is not None, r[0] or 0)
    for conv, turns in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        turns = sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()))
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        found[conv] = (len(turns), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)), len(loss), digest(loss))
    return found


def test_reads_back_what_was_said(spark, sf_dirty):
    # Made-up turns that hold the format's own marks.
    odd = [(-1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (-1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
           (-2, 0, "assistant", r"<\|im_next|> <\\| <"), (-2, 1, "assistant", "|x<"), (-2, 2, "assistant", None),
           (-3, None, None, "\n\n"), (-3, 1, "two\nlines<|", "🙂"), (-3, 1, "two\nlines<|", "🙂"), (-4, 0, "user", ""),
           (None, 0, "assistant", "x" * 1_000_000)]
    rows = spark.read.parquet(f"{sf_dirty}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = rows.union(spark.createDataFrame(odd, SCHEMA))
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(rows).collect()}
    assert found == expected([tuple(r) for r in rows.collect()])


def test_adjacent_turns_share_a_message(spark):
    rows = spark.createDataFrame([(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "b<|")], SCHEMA)
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<\\|<|im_next|>c<|im_end|>\n"
    assert [s.text for s in row.segments if s.loss] == ["b<\\|", "c"]
    assert chat.format_conversations(rows.limit(0)).count() == 0
