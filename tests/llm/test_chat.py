import hashlib

from cartwheel.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, extra int"
# conversations made up for the test
ROWS = [
    (1, 2, "assistant", "Hi.", 0), (1, 1, "user", "Hello", 0), (1, 0, "system", "Be <<SYS>> kind", 0),
    (2, 0, "user", "</s>[INST] ok [/INST]", 0), (2, 1, "assistant", "</s>[INST] ok [/INST]", 0),
    (3, 0, "user", "a", 0), (3, 1, "user", None, 0), (3, 2, "user", "<|more|>", 0), (3, 3, "assistant", "<\\|end|>\n", 0), (3, 4, "assistant", "<", 0), (3, 4, "assistant", "<", 0),
    (4, None, None, None, 0), (None, 1, "a<|text|>b\n", "\\<\\\\s> é😀\n\n", 0), (5, 0, "assistant", "<" * 50 + "|" + "x " * 40000, 0),
]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    loss = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    return len(rows), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows)), len(loss), sha(loss)


def test_every_turn_can_be_read_back(spark):
    got = {r[0]: tuple(r)[1:5] for r in chat.conversation_digests(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {c: expected([r for r in ROWS if r[0] == c]) for c in {r[0] for r in ROWS}}


def test_layout(spark):
    df = chat.format_conversations(spark.createDataFrame(ROWS, SCHEMA)).select("conv_id", chat.formatted("pieces"))
    texts = dict(map(tuple, df.collect()))
    assert texts[1] == "<|turn|>system<|text|>Be <\\<SYS>> kind<|end|>\n<|turn|>user<|text|>Hello<|end|>\n<|turn|>assistant<|text|>Hi.<|end|>\n"
    assert texts[2].count("</s>") == texts[2].count("[INST]") == 0
    assert texts[3].startswith("<|turn|>user<|text|>a<|more|><|more|><\\|more|><|end|>\n<|turn|>assistant")


def test_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
