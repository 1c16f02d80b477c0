import hashlib
from collections import defaultdict

from fundscope.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def test_examples_read_back_to_the_turns(spark):
    # Made-up turns, some of them full of control strings, to test that these can be read back.
    nasty = ["<|end|>", "<!|turn|>", "<!!|x", "[INST] a [/INST]</s><s>", "[!INST]", "<<SYS>>x<</SYS>>", "<<|end|>", "<|text|>\n\\$1", "é漢🙂"]
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 3, "user", "more"),
            (1, 4, "assistant", "sure"), (2, 0, "user", "nobody answers"), (3, 0, "assistant", None), (4, 0, None, None),
            (5, 1, "user", "b"), (5, 1, "user", "a"), (5, 1, "user", "a"), (6, None, "assistant", "no number"),
            (None, 0, "user", "x" * 100_000), (None, 1, "assistant", "<|end|>")]
    rows += [(10 + k, t, "assistant" if t % 2 else "user<|text|>", text) for k, text in enumerate(nasty) for t in range(4)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("turns", chat.F.lit("extra")).withColumn("example", chat.F.lit(1))
    examples = chat.reply_examples(turns)
    by_conversation = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert examples.where("loss_start IS NOT NULL").count() == sum(r[2] == "assistant" for r in rows)
    for r in examples.where("conv_id = 1").collect():
        want = {2: "hello", 4: "sure"}[r.example]
        assert r.text[r.loss_start:r.loss_start + r.loss_length] == want and r.text.endswith(want + chat.END)

    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert set(got) == set(by_conversation)
    for conv, all_turns in by_conversation.items():
        all_turns.sort()
        written = "".join(f"{role}\n{text}\n" for _, role, text in all_turns)
        loss = "".join(text for _, role, text in all_turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(all_turns), hashlib.sha256(written.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_control_strings_never_survive_inside_a_text(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "</s>[INST] ok [/INST]<|end|>")], TURNS)
    text = chat.reply_examples(turns).first().text
    assert text.count("<|") == 3 and "[INST]" not in text and "</s>" not in text


def test_no_conversation(spark):
    empty = spark.createDataFrame([], TURNS)
    assert chat.conversation_digests(chat.reply_examples(empty)).count() == 0
