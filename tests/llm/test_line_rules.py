import random
import re
from collections import Counter, defaultdict

import xxhash

from fundscope.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def random_text(rng):
    return "".join(rng.choice(["a", "b", "É", "漢", " ", " ", "\n", "\t", "\x0b", "#", "|", "a b c d e\n", " ", "\x1c"])
                   for _ in range(rng.randrange(120)))


def test_measures_equal_a_plain_count(documents):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a b c d e " * 3, "word " * 30_000, "a b c d e f g h i j k l"]
    texts += [random_text(rng) for _ in range(300)]
    docs = documents(list(enumerate(texts))).withColumnRenamed("lang", "words").withColumnRenamed("n_chars", "size")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in line_rules.text_measures(docs).collect()}
    assert got == {k: plain_measures(t) for k, t in enumerate(texts)}


def prose(rng, words):
    return " ".join(rng.choice("lorem ipsum dolor sit amet elit sed do magna aliqua quis nisi".split()) + str(rng.randrange(9999))
                    for _ in range(words))


def test_boilerplate_goes_and_copies_stay(documents):
    rng = random.Random(6)
    notice = "This notice stands at the end of every page of the host"
    rows = [(k, f"{prose(rng, 40)}\n{prose(rng, 20)}\n  {notice.upper()} ", "a") for k in range(30)]
    rows += [(100 + k, f"{prose(rng, 2)}\n{notice}", "a") for k in range(3)]
    copied = f"{prose(rng, 30)}\n{prose(rng, 30)}"
    rows += [(200 + k, copied, "a") for k in range(50)]
    rows += [(300, f"{prose(rng, 12)}\n{notice}", "b"), (301, None, "b"), (302, "", None), (303, "too short", None)]
    docs = documents(rows)
    verdicts = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert len(verdicts) == len(rows)
    assert all(verdicts[k].kept and verdicts[k].removed_chars == len(notice) for k in range(30))
    assert not any(verdicts[100 + k].kept for k in range(3))
    assert all(verdicts[200 + k].kept and not verdicts[200 + k].removed_chars for k in range(50))
    assert verdicts[300].kept and not verdicts[300].removed_chars
    assert not any(verdicts[k].kept for k in (301, 302, 303))

    cleaned = line_rules.clean_documents(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r for r in cleaned.collect()}
    assert set(texts) == {k for k, v in verdicts.items() if v.kept}
    assert all(texts[k].text == rows[k][1].rsplit("\n", 1)[0] and texts[k].n_chars == len(texts[k].text) for k in range(30))
    assert texts[200].text == copied


def test_limits_count_documents_of_a_host(documents):
    rng = random.Random(7)
    rows = [(k, "\n".join([prose(rng, 15), f"line {k % 3}", f"line {k % 3}", prose(rng, 15)]), f"host{k % 2}") for k in range(60)]
    seen = defaultdict(set)
    for k, text, host in rows:
        for line in text.split("\n"):
            seen[host, line].add(k)
    for limit in (9, 10):
        got = line_rules.frequent_lines(documents(rows), max_documents=limit, max_share=0).count()
        assert got == sum(len(v) > limit for v in seen.values())


def test_empty_table_and_equal_rows(documents):
    assert line_rules.judge_documents(documents([])).count() == 0
    assert line_rules.clean_documents(documents([])).count() == 0
    text = prose(random.Random(8), 30)
    twice = documents([(1, text), (1, text), (None, text), (None, text)])
    assert [r.kept for r in line_rules.judge_documents(twice).collect()] == [True] * 4
    assert line_rules.clean_documents(twice).count() == 4


def test_boilerplate_lines_do_not_hide_each_other(documents):
    # Of many lines the one with the smallest hash: nearly every document has it as its smallest.
    footer = min((f"all rights reserved, edition {k}" for k in range(5000)),
                 key=lambda line: (xxhash.xxh64_intdigest(line, 42) + 2 ** 63) % 2 ** 64)
    rng = random.Random(7)
    body = {k: f"{prose(rng, 40)}\n{prose(rng, 30)}" for k in range(40)}
    docs = documents([(k, f"Welcome to the host\n{text}\n{footer}", "a") for k, text in body.items()])
    assert {r.doc_id: r.text for r in line_rules.clean_documents(docs).collect()} == body


def test_long_passages_go_from_hosts_of_any_size(documents):
    rng = random.Random(9)
    passage, phrase = prose(rng, 51), "see also"
    body = {k: f"{prose(rng, 80)}\n{prose(rng, 70)}" for k in range(120)}
    docs = documents([(k, f"{text}\n{phrase}\n{passage}" if k < 30 else text, "a") for k, text in body.items()])
    got = {r.doc_id: r.text for r in line_rules.clean_documents(docs, max_share=0.5).collect()}
    assert got == {k: f"{text}\n{phrase}" if k < 30 else text for k, text in body.items()}


def test_every_one_of_many_shared_lines_goes(documents):
    rng = random.Random(10)
    shared = [[f"{prose(rng, 6)} of block {b}" for _ in range(n)] for b, n in enumerate((5, 20))]
    body = {k: [prose(rng, 30) for _ in range(5)] for k in range(120)}
    rows = []
    for k, own in body.items():
        mixed = own + shared[k % 2]
        rng.shuffle(mixed)
        rows.append((k, "\n".join(mixed), f"host{k % 2}"))
        body[k] = "\n".join(line for line in mixed if line in own)
    copies = [prose(rng, 8) for _ in range(20)]
    for k in range(60):  # copies that differ in one short line
        rows.append((200 + k, "\n".join(copies[:k % 20] + [f"edited {k}"] + copies[k % 20 + 1:]), "host0"))
        body[200 + k] = rows[-1][1]
    assert {r.doc_id: r.text for r in line_rules.clean_documents(documents(rows)).collect()} == body


def test_measures_replace_columns_of_their_names(documents):
    from pyspark.sql import functions as F

    docs = documents([(1, "two words")]).withColumn("n_words", F.lit("before"))
    assert line_rules.text_measures(docs).select("n_words").first().n_words == 2
