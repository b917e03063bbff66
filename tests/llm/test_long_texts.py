"""Results don't depend on how long a text is or how rows are spread; all texts are made up for the tests."""

from collections import Counter

import pytest

from tidemark.llm import fingerprints, language_id, line_dedup, mixing, quality_rules


def brute_grams(text):
    flat = "".join(c if c.isalpha() else " " for c in f" {text} ".lower())
    while "  " in flat:
        flat = flat.replace("  ", " ")
    grams = Counter(flat[i : i + n] for n in (1, 2, 3) for i in range(len(flat) - n + 1))
    return {g: n for g, n in grams.items() if g != " "}


@pytest.mark.parametrize("piece", [2, 3, 7, 1_000_000])
@pytest.mark.parametrize("text", ["", "a", "Ab  c,d -- éa12b", "  x ", "...", "ΑΣ ΑΣΑ", "aaaa    aaaa"])
def test_grams_do_not_depend_on_the_pieces_read(monkeypatch, piece, text):
    monkeypatch.setattr(language_id, "_CHUNK", piece)
    grams, counts = language_id._grams(text)
    spelt = {"".join(chr(int(g) >> s & 0x1FFFFF) for s in (42, 21, 0) if int(g) >> s): int(n) for g, n in zip(grams, counts)}
    assert spelt == brute_grams(text)


def test_profiles_do_not_depend_on_the_partitions(spark):
    docs = spark.createDataFrame([("en", f"word{chr(97 + i)} and the {chr(98 + i)}") for i in range(20)], "lang string, text string")
    learned = [sorted(map(tuple, language_id.learn_profiles(docs.repartition(n)).collect())) for n in (1, 7)]
    assert learned[0] == learned[1]


def test_every_id_finds_its_range(spark):
    cuts = [3.0, 5.0, 8.0, 13.0, 21.0, 34.0, 55.0]
    ids = spark.range(60).toDF("doc_id")
    for n in range(len(cuts) + 1):
        got = ids.select("doc_id", fingerprints._cuts_below(cuts[:n]).alias("n"))
        assert all(below == sum(c <= i for c in cuts[:n]) for i, below in got.collect())


def test_removed_lines_leave_the_others_in_place(spark):
    text = "\n".join(f"line {i}" if i % 3 else "same" for i in range(10))
    docs = spark.createDataFrame([(1, text), (2, "same"), (3, None), (4, "same\nkept here\nsame")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs)).collect()}
    assert left == {1: "\n".join(["same", *(f"line {i}" for i in range(10) if i % 3)]), 3: None, 4: "kept here"}


def test_one_phrase_does_not_condemn_a_long_line(spark):
    prose, more = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "other"))
    texts = [f"{prose} click here {more}.", f"{prose} a | b | c | d {more}.", "Home | Products | About us | Contact | Imprint | Jobs and more", "Please click here to read all of our other pages today."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.clean_lines(docs).collect()} == {0: True, 1: True, 2: False, 3: False}


def test_cut_copies_keep_their_line_breaks_and_all_their_words(spark):
    rows = [(i, "\n".join(["", *(f"w{i}x{j}" for j in range(17))]), "ab"[i % 2], "x", 1) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, copy int")
    mixed = mixing.mix_documents(docs).collect()
    taken = sum(r["taken"] for r in mixing.taken_words(docs).collect())
    assert sum(len(r["text"].split()) for r in mixed) == taken
    assert all(rows[r["doc_id"]][1].startswith(r["text"]) for r in mixed)
