"""Corpus operators against plain counterparts, on small documents made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import fingerprints, jaccard_join, language_id, line_dedup, mixing, packing, quality_model, quality_rules, queries, sharding, token_lengths
from tidemark.operators.components import connected_components
from tidemark.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"
WORDS = "the river bends past old mills where people sold grain cloth and paper before roads came through valley towns".split()


#: Invented lines: the second has the word pairs of the first in another order, the third is one word from the second.
REORDERED = ["w1 w2 w3 w4 w5 w6 a B a C a D", "w1 w2 w3 w4 w5 w6 a C a B a D", "w1 w2 Q w4 w5 w6 a C a B a D"]


def made_up_texts() -> list[str | None]:
    """Plain and near copies, repeated and reordered lines, odd white space, and empty, null and very long texts."""
    rng = random.Random(4)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(12, 60))) + "." for _ in range(40)]
    near = [re.sub(r"^\S+", "Elsewhere", t) for t in base[:10]]
    lines = ["\n".join(rng.sample(base, 3)) for _ in range(15)]
    odd = [None, None, "", " \t\n ", "one", "ONE", "é 漢字  x", "1234 !!", "a\x0bb\rc", " ".join(rng.choices(WORDS, k=9000))]
    return base + near + lines + odd + base[:5] * 6 + REORDERED


@pytest.fixture(scope="module")
def rows():
    return [(i, t, ["en", None][i % 9 == 0], ["a", "b", None, "a", "a"][i % 5], "kept", "own") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards_hold_every_row_once_in_even_counts(docs, empty, rows):
    got = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=5000).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == [(r[0], r[1] or "") for r in rows]
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(docs.repartition(5), 7, bucket_bytes=5000).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in got}
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    """Two alphabets' worth of invented words; a text without letters has no language."""
    rng = random.Random(1)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(i, make(["tha", "ing", "er"]) if i % 2 else make(["ück", "sch", "ei"]), ["de", "en"][i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, "12 !", "en"), (41, None, "en"), (42, "x", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.learn_profiles(docs.where("doc_id % 3 > 0"))).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows)
    assert found[40]["lang_pred"] == found[41]["lang_pred"] == "und" and len(found) == 43
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.learn_profiles(empty)).collect()} == {"und"}


@pytest.mark.parametrize("width, percent, block", [(3, 90, 2_000_000), (5, 80, 300), (2, 50, 2_000_000)])
def test_similar_groups_equal_brute_force(docs, rows, width, percent, block):
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs, width, percent, block).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("copies", [(90, 90, 90), (250, 20, 5), (1, 1, 0)])
@pytest.mark.parametrize("many", [0, 10**6])
@pytest.mark.parametrize("percent", [60, 80, 90])
def test_crowds_of_near_copies_lose_no_link(copies, percent, many):
    """Near copies of three invented sets that overlap, many of them close to the threshold."""
    rng, like = random.Random(5), jaccard_join.Likeness(percent)
    sets = [np.empty(0, np.uint64)]
    for base, n in enumerate(copies):
        for _ in range(n):
            kept = set(range(base * 30, base * 30 + 60)) - set(rng.sample(range(base * 30, base * 30 + 60), rng.randrange(16)))
            sets.append(np.array(sorted(kept | set(rng.sample(range(1000, 1400), rng.randrange(9)))), np.uint64))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[j]) and like.alike(len(sets[i]), len(sets[j]), len(np.intersect1d(sets[i], sets[j])))]

    def grouped(links):
        group = list(range(len(sets)))
        for i, j in links:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
        return group

    found = jaccard_join.links_within(sets, like, many)
    assert {(max(x), min(x)) for x in found} <= set(pairs)
    assert grouped(found) == grouped(pairs)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_like_sets_have_a_key_in_common(percent):
    """Pairs of invented sets of all sizes, as different as alike sets can be."""
    rng, like = np.random.default_rng(percent), jaccard_join.Likeness(percent)
    rarity = jaccard_join.Rarity(rng.integers(0, 4, 2**16).astype(np.uint8))
    for size in [*range(1, 60), 150, 700] * 4:
        union = np.unique(rng.integers(0, 2**64, size, np.uint64))
        common = like.least_common(len(union))
        first = rng.integers(0, len(union) - common + 1)
        order = rng.permutation(union)
        a, b = np.sort(order[: common + first]), np.sort(np.concatenate([order[:common], order[common + first :]]))
        assert like.alike(len(a), len(b), common)
        assert np.intersect1d(like.keys(a, rarity), like.keys(b, rarity)).size


def test_shared_passages_do_not_gather_unlike_documents():
    """Documents of invented words with a passage in common are no candidates of each other, however many they are."""
    rng, words, like = random.Random(8), jaccard_join.WordHashes(), jaccard_join.Likeness(80)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join([*rng.choices([f"w{i}" for i in range(9999)], k=rng.randint(100, 300)), *passage]).encode() for _ in range(400)]
    sets = [jaccard_join.shingle_set(t, 5, words) for t in texts]
    counts = np.bincount(jaccard_join.Rarity.bucket(np.concatenate(sets), 2**16), minlength=2**16)
    rarity = jaccard_join.Rarity(np.log2(counts + 1).astype(np.uint8))
    keys = Counter(k for s in sets for k in set(like.keys(s, rarity).tolist()))
    assert max(keys.values()) <= 4 and sum(n > 1 for n in keys.values()) < len(texts) / 10


def test_documents_without_id_connect_others(spark):
    """The invented text without an id is one word from each of two others, which are not alike themselves."""
    w = [f"w{i}" for i in range(60)]
    texts = [(7, ["x", *w[1:]]), (None, w), (9, [*w[:-1], "y"]), (None, ["alone"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    got = jaccard_join.similar_groups(docs, width=1, percent=96).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == [(0, 1, 0), (0, 60, 7), (7, 60, 7), (9, 60, 7)]


def test_no_groups_without_documents(empty):
    assert jaccard_join.similar_groups(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_fingerprints_follow_the_order_of_ids(docs, empty, rows):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs, range_bytes=3000).collect()}
    whole = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert got == whole and len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    prints = defaultdict(set)
    for i, text in texts.items():
        phrases: set[str] = set()
        last = fingerprints.parse_phrases(text, phrases)
        expected = fingerprints.signature(phrases | ({last} if last else set()))
        assert got[i]["fingerprint"] == expected.astype(">u4").tobytes().hex()
        assert got[i]["n_chars"] == len(text) and 0 <= got[i]["near_next"] <= 1
        prints[text].add(got[i]["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    linear, factors, x = rng.normal(size=9), rng.normal(size=(9, 3)), rng.normal(size=5)
    at = np.array([0, 2, 3, 5, 8])
    pairs = sum(factors[at[i]] @ factors[at[j]] * x[i] * x[j] for i in range(5) for j in range(i))
    assert np.isclose(quality_model.interaction_score(0.5, linear, factors, at, x), 0.5 + linear[at] @ x + pairs)


def test_shares_of_letters_and_digits_count_the_whole_text():
    """Capitals and digits stand at every seventh place of one invented text, and beside it in the other."""
    for text in ("Éabcdef" * 20, "aÉbcdef" * 20, "7abcdeF" * 20, "a7Fbcde" * 20, "ÀÉ漢 1", ""):
        raw = text.encode()
        upper, lower = sum(map(str.isupper, text)), sum(map(str.islower, text))
        found = quality_model._statistics(text, raw, raw.split(), len(set(raw.split())))
        assert found[1] == upper / max(1, upper + lower) and found[7] == sum(map(str.isdecimal, text)) / max(1, len(raw))


def test_model_learns_quality_and_scores_every_text(spark, docs, empty):
    """Prose is good and the same words shouted are bad, by decree of this test."""
    rng = random.Random(2)
    prose = [" ".join(rng.choices(WORDS, k=40)) + "." for _ in range(300)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), i % 2) for i, t in enumerate(prose)]
    data = spark.createDataFrame([*rows, (300, None, 1), (301, "x", None)], "doc_id long, text string, label int")
    model = quality_model.train(data.where("doc_id < 200 or doc_id > 299"))
    found = {r["doc_id"]: r["score"] for r in quality_model.score(data, model).collect()}
    assert sum((found[i] >= 0.5) == (y == 1) for i, _, y in rows[200:]) >= 97
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert quality_model.keep_good(docs, model).columns == docs.columns
    assert {r["score"] for r in quality_model.score(data, quality_model.train(data.where("label > 1"))).collect()} == {0.5}


def test_quality_learns_from_document_length(spark, tmp_path):
    """One invented text for all documents, so that only the stated length tells good from bad."""
    rows = [(i, "the same words", 40_000 + i if i % 2 else 100 + i // 10) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert all(r["predicted"] == r["doc_id"] % 2 for r in queries.quality_scores(spark, str(tmp_path)).collect())


def test_copies_of_a_text_do_not_pass_the_bound_of_training_rows(spark):
    copies = spark.range(2000).selectExpr("id as doc_id", "if(id % 2 = 0, 'one text', null) as text", "1 as label")
    counts = {r["text"]: r["count"] for r in quality_model._training_rows(copies, 400).groupBy("text").count().collect()}
    assert len(counts) == 2 and all(120 < n < 280 for n in counts.values())


def test_line_rules_count_exactly_and_keep_prose(spark, docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.clean_lines(docs).collect()}
    for i, text, *_ in rows:
        w = words(text)
        seen = Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4))
        repeated = {j + k for j in range(len(w) - 4) if seen[tuple(w[j : j + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and (r["kept"] or r["base_failed"])
    menu = "Home | News | Shop | About | Help\n" * 3
    prose = "A river bends past the old mills, where people once sold grain and cloth."
    page = spark.createDataFrame([(1, menu + "News | Contact us today | Basket"), (2, prose + "\nHome | News | Shop | About")], "doc_id long, text string")
    judged = {r["doc_id"]: r for r in quality_rules.clean_lines(page).collect()}
    assert not judged[1]["kept"] and judged[2]["kept"] and judged[2]["clean_text"] == prose


def test_lengths_answer_every_limit(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    n = np.array([len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()])
    for r in token_lengths.length_histogram(docs, default_tokenizer()).collect():
        limit = r["n_tokens"]
        assert (r["documents"], r["documents_from"], r["tokens_from"]) == ((n == limit).sum(), (n >= limit).sum(), n[n >= limit].sum())
        assert r["truncated_tokens"] == np.minimum(n, limit).sum() and np.isclose(r["share_within"], (n <= limit).mean())
    assert token_lengths.length_histogram(empty, default_tokenizer()).count() == 0


def test_mix_meets_its_targets(docs, empty, rows):
    got = mixing.taken_words(docs).collect()
    size = Counter()
    for _, text, _, source, *_ in rows:
        size[source] += len(words(text))
    by_source = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[by_source[r["doc_id"]]] += r["taken"]
        target[by_source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 2 * r["size"] and r["source_size"] == size[by_source[r["doc_id"]]]
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert np.isclose(sum(target.values()), min(1.5 * sum(size.values()), 2 * sum(size.values())))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sum(len(words(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mixing.taken_words(empty).count() == 0
    assert all((r["slot"] is None) == (r["taken"] == 0) for r in got)


def test_mixed_documents_follow_the_schedule(spark):
    """Three invented sources, one after another in the input, alternate in the mix."""
    docs = spark.range(0, 600, 1, 3).selectExpr("id as doc_id", "repeat('word ', 256) as text", "string(id div 200) as source")
    mixed = [r["source"] for r in mixing.mix_documents(docs).collect()]
    for start in range(0, len(mixed) - 60, 60):
        part = Counter(mixed[start : start + 60])
        assert all(abs(part[s] - 60 * n / len(mixed)) <= 5 for s, n in Counter(mixed).items())


def test_repeated_lines_equal_brute_force(docs, empty, rows):
    def near(a, b):
        if a == b or min(len(a), len(b)) < 10 or abs(len(a) - len(b)) > 1:
            return a == b
        start = len(os.path.commonprefix([a, b]))
        end = len(os.path.commonprefix([a[::-1], b[::-1]]))
        return max(len(a), len(b)) - start - end <= 1

    lines = [(i, k, words(x)) for i, text, *_ in rows for k, x in enumerate((text or "").split("\n")) if words(x)]
    expected = {}
    for n, (i, k, w) in enumerate(lines):
        kept = next(((a, b) for a, b, x in lines[:n] if near(x, w)), None)
        if kept:
            expected[i, k] = kept
    repeated = line_dedup.repeated_lines(docs)
    assert {(r["doc_id"], r["line_no"]): (r["kept_doc_id"], r["kept_line_no"]) for r in repeated.collect()} == expected
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_lines(docs, repeated).collect()}
    for i, text, *_ in rows:
        rest = [x for k, x in enumerate((text or "").split("\n")) if (i, k) not in expected]
        if any(map(words, rest)) or not words(text):
            assert left[i] == (None if text is None else "\n".join(rest))
        else:
            assert i not in left
    assert line_dedup.repeated_lines(empty).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = packing.pack(docs, default_tokenizer(), window=64, block_windows=16).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for r in pieces:
        by_doc[r["doc_id"]][r["start"]] = bytes(r["ids"])
        by_sequence[r["sequence_id"]][r["offset"]] = len(r["ids"]) // 4
    for i, text, *_ in rows:
        ids = np.frombuffer(b"".join(by_doc[i][k] for k in sorted(by_doc[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in by_sequence.values():
        assert all(at == sum(n for k, n in parts.items() if k < at) for at in parts) and sum(parts.values()) <= 64
    total = sum(len(r["ids"]) // 4 for r in pieces)
    assert total > 0.9 * 64 * len(by_sequence)
    assert packing.pack(empty, default_tokenizer()).count() == 0
