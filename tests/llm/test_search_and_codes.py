"""License wordings, ranked search and vector codes against plain counterparts, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import lexical_search, license_scan, queries, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


# ---- license wordings


@pytest.mark.parametrize(
    "template, text, places",
    [
        ("a b", "a b x a b a b", [(0, 1), (3, 4), (5, 6)]),
        ("a a", "a a a", [(0, 1), (1, 2)]),
        ("a [b [c]] d", "a d a b d a b c d a c d", [(0, 1), (2, 4), (5, 8)]),
        ("a <who:2> d", "a d a x d a x a d a x y z d", [(0, 1), (2, 4), (5, 8)]),
        ("[a] b", "a b b", [(0, 1), (2, 2)]),
        ("a [b]", "a b", [(0, 0), (0, 1)]),
    ],
)
def test_templates_accept_their_wordings_only(template, text, places):
    reader = license_scan.LicenseReader({"t": template})
    assert reader.places(text.encode().split()) == [("t", *p) for p in places]


@pytest.mark.parametrize("template", ["", "<who:3> a", "a [b", "a <who:2>"])
def test_templates_without_firm_ends_are_refused(template):
    with pytest.raises(ValueError):
        license_scan.parse_template(template)


def test_few_remembered_states_change_nothing():
    rng, template = random.Random(2), "a <x:3> b [c <y:2>] a"
    text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(3000)]
    few = license_scan.TokenAutomaton([template], max_states=3)
    many = license_scan.TokenAutomaton([template])
    ends = []
    for automaton in (few, many):
        state, found = automaton.start, []
        for at, word in enumerate(text):
            state = state[automaton.symbols.get(word)]
            found += [at] * len(state.accepted)
        ends.append(found)
    pattern = re.compile(r"(?=(a[abcd]{0,3}b(?:c[abcd]{0,2})?a))")
    line = b"".join(text).decode()
    assert ends[0] == ends[1] and {m.end(1) - 1 for m in pattern.finditer(line)} <= set(ends[0])


def test_license_query_names_and_notices(spark, tmp_path):
    texts = [
        "Released under the MIT License.\nA river.",
        "This work is licensed under the GNU General Public License, version 3.0",
        "MIT-license, mit  LICENSE; the Apache License",
        "permit license mit licenses",
        "Licensed under CC BY-NC 4.0.",
        None,
        "",
        " \t!",
        "é " * 50_000 + "mit license",
    ]
    write(spark, tmp_path, documents=([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, licenses string"))
    got = {r["doc_id"]: r for r in queries.license_wordings(spark, str(tmp_path)).collect()}
    want = {
        0: (7, 1, 3, 3, "mit", "mit,mit-notice"),
        1: (13, 1, 7, 7, "gpl", "gpl,gpl-3.0"),
        2: (7, 3, 0, 5, "apache,mit", "apache,mit"),
        3: (4, 0, None, None, "", ""),
        4: (7, 0, None, None, "", "cc-by-nc-4.0"),
        5: (0, 0, None, None, "", ""),
        6: (0, 0, None, None, "", ""),
        7: (0, 0, None, None, "", ""),
        8: (50_002, 1, 50_000, 50_000, "mit", "mit"),
    }
    assert {i: tuple(r)[1:7] for i, r in got.items()} == want
    assert got[4]["score"] == 1 and got[5]["score"] == 0 and 0 < got[0]["score"] < 1
    assert license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string"), {"a": "b"}).count() == 0


# ---- ranked search


def ranked(docs, items, top):
    """Scores worked out document by document."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in held if c)
    n_words = sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // max(1, n_words)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, d in held if t in d) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_ranked_search_equals_scoring_every_document(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "漢字"]
    docs = [(i, " ".join(rng.choices(words, k=int(rng.expovariate(0.02)) + 1))) for i in range(300)]
    docs += [(300 + i, docs[7][1].upper()) for i in range(30)] + [(400, None), (401, ""), (402, "?!"), (403, "w1 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "nowhere"), (93, "W1, w1-W2"), (94, docs[7][1])]
    write(
        spark,
        tmp_path,
        documents=([(*d, "own") for d in docs], "doc_id long, text string, score string"),
        benchmark=([(*i, 0) for i in items], "item_id int, text string, rank int"),
    )
    got = sorted(tuple(r) for r in queries.benchmark_matches(spark, str(tmp_path)).collect())
    assert got == sorted(ranked(docs, items, 10))

    # Queries taken in several parts, and an empty table on either side.
    frames = [spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "benchmark")]
    parted = lexical_search.rank_documents(*frames, top=10, max_query_bytes=700)
    assert sorted(tuple(r) for r in parted.collect()) == got
    assert lexical_search.rank_documents(frames[0].limit(0), frames[1]).count() == 0
    assert lexical_search.rank_documents(frames[0], frames[1].limit(0)).count() == 0


def test_documents_without_an_id_are_ranked_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (1, "c d")], "doc_id int, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert [(r["rank"], r["doc_id"]) for r in lexical_search.rank_documents(docs, items).orderBy("rank").collect()] == [(1, 2), (2, None)]


# ---- vector codes


@pytest.mark.parametrize("n, entries, width, spread", [(700, 256, 16, 200), (300, 37, 3, 4), (40, 1, 1, 3)])
def test_nearest_entries_equal_a_full_search(n, entries, width, spread):
    rng = np.random.default_rng(n)
    x, book = rng.integers(-spread, spread, (n, width)), rng.integers(-spread, spread, (entries, width))
    distance = ((x[:, None] - book[None]) ** 2).sum(axis=2)
    index, found = vector_codes.nearest_entries(x, book, tile=64, step=4)
    assert (index == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def coded(rows, parts=4, entries=256, rounds=4):
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int).reshape(parts, -1) for i, v, _ in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    books = np.array([whole[i] for i in sorted(whole)[:entries]]).transpose(1, 0, 2)
    for turn in range(rounds + 1):
        choice, groups = defaultdict(list), defaultdict(list)
        for i, v in whole.items():
            for p in range(parts):
                distance = ((books[p] - v[p]) ** 2).sum(axis=1)
                choice[i].append((int(distance.argmin()), int(distance.min())))
                groups[p, choice[i][-1][0]].append(v[p])
        if turn < rounds:
            for (p, e), members in groups.items():
                books[p, e] = np.sum(members, axis=0) // len(members)
    return {i: ("".join(f"{e:02x}" for e, _ in c), sum(d for _, d in c)) for i, c in choice.items()}


def test_codes_equal_a_plain_computation(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(600)]
    rows += [(700 + i, rows[5][1], 1) for i in range(100)]
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [math.nan] * 8, None), (903, [math.inf] + [0.0] * 7, 2), (904, [], 2), (905, [900.0] * 8, 3)]
    write(spark, tmp_path, embeddings=([(*r, "own") for r in rows], "vec_id long, embedding array<double>, label int, error string"))
    got = {r["vec_id"]: r for r in queries.embedding_codes(spark, str(tmp_path)).collect()}
    want, label = coded(rows), {i: x for i, _, x in rows}
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == want
    totals = Counter()
    for i, (_, error) in want.items():
        totals[label[i]] += error
    assert all(r["label_error"] == totals[label[i]] for i, r in got.items())
    assert len({r["codebooks_sha256"] for r in got.values()}) == 1


def test_codes_of_odd_tables(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert vector_codes.compress_vectors(make([])).codes.count() == 0
    uneven = vector_codes.compress_vectors(make([(1, [1.0, 2.0, 3.0]), (None, [1.0, 2.0, 3.0]), (2, [5.0])]), parts=2)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in uneven.codes.collect()) == [(0, 0), (1, 0)]
