"""Near copies and repeated passages against brute force, on small rows that each test makes up."""

import random

import numpy as np

from cropbook.llm import exact_copies, repeated_passages, shingle_join, vector_copies
from cropbook.llm.links import connected_components


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_shingle_groups_equal_brute_force(spark):
    pick = random.Random(5)
    base = [[pick.choice("abcdefghijklmnop") * 2 for _ in range(60)] for _ in range(4)]
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(60)] = "new" + str(pick.random())
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, id string")
    for size, percent in ((3, 90), (5, 80)):
        sets = []
        for text in texts:
            words = (text or "").lower().split()
            runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
            sets.append(runs or ({tuple(words)} if words else set()))
        near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        want = smallest_reachable(range(len(texts)), near)
        got = {r.doc_id: r for r in shingle_join.link_shingle_sets(docs, size, percent).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_one_row_of_each_text_stays_where_ids_are_repeated_or_null(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text, "a"), (5, text, "a"), (3, text, "b"), (None, text, "c"), (None, "alone without id", "d"),
            (None, "shared without id", "e"), (None, "shared without id", "e"), (7, "alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    want = {(3, text, "b"), (None, "alone without id", "d"), (None, "shared without id", "e"), (7, "alone", None)}
    for drop in (exact_copies.drop_exact_copies, shingle_join.drop_near_copies):
        got = drop(docs)
        assert got.columns == docs.columns
        assert len(got.collect()) == len(want) and {tuple(r) for r in got.collect()} == want


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [v for base in rng.standard_normal((6, 8)) for v in base + 0.12 * rng.standard_normal((6, 8))]
    rows = [(i, i % 2, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(100, 0, None, "x"), (101, 0, [0.0] * 8, "x"), (102, 0, [float("nan")] * 8, "x"), (103, None, rows[0][2], "x"),
           (104, 0, [], "x"), (105, 0, [None, 1.0], "x"), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, id string")
    got = {r.vec_id: r for r in vector_copies.link_vectors(frame).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = lambda a, b: a % 2 == b % 2 and units[a] @ units[b] >= 0.93
    want = smallest_reachable(range(len(vectors)), near)
    assert {i: got[i].component_id for i in want} == want
    assert all(got[i].n_links == sum(near(i, j) for j in want if j != i) for i in want)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 106)) and len(got) == len(vectors) + 6


def test_vector_pairs_are_found_where_all_vectors_point_one_way(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    first = unit(2 * unit(rng.standard_normal(64)) + unit(rng.standard_normal((3000, 64))))
    aside = rng.standard_normal((300, 64))
    aside = unit(aside - (aside * first[:300]).sum(1, keepdims=True) * first[:300])
    second = 0.94 * first[:300] + (1 - 0.94 ** 2) ** 0.5 * aside
    rows = [(i, 1, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: r.component_id for r in vector_copies.link_vectors(frame, window=8).collect()}
    assert np.mean([got[i] == got[3000 + i] for i in range(300)]) >= 0.995


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(5)) + " "
    shared = "".join(word() for _ in range(60))
    texts = [None, "", "short", "ab" * 300, shared, shared[:199], shared[:205]]
    texts += ["".join(word() for _ in range(pick.randrange(5))) + shared[i:] + word() for i in range(0, 90, 9)]
    texts += ["".join(word() for _ in range(80)) for _ in range(3)]
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, list] = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 199):
            starts.setdefault(text[at:at + 200], []).append((i, at))
    removed = [np.zeros(len(t), bool) for t in data]
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            removed[i][at:at + 200] = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    for largest_group in (20_000, 2):
        got = repeated_passages.remove_repeated_passages(docs, largest_group=largest_group).collect()
        assert {r.doc_id: r.kept for r in got} == {
            i: np.frombuffer(t, "u1")[~removed[i]].tobytes() for i, t in enumerate(data)}


def test_long_texts_are_cut_into_parts_without_gaps(monkeypatch):
    text = "".join(random.Random(1).choice("abcdef ") for _ in range(5000)).encode()
    whole = [a[1].tolist() for a in repeated_passages.find_anchors([text])]
    monkeypatch.setattr(repeated_passages, "STEP", 700)
    parts = [x for a in repeated_passages.find_anchors([text]) for x in a[1].tolist()]
    assert sorted(parts) == whole[0]
