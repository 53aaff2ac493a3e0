"""Whitening, source mixing and token alignment against plain versions, on rows that each test makes up."""

import hashlib
import os
import random

import numpy as np

from cropbook.llm import source_mix, token_alignment, whitening

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_inertia_counts_and_components_equal_a_dense_solver():
    rng = np.random.default_rng(2)
    for case in range(40):
        size = int(rng.integers(1, 40))
        axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
        spread = [np.round(4 * rng.random(size)), 10 ** rng.uniform(-4, 4, size), np.ones(size)][case % 3]
        matrix = axes @ np.diag(spread) @ axes.T
        matrix = (matrix + matrix.T) / 2
        for shift in rng.random(4) * spread.max():
            assert whitening.count_above(matrix, shift) == (spread > shift).sum()
        values, vectors = whitening.top_components(matrix)
        want = np.sort(spread[spread > 1e-12 * spread.sum()])[::-1][:8]
        assert np.allclose(values, want, rtol=1e-9, atol=1e-12 * spread.sum())
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-11 * spread.sum()


def test_whitened_embeddings_equal_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 12)) * np.linspace(1, 3, 12) + 5
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] + odd
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, component int").repartition(5)
    got = whitening.whiten_embeddings(frame).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[7]])) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    assert len(got) == 8 * 301 and set(got.n) == {301} and got.identity_error.max() < 1e-9
    one = got.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(one.whitened.to_numpy().reshape(300, 8)), np.abs(want[:300]), atol=1e-8)
    assert np.allclose(one.explained[:8], values[::-1][:8] / values.sum())
    whole = x.astype("i8")
    assert one.deviation[::8].tolist() == ((301 * whole - whole.sum(0)) ** 2).sum(1)[:300].tolist()


def test_whitening_without_variance_gives_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten_embeddings(one).isEmpty()
    empty = whitening.whiten_embeddings(one.limit(0))
    assert empty.isEmpty() and empty.columns == whitening.whiten_embeddings(one).columns


def shared_targets(sizes, weights, most=3):
    """Share by weight, then share again what exceeds the caps, until nothing does."""
    targets, rest = [0.0] * len(sizes), float(sum(sizes))
    while rest > 1e-9:
        free = [i for i in range(len(sizes)) if targets[i] < most * sizes[i]]
        share = rest / sum(weights[i] for i in free)
        for i in free:
            targets[i] += share * weights[i]
        rest = sum(max(0.0, t - most * s) for t, s in zip(targets, sizes))
        targets = [min(t, most * s) for t, s in zip(targets, sizes)]
    return targets


def test_mix_meets_its_targets(spark):
    pick = random.Random(3)
    rows = [(i, "word " * int(pick.paretovariate(1) * 5), source) for i, source in enumerate(
        pick.choices(["b", "Z", "é", None, "tiny", "a"], [50, 5, 10, 10, 1, 60], k=3000))]
    rows += [(5000 + i, "same length here", "b") for i in range(3000)]
    rows += [(9000, None, "a"), (9001, " \n", "no words"), (9002, "", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, source string, size int, position int")
    got = source_mix.mix_sources(docs.repartition(7)).collect()
    assert len(got) == len(rows)
    size = {i: len((text or "").split()) for i, text, _ in rows}
    source = {i: s for i, _, s in rows}
    names = [*sorted({s for s in source.values() if s is not None}), None]
    totals = [sum(size[i] for i, _, s in rows if s == name) for name in names]
    targets = shared_targets(totals, [(5, 2, 1)[i % 3] for i in range(len(names))])
    for name, total, target in zip(names, totals, targets):
        mine = [r for r in got if source[r.doc_id] == name]
        assert {r.source_size for r in mine} == {total} and all(abs(r.target - target) < 1e-6 for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= max(15, 0.01 * target)
        assert all(r.size == size[r.doc_id] and r.taken in [k * r.size for k in range(4)] for r in mine)
    again = source_mix.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert source_mix.mix_sources(docs.limit(0)).isEmpty()


def plain_alignment(texts, first, second, first_bytes, second_bytes):
    """Every text encoded whole, every pair of tokens compared."""
    made = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = []
        for ids, table in ((a, first_bytes), (b, second_bytes)):
            end, spans = 0, []
            for i in ids:
                spans.append((i, end, end + len(table[i])))
                end = spans[-1][2]
            sides.append(spans)
        raw = (" " + text).encode() if text else b""
        if b"".join(first_bytes[i] for i in a) != raw or b"".join(second_bytes[i] for i in b) != raw:
            sides = [[], []]
        links = [(i, j) for i, s, e in sides[0] for j, u, v in sides[1] if s < v and u < e]
        ends = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in sides)
                  for low, high in zip([0, *ends], ends)]
        made.append((len(sides[0]), len(sides[1]), groups, links))
    docs: dict = {}
    for *_, links in made:
        for link in set(links):
            docs[link] = docs.get(link, 0) + 1
    most: dict = {}
    for (i, _), n in docs.items():
        most[i] = max(n, most.get(i, 0))
    for n_a, n_b, groups, links in made:
        yield (n_a, n_b, len(groups), len(links), sum(docs[x] == most[x[0]] for x in links),
               sum(docs[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_aligned_tokens_equal_a_plain_comparison(spark):
    pick = random.Random(6)
    parts = ["the ", "cat", " sat", "s ", "  ", "\n", "\t", "é", "龘", "你好", "\U0001F600", ".", " 12", "3", "'s", "ﬁ", "<s>",
             "<|endoftext|>", "<0x41>", "\x85", " ", "​", "한국"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "a ▁ b", "the cat sat", "the cat sat", "x" * 300, "word " * 200]
    paths = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    aligner = token_alignment.SpanAligner(*paths)
    want = list(plain_alignment(texts, aligner.first, aligner.second, aligner.first_bytes, aligner.second_bytes))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, n_a int")
    for block_links in (4_000_000, 500):
        got, links = token_alignment.align_tokens(docs.repartition(3), *paths, block_links=block_links)
        assert [tuple(r)[1:] for r in sorted(got.collect())] == want
        assert links.groupBy("a", "b").count().where("count > 1").isEmpty()
    empty, links = token_alignment.align_tokens(docs.limit(0), *paths)
    assert empty.isEmpty() and links.isEmpty()
