import random

import pytest

from forkline.llm import similar_documents
from forkline.llm.similar_documents import drop_similar, similar_groups
from forkline.operators.graph import components


def groups(texts, similarity=75):
    """Brute force over all pairs."""
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    first = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]) and first[i] != first[j]:
                    first[i] = first[j] = min(first[i], first[j])
                    changed = True
    return [(len(s), f) for s, f in zip(sets, first, strict=True)]


def near_copies(seed, n=40):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(n):
        base = [word() for _ in range(rng.randint(8, 90))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 3)):
                base = [*base]
                base[rng.randrange(len(base))] = word()
    rng.shuffle(texts)
    return texts + ["", None, " \n", "A b", "a B", "a b c", "a b c d e", texts[0].upper()]


@pytest.mark.parametrize("seed, block", [(1, 1000), (2, 2)])
def test_equal_to_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(similar_documents, "BLOCK", block)
    texts = near_copies(seed)
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, size int, name string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(df).collect()}
    assert [found[i] for i in range(len(texts))] == groups(texts)
    if block == 2:
        kept = drop_similar(df)
        assert kept.columns == df.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted({f for _, f in groups(texts)})


def pages_of_one_template(rng, word):
    """Four fifths of each page are the same, so no two are linked, but for a few near copies."""
    template = [word() for _ in range(80)]
    pages = [template + [word() for _ in range(24)] for _ in range(150)]
    return pages + [[*p[:-1], word()] for p in pages[:5]]


def pages_of_common_sections(rng, word):
    """Every page has eight of twelve sections, so all shingles are common; some pages differ in one section."""
    sections = [[word() for _ in range(12)] for _ in range(12)]
    return [sum((sections[k] for k in sorted(rng.sample(range(12), 8))), []) for _ in range(150)]


@pytest.mark.parametrize("pages", [pages_of_one_template, pages_of_common_sections])
def test_no_task_holds_a_large_region(spark, monkeypatch, pages):
    rng, sizes = random.Random(3), []
    texts = [" ".join(p) for p in pages(rng, lambda: "".join(rng.choice("abcdefgh") for _ in range(6)))]
    compare = similar_documents._compare_blocks

    def watched(rows, similarity):
        sizes.extend(r["count"] for r in rows.groupBy("largest", "block").count().collect())
        return compare(rows, similarity)

    monkeypatch.setattr(similar_documents, "BLOCK", 10)
    monkeypatch.setattr(similar_documents, "_compare_blocks", watched)
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == [f for _, f in groups(texts)]
    assert max(sizes, default=0) <= 50


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(1, one), (1, one), (2, one + " end"), (2, two), (None, one), (None, three), (None, three + " end"), (3, ""), (3, "")]
    kept = drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:2]) for r in kept) == [(0, "c0"), (1, "a0"), (2, "b0"), (3, ""), (3, "")]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(100, 160)] + [(7, 5), (5, 5), (6, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5, 6: 5, 7: 5}


def test_columns_of_the_input_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text, 7, 8), (1, text, 7, 8), (2, text, 9, 8)], "doc_id long, text string, id int, hash int")
    assert [tuple(r) for r in drop_similar(df).collect()] == [(1, text, 7, 8)]
