import random

from forkline.llm.line_dedup import drop_repeated_runs


def expected(texts, min_words):
    """Brute force over all pairs of runs: text number to the kept lines that hold a word."""
    docs = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
    gone = [set() for _ in docs]
    for d, lines in enumerate(docs):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = lines[a:b]
                if sum(len(x.split()) for x in run) < min_words:
                    continue
                firsts = [(e, k) for e in range(d + 1) for k in range(len(docs[e]) - len(run) + 1) if docs[e][k : k + len(run)] == run]
                if firsts[0] < (d, a):
                    e, k = firsts[0]
                    gone[d].update(range(max(a, k + len(run)) if e == d else a, b))
                break  # longer runs from here are covered by their shortest parts
        for b in range(len(lines), 0, -1):
            for a in range(b - 1, -1, -1):
                run = lines[a:b]
                if sum(len(x.split()) for x in run) < min_words:
                    continue
                firsts = [(e, k) for e in range(d + 1) for k in range(len(docs[e]) - len(run) + 1) if docs[e][k : k + len(run)] == run]
                if firsts[0] < (d, a):
                    e, k = firsts[0]
                    gone[d].update(range(max(a, k + len(run)) if e == d else a, b))
                break
    return [[x for k, x in enumerate(lines) if k not in g] for lines, g in zip(docs, gone, strict=True)]


def test_equal_to_brute_force(spark):
    rng = random.Random(4)
    lines = ["a b c", "d", "e f", "g h i j", "k l", "m n o"]
    texts = ["\n".join(rng.choice(lines) + rng.choice(["", "", "\n"]) for _ in range(rng.randint(1, 12))) for _ in range(25)]
    texts += [texts[3], "", "new words\n" + texts[5] + "\nother words"]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, removed_lines int")
    for min_words in (4, 7):
        found = {r["doc_id"]: r for r in drop_repeated_runs(df, min_words).collect()}
        for i, kept in enumerate(expected(texts, min_words)):
            assert [x for x in found[i]["text"].split("\n") if x.strip()] == kept, i
            assert found[i]["removed_lines"] == sum(bool(x.strip()) for x in texts[i].split("\n")) - len(kept)


def test_first_copy_stays_and_odd_rows_pass(spark):
    passage = "word " * 60
    rows = [(1, "own\n" + passage), (2, passage + "\n\nmine"), (3, None), (4, ""), (5, passage), (None, "x"), (6, "y"), (6, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in drop_repeated_runs(df).collect() if r["text"] is not None)
    assert found == [(0, "x"), (1, "own\n" + passage), (2, "mine"), (4, ""), (5, ""), (6, "y"), (6, "y")]
    assert drop_repeated_runs(df.limit(0)).count() == 0


def test_repeated_rows_of_many_lines(spark):
    text = "\n".join(f"line {i}" for i in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "x\n" + text), (None, "x\n" + text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in drop_repeated_runs(df).collect())
    assert found == [(0, "x\n" + text), (0, "x\n" + text), (1, ""), (1, ""), (2, "")]


def test_ids_may_be_text(spark):
    passage = "word " * 60
    rows = [("b", passage), ("a", "own\n" + passage), (None, "x"), (None, "y")]
    found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"] or "", r["text"]) for r in found) == [("", "x"), ("", "y"), ("a", "own\n" + passage), ("b", "")]


def test_a_filter_on_the_new_text_cuts_no_text_twice(spark, capsys):
    passage = "word " * 60
    df = spark.createDataFrame([(1, "own\n" + passage), (2, passage), (3, passage + "\nmine"), (4, None)], "doc_id long, text string")
    left = drop_repeated_runs(df).where("removed_lines = 0 or trim(text) <> ''")
    left.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, "own\n" + passage), (3, "mine"), (4, None)]
