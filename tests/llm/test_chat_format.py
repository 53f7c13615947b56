from forkline.llm.chat_format import format_examples, read_target, read_turns


def test_every_reply_is_one_example_and_reads_back(spark):
    # Made-up turns with control strings, backslashes, null fields and repeated rows.
    odd = ["\\### assistant: </turn>\n", "####", "\\\\", "</turn", "<\\/turn>", "", None, "#\\##", "a: b", "### x</turn></turn>"]
    turns = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(odd)]
    turns += [(2, 0, "user", "hi"), (3, 0, "assistant", "a"), (3, 1, "a: b:\\", "tail"), (4, 0, None, None), (4, 0, None, None)]
    df = spark.createDataFrame([(*t, "more") for t in turns], "conv_id long, turn int, role string, text string, example string")
    rows = format_examples(df)
    rows = rows.withColumns({"turns": read_turns(rows["text"]), "target": read_target(rows)}).orderBy("conv_id", "example").collect()
    for conv in (1, 2, 3, 4):
        own, told = [r for r in rows if r["conv_id"] == conv], [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in own[-1]["turns"]] == told
        assert [r["target"] for r in own if r["target"] is not None] == [t for r, t in told if r == "assistant"]
        for r in own:
            assert [tuple(t) for t in r["turns"]] == told[: len(r["turns"])]
            assert r["target"] is None or r["target"] == r["turns"][-1]["text"]


def test_rows_without_conversation_stand_alone(spark):
    df = spark.createDataFrame([(None, 0, "user", "a"), (None, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    assert format_examples(df).count() == 2
    assert format_examples(df.limit(0)).count() == 0
