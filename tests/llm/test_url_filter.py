from forkline.llm.url_filter import filter_urls


def test_rules_and_vocabulary(spark):
    cases = {
        "https://www.Example.NET/en/5?x": ("www.example.net", "/en/5", "example.net/en/", "allow"),
        "http://a.net/de/": ("a.net", "/de/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://b.example.com/de/1#t": ("b.example.com", "/de/1", "example.com/de/", "block"),
        "http://spam-farm.org/en": ("spam-farm.org", "/en", None, "block"),
        "http://cheap-pills.com/": ("cheap-pills.com", "/", None, "block"),
        "http://cheap-cheap.com/": ("cheap-cheap.com", "/", None, "allow"),
        "http://essex.com/winter/cheaper?pills": ("essex.com", "/winter/cheaper", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    for r in filter_urls(df).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]], r["url"]
    assert filter_urls(df.limit(0)).count() == 0
