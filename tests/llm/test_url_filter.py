"""URL verdicts against direct parsing and set membership; all URLs are invented."""

import re

import pytest

from trendline.llm import url_filter


def brute(url, listed, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for v, r in rules for site, rest in [r.split("/", 1)] if (host == site or host.endswith("." + site)) and path.startswith("/" + rest)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    labels = host.split(".")
    return host, path, None, "block" if any(".".join(labels[i:]) in listed for i in range(len(labels))) else "allow"


@pytest.mark.parametrize("most", [0, 10_000])
def test_like_sets(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MOST_KEYS", most)
    listed = {f"s{i}.example.net" for i in range(0, 900, 3)} | {"bad.com", "unseen.org"}
    urls = [f"http://{'www.' * (i % 2)}S{i}.example.net/a?b=//c" for i in range(900)]
    urls += [None, "", "no-scheme.org/x", "http://", "https://a.org", "https://a.org/", "https://example.org/es/1", "https://m.Example.org/en/12#x", "http://x.com/de/q", "http://x.com/fr/",
             "http://bad.com/fr/1", "http://sub.bad.com", "http://notbad.com/", "x\n://É.com/de/://y", "http://a.net?u=http://bad.com/"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, key string, host string")
    keys = spark.createDataFrame([(k,) for k in listed] + [(None,), ("bad.com",)], "key string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, keys).collect()}
    assert got == {i: brute(u, listed, url_filter.RULES) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    pages, keys = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "key string")
    assert url_filter.judge_urls(pages, keys).collect() == []
    one = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert tuple(url_filter.judge_urls(one, keys).first()) == (1, "a.net", "/x", None, "allow")
