import re

import pytest

from meterframe.llm import url_filter

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("org/", "block"), ("org/", "allow")]
URLS = [
    None, "", "no scheme", "://", "http://", "http://example.com", "http://example.com/", "HTTP://EXAMPLE.com/en/", "http://example.com/en",
    "http://example.com/en?x=/en/", "http://a.example.com/en/1#top", "http://www.example.com/en/2", "http://m.www.example.com/en/", "x://net/es/y",
    "http://a.net/es/", "http://a.net/ES/", "http://notexample.com/en/", "http://bexample.net/fr/", "http://a..com/", "http://.com/", "http://com./",
    "http://b.org/x://example.com/en/", "http://É.com/", "http://" + "a." * 3000 + "com/" + "en/" * 3000, "http://x.com:80/", "http://u@x.org/?q",
]


def expected(url):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(k), k) for k, _ in RULES if (host + "").endswith("." + k.split("/")[0]) or host == k.split("/")[0]
            if path.startswith(k[k.index("/"):])]
    rule = max(fits)[1] if fits else None
    return host, path, rule, "block" if (rule, "block") in RULES else "allow"


def test_verdicts_as_by_plain_rules(spark):
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(URLS)] * 2, "page_id int, url string, host string")
    rules = spark.createDataFrame(RULES, "key string, verdict string")
    found = url_filter.judge(pages, rules).collect()
    assert len(found) == 2 * len(URLS) and {r.host for r in found} == {"h"}
    assert [(r.page_id, (r.host_, r.path, r.rule, r.verdict)) for r in found if (r.host_, r.path, r.rule, r.verdict) != expected(URLS[r.page_id])] == []
    assert url_filter.judge(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, rules.where("false")).collect()} == {"allow"}


@pytest.mark.parametrize("listed", [1, 40, 2000])
def test_cascade_knows_every_key(spark, listed):
    keys = spark.range(20_000).selectExpr("cast(id as string) as key")
    # Asked about far more keys than it is sized for, the first filter errs often, so that later ones have work to do.
    cascade = url_filter.build_cascade(keys.where(f"key < {listed}"), keys, asked=4 * listed)
    assert len(cascade.filters) > (1 if listed == 1 else 2)
    assert keys.where(cascade.holds(keys.key)).selectExpr("max(key + 0)", "count(*)").first() == (listed - 1, listed)
    with pytest.raises(ValueError):
        url_filter.build_cascade(keys, keys, asked=40_000, max_bytes=100)
