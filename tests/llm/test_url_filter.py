import random

import pytest

from panelscore.llm import url_filter


@pytest.mark.parametrize("url,want", [
    ("http://Blog.Example.NET/en/7?x=1", ("blog.example.net", "/en/7", "example.net/en/", "allow")),
    ("http://blog.example.net/fr/7", ("blog.example.net", "/fr/7", "net/", "block")),
    ("http://blog.example.net", ("blog.example.net", "", None, "allow")),
    ("http://net/", ("net", "/", "net/", "block")),
    ("http://garnet/", ("garnet", "/", None, "allow")),
    ("https://example.com/de/1#a", ("example.com", "/de/1", "example.com/de/", "block")),
    ("https://notexample.com/de/1", ("notexample.com", "/de/1", None, "allow")),
    ("https://x.org/fr/porn", ("x.org", "/fr/porn", "org/fr/", "allow")),
    ("https://x.org/en/porn", ("x.org", "/en/porn", None, "block")),
    ("https://x.org/en/pornic", ("x.org", "/en/pornic", None, "allow")),
    ("https://cheap-pills.x.org/en/", ("cheap-pills.x.org", "/en/", None, "block")),
    ("https://cheap-cheap.x.org/en/", ("cheap-cheap.x.org", "/en/", None, "allow")),
    ("https://x.org?next=http://y.net/", ("x.org", "", None, "allow")),
    ("no address", ("", "", None, "allow")), ("", ("", "", None, "allow")), (None, ("", "", None, "allow")),
])
def test_verdicts(spark, url, want):
    df = spark.createDataFrame([(1, url, "x", "y")], "page_id long, url string, host string, html string")
    r = url_filter.judge_urls(df).first()
    assert (r.host, r.path, r.rule, r.verdict) == want


def test_every_row(spark, sf0001):
    got = url_filter.url_verdicts(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert {r.verdict for r in got.select("verdict").distinct().collect()} == {"allow", "block"}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


#: Harmless addresses. Two of them are blocked all the same, as their words mostly stand for something else.
FALSE_ALARMS = {"https://www.library.example/track/ads/archive", "https://www.college.example/adult-education"}
CLEAN = """
https://www.win.tue.nl/free-software/
https://en.wikipedia.org/wiki/Free_and_open-source_software
https://en.wikipedia.org/wiki/Crack_propagation
https://www.gnu.org/philosophy/free-sw.html
https://docs.python.org/3/library/random.html?highlight=choice
https://www.nhs.uk/conditions/contraception/which-pills-are-there/
https://www.nih.gov/news/loan-repayment-programs
https://www.essex.ac.uk/departments/mathematics
https://www.sussex.ac.uk/study/discount-for-alumni
https://www.bbc.co.uk/sport/football/scores-fixtures
https://www.theguardian.com/money/student-loans
https://github.com/torvalds/linux/tree/master/drivers/spi
https://stackoverflow.com/questions/11227809/why-is-a-sorted-array-faster
https://www.scunthorpe.gov.uk/bins
https://archive.org/details/texts?tab=about&sort=win
https://www.kernel.org/doc/html/latest/dev-tools/kunit/slots.html
https://www.farmersweekly.example/farm/dairy
https://arxiv.org/abs/1706.03762
https://www.library.example/track/ads/archive
https://www.carbon-dating.example/method
https://man.openbsd.org/ssh-keygen
https://en.wikipedia.org/wiki/Phishing
https://www.college.example/adult-education
https://www.mail.example/help/spam
""".split()
UNWANTED = """
https://cheap-pills.example/order
https://www.best-casino.example/
https://x.example/online-poker-bonus
https://hot-singles.example/near-you
https://free-xxx.example/
https://payday-loans.example/now
https://spam-farm.example/a
https://replica-rolex.example/
""".split()


def test_false_alarms(spark):
    df = spark.createDataFrame(list(enumerate(CLEAN + UNWANTED)), "page_id long, url string")
    blocked = url_filter.judge_urls(df, rules=()).where("verdict = 'block'").select("page_id").collect()
    assert {(CLEAN + UNWANTED)[r.page_id] for r in blocked} == FALSE_ALARMS | set(UNWANTED)


def test_hits_equal_plain_search():
    rng = random.Random(5)
    strict, soft = ("ab", "abc", "b-a"), ("a", "c", "ca", "bb")
    for _ in range(3000):
        url = "".join(rng.choice("abc-/.1") for _ in range(rng.randrange(14)))
        alone = lambda t: any(
            url.startswith(t, i) and not url[max(0, i - 1) : i].isalnum() and not url[i + len(t) : i + len(t) + 1].isalnum()
            for i in range(len(url)))
        assert url_filter.term_hits(url, strict, soft) == (sum(map(alone, strict)), sum(map(alone, soft)))


def test_vocabulary_table(spark):
    terms = [("Foo ", True), ("foo", False), ("bar", None), ("baz", False), (None, True), (" ", True)]
    strict, soft = url_filter.read_vocabulary(spark.createDataFrame(terms, "term string, strict boolean"))
    assert (strict, soft) == (["foo"], ["bar", "baz"])
    df = spark.createDataFrame([(1, "https://a.b/foo"), (2, "https://a.b/bar"), (3, "https://bar.b/baz")], "page_id long, url string")
    verdicts = lambda **words: [r.verdict for r in url_filter.judge_urls(df, **words).orderBy("page_id").collect()]
    assert verdicts(strict=strict, soft=soft) == ["block", "allow", "block"]
    assert verdicts(strict=(), soft=()) == ["allow"] * 3
