import itertools
import re

from tests.llm.plain import LOWER
from zoneflow.llm.url_filter import Rule, filter_urls

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"), Rule("block", "a.example.net/en/x")]
PATTERNS = (Rule("block", "-pills.", anywhere=True), Rule("allow", "good*-pills.", anywhere=True))


def judge(url):
    """host, path, rule, verdict, pattern; each rule tried on each URL."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(LOWER), match[2]) if match else ("", "")
    fitting = []
    for rule in RULES:
        domain, _, start = rule.text.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fitting.append(rule)
    if fitting:
        best = max(fitting, key=lambda r: len(r.text))
        return host, path, best.text, best.action, None
    address = host + path
    found = [p for p in PATTERNS if re.search(".*".join(map(re.escape, p.text.split("*"))), address)]
    best = max(found, key=lambda r: len(r.text), default=Rule("allow", ""))
    return host, path, None, best.action, best.text or None


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["example.net", "EXAMPLE.net", "a.example.net", "badexample.net", "net", "x.org", "org", "example.com", "shop-pills.io", "good-shop-pills.io", "", "net.example"]
    paths = ["", "/", "/en/", "/en/x?y=/de/", "/EN/", "/de/a", "/fr/#x", "?a://b.net/", "/en", "#/fr/", "//en/", "/a\nb"]
    urls = [f"{scheme}://{h}{p}" for scheme, h, p in itertools.product(["https", ""], hosts, paths)]
    urls += [None, "", "no scheme", "http:/example.net/en/", "a://b://c.net/", urls[0]]
    rows = [(i, url, "clash") for i, url in enumerate(urls)] + [(None, "http://x.net/", "clash")]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, PATTERNS).collect()
    assert len(found) == len(rows)
    urls_by_id = {i: url for i, url, _ in rows}
    for r in found:
        assert tuple(r)[1:] == judge(urls_by_id[r["page_id"]]), urls_by_id[r["page_id"]]


def test_no_rows_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert filter_urls(pages.limit(0), RULES).collect() == []
    assert [tuple(r) for r in filter_urls(pages, [], ()).collect()] == [(1, "a.net", "/", None, "allow", None)]


def test_nothing_runs_in_python_or_moves_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    plan = filter_urls(pages, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Arrow" not in plan and "Python" not in plan.replace("PythonRDD", "")
