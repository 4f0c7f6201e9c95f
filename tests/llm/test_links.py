import re

import pytest

from alarmscope.llm import links

LONGEST_FIRST = ["www.example.com/en/", "example.com/en/", "net/es/", "net/fr/", "com/"]


def plain_parts(url):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")


def plain_rule(host, path):
    for rule in LONGEST_FIRST:
        name, _, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            return rule, "allow" if rule in ("www.example.com/en/", "com/") else "block"
    return None


def test_report_follows_the_rules(spark, sf01):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = links.page_report(spark, sf01).collect()
    assert {r.page_id for r in rows} == set(pages) and len(rows) == len(pages)
    for r in rows:
        assert (r.host, r.path) == plain_parts(pages[r.page_id])
        rule = plain_rule(r.host, r.path)
        assert (r.rule, r.verdict) == rule if rule else r.rule is None and r.verdict in ("allow", "block")


def test_trust_and_distrust_equal_power_iteration(spark):
    edges = {("a", "b"): 2, ("b", "c"): 1, ("b", "a"): 1, ("c", "bad"): 3, ("d", "bad"): 1}
    seeds = {"a": (1.0, 0.0), "bad": (0.0, 1.0), "b": (0.0, 0.0)}
    hosts = {x for e in edges for x in e}
    trust, distrust = ({h: seeds.get(h, (0, 0))[k] for h in hosts} for k in (0, 1))
    out, into = ({h: sum(n for e, n in edges.items() if e[k] == h) for h in hosts} for k in (0, 1))
    t, d = dict(trust), dict(distrust)
    for _ in range(5):
        t, d = ({h: trust[h] + 0.85 * sum(t[a] * n / out[a] for (a, b), n in edges.items() if b == h) for h in hosts},
                {h: distrust[h] + 0.85 * sum(d[b] * n / into[b] for (a, b), n in edges.items() if a == h) for h in hosts})
    got = links.spread_trust(spark.createDataFrame([(*e, n) for e, n in edges.items()], "source string, target string, n long"),
                             spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"), 5)
    rows = {r.host: (r.trust, r.distrust) for r in got.collect()}
    for h in hosts:
        assert rows.get(h, (0, 0)) == pytest.approx((t[h], d[h]))


def test_hosts_without_rules_and_odd_rows(spark):
    page = lambda *hosts: "".join(f'<p><A class=x HREF="https://{h}/p">x</a>' for h in hosts)
    rows = [
        (1, "http://bad.net/es/1", None), (2, "http://friend.org/1", page("BAD.net", "bad.net")), (3, "https://good.org/x", page("shop.com")),
        (4, None, page("bad.net")), (5, "no address", ""), (6, "x://WWW.Example.COM/en/?q", None), (7, "http://example.com", None),
        (8, "http://bad.net/fr/2", None), (8, "http://bad.net/fr/2", None), (None, "http://a/b://c.com/", None), (9, "http://notexample.com/en/a#b?c", None)]
    got = links.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: tuple(r[1:]) for r in got}
    assert by_id[2] == ("friend.org", "/1", None, "block")
    assert by_id[3][3] == by_id[4][3] == "allow" and by_id[4][:2] == by_id[5][:2] == ("", "")
    assert by_id[6] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert by_id[7] == ("example.com", "", None, "allow")
    assert by_id[9] == ("notexample.com", "/en/a", "com/", "allow")
    assert by_id[None][:2] == ("a", "/b://c.com/")
    assert links.judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hosts_are_tied_to_their_nearest_ancestor_with_pages(spark):
    hosts = ["example.com", "a.b.example.com", "x.a.b.example.com", "other.org"]
    got = links.host_links(spark.createDataFrame([(h, None) for h in hosts], "host string, html string"))
    ties = {("a.b.example.com", "example.com"), ("x.a.b.example.com", "a.b.example.com")}
    assert {(r.source, r.target) for r in got.collect()} == ties | {(b, a) for a, b in ties}
