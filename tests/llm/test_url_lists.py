import datetime as dt

from pyspark.sql import functions as F

from regiostat.llm.url_lists import match_lists, url_address, url_host, validity_intervals, url_patterns

CHANGES = "list string, pattern string, action string, changed_at timestamp"


def day(n):
    return dt.datetime(2026, 1, n)


def test_hosts_and_addresses(spark):
    urls = {"http://User:pw@WWW.Example.com.:80/a/b/?q=1#x": ("www.example.com", "www.example.com/a/b"), "//h": ("h", "h"), "https://h?x/y": ("h", "h"),
            "no url": (None, None), "": (None, None), None: (None, None), "http://" + "a" * 300 + "/": (None, None), "ftp://ü.de/É": ("ü.de", "ü.de/É")}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", url_host(F.col("u")), url_address(F.col("u"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == urls


def test_intervals(spark):
    changes = [("a", "X.com", "add", day(1)), ("a", "x.com", "remove", day(5)), ("a", "x.com", "add", day(9)), ("b", "x.com", "add", day(2)), ("b", "x.com", "add", day(2)),
               ("b", "x.com", "remove", day(2)), ("c", None, "add", day(1)), ("c", "x.com", None, day(1)), ("c", "x.com", "add", None)]
    found = validity_intervals(spark.createDataFrame(changes, CHANGES)).orderBy("since").collect()
    assert [tuple(r) for r in found] == [("a", "x.com", day(1), day(5)), ("a", "x.com", day(9), None)]


def test_captures_as_of_their_time(spark):
    changes = spark.createDataFrame([("spam", "bad.org", "add", day(3)), ("spam", "bad.org", "remove", day(6)), ("ads", "m.bad.org", "add", day(1)),
                                     ("urls", "ok.org/page", "add", day(4)), ("spam", "org.bad", "add", day(1))], CHANGES)
    captures = [(1, "http://m.bad.org/x", day(2)), (2, "http://m.bad.org/x", day(3)), (3, "http://m.bad.org/x", day(6)), (4, "https://ok.org/page/?a", day(5)), (5, "https://ok.org/pages", day(5)),
                (6, "http://notbad.org", day(4)), (7, None, day(4)), (8, "http://bad.org", None), (8, "http://bad.org", day(4)), (8, "http://bad.org", day(4)), (None, "http://bad.org", day(5))]
    table = spark.createDataFrame([(*c, "x") for c in captures], "page_id long, url string, fetched_at timestamp, list string")
    found = match_lists(table, changes)
    assert sorted(((r.page_id, r.lists, r.patterns) for r in found.collect()), key=str) == sorted([
        (1, ["ads"], ["ads:m.bad.org"]), (2, ["ads", "spam"], ["ads:m.bad.org", "spam:bad.org"]), (3, ["ads"], ["ads:m.bad.org"]), (4, ["urls"], ["urls:ok.org/page"]),
        (5, [], []), (6, [], []), (7, [], []), (8, [], []), (8, ["spam"], ["spam:bad.org"]), (8, ["spam"], ["spam:bad.org"]), (None, ["spam"], ["spam:bad.org"])], key=str)
    assert match_lists(table.limit(0), changes).count() == 0
    assert match_lists(table, changes.limit(0)).where("size(lists) > 0").count() == 0


def test_paths_keep_their_case(spark):
    changes = spark.createDataFrame([("urls", "Example.com/About", "add", day(1)), ("urls", "example.com/team", "add", day(1))], CHANGES)
    captures = spark.createDataFrame([(1, "http://EXAMPLE.com/About", day(2)), (2, "http://example.com/about", day(2)), (3, "http://example.com/Team", day(2)), (4, "http://example.com/team/", day(2))],
                                     "page_id long, url string, fetched_at timestamp")
    assert {r.page_id: r.patterns for r in match_lists(captures, changes).collect()} == {1: ["urls:example.com/About"], 2: [], 3: [], 4: ["urls:example.com/team"]}


def test_addresses_in_brackets(spark):
    urls = ["http://[2001:DB8::1]/a", "https://user@[2001:db8::1]:8080", "http://[::ffff:1.2.3.4]/", "http://1.2.3.4:80/x"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_patterns(F.col("url")).alias("p")).collect()
    assert [r.p for r in rows] == [["[2001:db8::1]", "[2001:db8::1]/a"], ["[2001:db8::1]"], ["[::ffff:1.2.3.4]"], ["1.2.3.4", "2.3.4", "3.4", "4", "1.2.3.4/x"]]
