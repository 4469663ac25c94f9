"""Column functions on hand-made rows, including broken and unusual ones."""

import datetime as dt

from millrace.functions.logs import access_log_fields, process_name, syslog_fields
from millrace.functions.urls import query_param, url_host

# Made-up access log lines for the test, including broken ones.
ACCESS_LINES = [
    '10.0.0.1 - - [01/Dec/2024:10:00:00 +0530] "GET /a?x=1 HTTP/1.1" 200 512',
    'h.example.net - bob [31/Dec/2024:23:30:00 -0100] "POST /b HTTP/2" 304 - "http://r/" "Agent 1.0 (X)"',
    'h - - [01/Dec/2024:10:00:00 +0000] "GET /no-protocol" 200 1',
    'h - - [01/Dec/2024:10:00:00 +0000] "GET /x HTTP/1.1" 200',
    '',
    '\x00\x01 junk ÿ',
    'h - - [30/Feb/2024:10:00:00 +0000] "GET /x HTTP/1.1" 200 5',
    'h - - [01/Dec/2024:10:00:00 +0000] "GET /' + "p" * 5000 + ' HTTP/1.1" 200 5 "" ""',
]


def test_access_log_fields(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ACCESS_LINES)], "i int, line string")
    got = {r.i: r for r in access_log_fields(df, keep=["i"]).collect()}
    assert got[0].parsed and got[0].ts == dt.datetime(2024, 12, 1, 4, 30) and got[0].size == 512
    assert got[0].referer is None and got[0].agent is None
    r = got[1]
    assert r.parsed and r.ts == dt.datetime(2025, 1, 1, 0, 30) and r.size is None and r.status == 304
    assert (r.method, r.path, r.protocol, r.referer, r.agent) == ("POST", "/b", "HTTP/2", "http://r/", "Agent 1.0 (X)")
    for i in (2, 3, 4, 5):
        assert not got[i].parsed and got[i].host is None and got[i].ts is None
    assert got[6].parsed and got[6].ts is None
    assert got[7].parsed and len(got[7].path) == 5001 and got[7].referer == "" and got[7].agent == ""


def test_syslog_fields_and_process_name(spark):
    # Made-up system log lines for the test.
    lines = ["Dec  3 07:19:17 node-1 sshd[12]: a: b: c", "Dec 13 00:00:01 n kernel: ", "  continued line",
             "Dec  3 07:00:00 n -- MARK --", "Foo  3 07:00:00 n p: x", ""]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r for r in syslog_fields(df, 2024, keep=["i"]).collect()}
    assert got[0].parsed and (got[0].month, got[0].day, got[0].log_time) == (12, 3, "07:19:17")
    assert (got[0].node, got[0].process, got[0].message) == ("node-1", "sshd[12]", "a: b: c")
    assert got[1].parsed and got[1].message == "" and got[1].log_ts == dt.datetime(2024, 12, 13, 0, 0, 1)
    assert [got[i].parsed for i in (2, 3, 4, 5)] == [False] * 4
    names = spark.createDataFrame([("sshd[12]",), ("kernel",), ("a[b]",)], "p string")
    assert [r.n for r in names.select(process_name("p").alias("n")).collect()] == ["sshd", "kernel", "a[b]"]


def test_url_parts_as_written(spark):
    urls = ["http://Shop.Example.COM/p.php?keyword=gift%20card&country=ng#Ref1",
            "http://h.example.net/p.php?country=de&KEYWORD=x&keyword=boots",
            "http://h/p.php#frag?keyword=no", "http://user@h:8080/p?keyword=&country", "not a url"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(url_host("u").alias("h"), query_param("u", "keyword").alias("k"),
                    query_param("u", "country").alias("c")).collect()
    assert [tuple(r) for r in got] == [
        ("Shop.Example.COM", "gift%20card", "ng"), ("h.example.net", "boots", "de"),
        ("h", None, None), ("h", "", None), (None, None, None)]
