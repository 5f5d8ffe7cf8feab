"""Column expressions on rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from jobsift.functions import ids, text as tx, times, urls
from jobsift.operators.applications import title_parts


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("out")).first()["out"]


def col_values(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r["out"] for r in df.select(expr.alias("out")).collect()]


def test_job_id_rules(spark):
    expr = ids.job_id(F.col("a"), F.col("h"))
    schema = "a string, h array<string>"
    rows = [("search", ["/jobs/view/42/"]), (None, ["/a-77?x=5", "/view/9"]),
            (None, ["/jobs/view/role-77/"]), ("123", ["/jobs/view/9/"]), ("", []),
            (None, ["/jobs/search/?currentJobId=55&k=1"]), (None, [None, "/x/view/8"]),
            ("12a", None)]
    assert col_values(spark, expr, schema, rows) == ["42", "77", None, "123", None, "55", "8", None]


def test_clean_lines(spark):
    text = "   Dev Lead \nPromoted\n\n1 day ago\nReposted 4 days ago\n3 weeks ago\njust now\n\tViewed"
    assert one(spark, tx.clean_lines(F.col("t")), "t string", text) == [
        "Dev Lead", "1 day ago", "3 weeks ago", "just now"]
    assert one(spark, tx.clean_lines(F.col("t")), "t string", None) == []


def test_title_filters_whole_words(spark):
    rows = [("AI Engineer", ["AI"]), ("Retail Manager", ["AI"]), ("scale.ai", ["AI"]),
            ("C++ dev", ["C++"]), ("Senior\nData Engineer", ["data engineer"]), (None, ["AI"]),
            ("anything", []), ("Ingénieur", ["ingénieur"]), ("MAINTENANCE", ["maintenance"])]
    df = spark.createDataFrame(rows, "t string, f array<string>")
    got = [r[0] for r in df.select(
        tx.matches_title_filters(F.col("t"), tx.whole_word_pattern(F.col("f")))).collect()]
    assert got == [True, False, True, False, True, False, True, True, True]


def test_blocklist_and_unapplied(spark):
    rows = [("International Sales",), ("Data Engineer",), (None,), ("INTERN wanted",)]
    assert col_values(spark, tx.hits_blocklist(F.col("t"), ["intern", ""]), "t string", rows) == [
        True, False, False, True]
    rows = [("Applied 2 days ago",), ("intern",), ("Intern",), (None,)]
    assert col_values(spark, tx.already_applied_or_listed(F.col("t"), ["intern"]), "t string", rows) == [
        True, True, False, False]


def test_redirects(spark):
    link = ("https://www.jobboard.example/redir/redirect?url="
            "https%3A%2F%2Fx.example%2Fa%2520b%2Bc+d&urlhash=1")
    assert one(spark, urls.redirect_target(F.col("u")), "u string", link) == "https://x.example/a b+c d"
    empty = "https://www.jobboard.example/redir/redirect?url=&x=1"
    assert one(spark, urls.redirect_target(F.col("u")), "u string", empty) == empty
    stray = "https://www.jobboard.example/redir/redirect?url=https%3A%2F%2Fy.example%2F100%25%zz"
    assert one(spark, urls.redirect_target(F.col("u")), "u string", stray) == "https://y.example/100%%zz"
    other = "https://jobs.example/a?url=x"
    assert one(spark, urls.redirect_target(F.col("u")), "u string", other) == other


def test_url_types(spark):
    rows = [("https://clever.com/j", False), ("lever.co/j", False), ("", False), (None, False),
            ("about:blank", False), ("https://boards.greenhouse.io/x", False),
            ("https://www.jobboard.example/jobs/view/1", False), ("https://acme.example/c", False),
            ("https://acme.example/c", True), ("https://HR.PIPEFLOW.example/j", False)]
    got = col_values(spark, urls.url_type(F.col("u"), F.col("e")), "u string, e boolean", rows)
    assert got == ["ATS", "Company Website", "Unknown", "Unknown", "Company Website", "ATS",
                   "Board Login Required", "Company Website", "Easy Apply", "ATS"]


def test_request_url(spark):
    expr = urls.search_url(F.col("k"), F.col("l"), F.lit("r86400"), F.lit(0), F.col("e"), F.col("d"))
    got = one(spark, expr, "k string, l string, e array<int>, d int", "AI", "560001", [2, 3], 25)
    assert got.startswith("https://www.jobboard.example/jobs/search/?keywords=%22AI%22&location=560001, India"
                          "&f_TPR=r86400&start=0&f_E=2,3&f_D=25&distance=25&sortBy=DD")
    got = one(spark, expr, "k string, l string, e array<int>, d int", "Data Engineer", "10001", [], 0)
    assert "keywords=Data%20Engineer&location=10001, United States&f_TPR=r86400&start=0&sortBy" in got
    assert one(spark, urls.timespan_code(F.col("t")), "t string", "1 WEEK") == "r604800"
    assert one(spark, urls.timespan_code(F.col("t")), "t string", "30d") == "30d"


def test_page_titles(spark):
    job, company = title_parts(F.col("t"))
    rows = [("(3) Data Engineer | Acme",), ("(12) Data Engineer",), ("",), (None,),
            ("  Senior Dev | Lummo | Job Board",)]
    df = spark.createDataFrame(rows, "t string").select(job.alias("j"), company.alias("c"))
    assert [tuple(r) for r in df.collect()] == [
        ("Data Engineer", "Acme"), ("2) Data Engineer", None), (None, None), (None, None),
        ("Senior Dev", "Lummo")]


def test_schedule_times(spark):
    start = F.lit(dt.datetime(2024, 1, 31, 9, 30)).cast("timestamp_ntz")
    rows = [("monthly", 1), ("Monthly", 1), ("weekly", 2), (None, None), ("daily", 0)]
    got = col_values(spark, times.format_seconds(times.next_run(start, F.col("f"), F.col("i"))),
                     "f string, i int", rows)
    assert got == ["2024-02-29 09:30:00", "2024-02-01 09:30:00", "2024-02-14 09:30:00",
                   "2024-02-01 09:30:00", "2024-01-31 09:30:00"]
    rows = [("2099-01-01T00:00:00",), ("2026-03-05 19:06:38",), ("2026-03-05 19:06:38.123456",), ("",)]
    got = col_values(spark, times.parse_schedule_time(F.col("s")), "s string", rows)
    assert got == [None, dt.datetime(2026, 3, 5, 19, 6, 38), dt.datetime(2026, 3, 5, 19, 6, 38, 123456), None]
