"""URL verdicts and page texts on pages made up for the test."""

import time

from storefront.llm.extraction import extract_text, main_text, match_trees, read_tree, write_tree
from storefront.llm.urls import Rule, judge_urls

RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/")]


def test_rules_win_and_bad_hosts_are_learned(spark):
    rows = [(i, f"https://news{i % 9}.example.net/en/{i}") for i in range(300)]
    rows += [(1000 + i, f"http://casino-win.example.net/en/{i}") for i in range(40)]
    # URLs that a rule allows show how accepted ones are written.
    rows += [(3000 + i, f"https://news{'abcdefghijklmnopqrst'[i]}.example.org/en/{i}") for i in range(20)]
    rows += [(2000, "HTTP://A.Example.ORG/es/1?x"), (2001, "http://example.org/en#a"), (2002, "http://myexample.org/es/"), (2003, None),
             (2004, "no address"), (2005, "http://example.org"), (2006, "http://")]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert len(got) == len(rows)
    assert (got[2000]["host"], got[2000]["path"], got[2000]["rule"], got[2000]["verdict"]) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2001]["rule"] == got[2002]["rule"] == "org/" and got[2005]["rule"] is None
    assert got[2003]["host"] == got[2004]["path"] == got[2006]["host"] == ""
    assert all(got[i]["verdict"] == "allow" for i in range(300)) and all(got[1000 + i]["verdict"] == "block" for i in range(40))


def test_the_models_judge_hosts_without_a_known_word(spark):
    """Host names made up for the test."""
    good = ["garden", "weather", "history", "science", "kitchen", "travel", "museum", "library", "concert", "village", "harbour", "forest"]
    known = ["free-casino-win", "best-pills-now", "free-bets-win", "hot-adult-now", "win-spam-free", "best-casino-now"]
    new = ["free-slots-win", "best-meds-now", "hot-win-now"]
    rows = [f"http://{a}{b}.example.org/en/{i}" for a in good for b in good for i in range(2)]
    rows += [f"http://{h}.example.com/en/{i}" for h in known for i in range(5)]
    ordinary = [f"http://{b}and{a}.example.net/es/{i}" for a in good for b in good for i in range(2)] + ["http://soundtrack.example.net/x"]
    # The hosts to be blocked are most of all rows.
    spam = [f"http://{h}.example.net/es/{i}" for h in new for i in range(1000)]
    judged = judge_urls(spark.createDataFrame(list(enumerate(rows + ordinary + spam)), "page_id long, url string"), RULES).collect()
    verdict = {r["page_id"]: r["verdict"] for r in judged}
    start = len(rows) + len(ordinary)
    assert all(verdict[i] == "block" for i in range(start, start + len(spam)))
    assert sum(verdict[i] == "block" for i in range(len(rows), start)) <= 0.02 * len(ordinary)


def test_urls_without_examples_or_rows(spark):
    rows = [(1, "http://a.example.net/"), (1, "http://a.example.net/"), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages, []).collect()] == ["allow"] * 3
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_article_without_its_surroundings():
    page = ('<html><head><title>t</title></head><body><nav><ul><li>menu</ul></nav><div class="ad">buy</div><article><h1>Head</h1>'
            '<p>one &amp;<br>two <b>three</b><p>four&nbsp; five<script>x("</p>")</script><form>mail</form>'
            '<div id="comments"><p>first!</p></div></article><footer>end</footer></body></html>')
    assert main_text(page) == "Head\n\none & two three\n\nfour five"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    page = "<body><div><p>Follow us today</p></div><section><p>Story {0}</p><p>More {0}</p></section></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i), "extra") for i in range(8)]
    rows += [(100, "http://alone.example/", page.format(100), "extra"), (101, None, None, "extra")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {i: f"Story {i}\n\nMore {i}" for i in range(8)} | {100: "Follow us today\n\nStory 100\n\nMore 100", 101: ""}


def test_the_wrapper_decides_beside_and_inside_articles(spark):
    teaser = "<body><article><p>Teaser {0}</p></article><div><p>The long story of day {0}</p><p>and how it ended, {0}</p></div></body>"
    notice = "<body><article><p>Story {0}</p><div><p>All rights reserved</p></div></article></body>"
    rows = [(i, f"http://a.example/{i}", teaser.format(i)) for i in range(8)]
    rows += [(100 + i, f"http://b.example/{i}", notice.format(i)) for i in range(8)]
    rows.append((200, "http://c.example/", "<body><article>" + "<p>Refrain</p>" * 5 + "</article></body>"))
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Teaser {i}\n\nThe long story of day {i}\n\nand how it ended, {i}" for i in range(8)} | {
        100 + i: f"Story {i}" for i in range(8)} | {200: "\n\n".join(["Refrain"] * 5)}


def test_deep_and_broken_pages_do_not_stop_the_others(spark):
    deep = "<div>" * 10_000 + "<p>Deep {0}</p>"
    rows = [(i, "http://deep.example/", deep.format(i)) for i in range(5)]
    rows += [(10, "http://deep.example/", "<div><p>Flat</p></div>"), (11, "http://q.example/", "<p>Before</p>" + "<a b=\"" * 4000),
             (12, "http://q.example/", "</i></div>" * 20_000 + "<p>After</p>")]
    start = time.time()
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in (*range(5), 10, 12)} == {i: f"Deep {i}" for i in range(5)} | {10: "Flat", 12: "After"}
    assert got[11].startswith("Before") and time.time() - start < 60


def test_written_trees_read_back():
    for tree in ("a", "a(b)", "a(b c(d e(f)) g)"):
        assert write_tree(read_tree(tree)) == tree


def test_trees_match_in_order():
    assert sorted(match_trees(read_tree("a(b c(d) e)"), read_tree("a(c(d) b e)"))[1]) == [(0, 0), (2, 1), (3, 2), (4, 4)]
    assert match_trees(read_tree("a(b c(d) e)"), read_tree("a(c(d) b e)"))[0] == 4
    assert match_trees(read_tree("a"), read_tree("b"))[0] == 0
