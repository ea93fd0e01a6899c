"""Web pages, archives and vectors, against exact round trips and brute force on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyloom.llm import warc
from skyloom.llm.page_text import extract, induce, main_text
from skyloom.llm.similar_vectors import similar_vectors
from skyloom.llm.storage import Scratch


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("just  text &lt;b&gt;", "just text <b>"),
    ("<article><header><h1>T</h1></header><p>a<b>b</b>\n c<p>d<br>e</article><footer>no</footer>", "T ab c d e"),
    ("<body><div class='cookie notice'>no</div><div id=main><p>yes &amp; no</div><aside>no</aside><form>no</form>", "yes & no"),
    ("<article>one<section class=comments>no</section><script>var a='</p>'</script><!-- no --> two</article>", "one two"),
    ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>cut &am", "a b c d cut &am"), ("<p", ""),
    ("<html class=search><body class='has-sidebar sidebar'><p>all of it</p>", "all of it"),
    ("<article class=notice><div class='entry-header'><h1>Title</h1></div><p>text</p></article>", "Title text"),
    ("<div class=sidebar><main id=share>main</main></div><div class=related><article>no</article></div>", "main"),
    ("<div class=widget><article>only</article></div>", "only"),
    *((f"<div class='{name}'>no</div><p>yes</p>", "yes") for name in ["comment-list", "cookie-banner", "site-header", "main-menu", "x ad-slot", "post_comments"]),
    ("<article>yes<div id='reader-comments'>no</div></article>", "yes"),
    *((f"<div class='{name}'>yes</div>", "yes") for name in ["entry-header", "has-sidebar", "tag-cookies", "threads", "formation-flying"]),
    ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep")])
def test_extract(page, text):
    assert extract(page) == text


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    page = "<body><div>Our site</div><div><p>Story {0} here</p></div><div>Call us</div></body>"
    rows = [(i, f"https://Host.example/{i}", page.format(i), "old") for i in range(8)] + [(8, None, "<p>x</p>", ""), (9, "https://other.example", page.format(9), "")]
    found = main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Story {i} here" for i in range(8)] + ["x", "Our site Story 9 here Call us"]


def test_constant_blocks_inside_articles_are_template_but_shared_passages_are_not():
    def page(i, middle=""):
        story = "".join(f"<p>Paragraph {k} of story {i}, which is longer than the words around it and has a number of its own.</p>" for k in range(1 + i % 5))
        return f"<body class='post-{'abcdefghij'[i % 10]}'><article><h1>Story {i}</h1><p>From our desk</p>{story}{middle}<div><p>Support us today</p></div></article>"

    def story(i, middle=""):
        return " ".join([f"Story {i}", *(f"Paragraph {k} of story {i}, which is longer than the words around it and has a number of its own." for k in range(1 + i % 5)), *([middle] if middle else [])])

    wrapper = induce([page(i) for i in range(9)])
    assert [extract(page(i), wrapper) for i in range(12)] == [story(i) for i in range(12)]
    # the same words at another place are the story's own
    assert extract(page(3, "<blockquote><p>Support us today</p></blockquote>"), wrapper) == story(3, "Support us today")
    passage = "<p>A passage that most stories share</p>"
    assert extract(page(1, passage), induce([page(i, passage if i else "") for i in range(9)])) == story(1, "A passage that most stories share")
    # too few pages, or copies of one story, say nothing about the template inside of it
    assert induce([page(i) for i in range(7)]) == "" == induce([page(4) + "<p>" * i for i in range(16)])


def test_long_and_deep_pages_are_aligned():
    def page(i):
        return "<body>" + "".join(f"<p>{i} {k}</p><p>more</p>" for k in range(1000 + i)) + "<div>" * 3000 + "<b>the end</b>"

    wrapper = induce([page(i) for i in range(4)])
    assert extract(page(9), wrapper).split() == [w for k in range(1009) for w in ("9", str(k), *(["more"] if k >= 1000 else []))]


def test_archives_round_trip(spark):
    pages = ["short", "short", "é\r\n\r\nWARC/1.1\r\n" * 30000, None, "x" * 100, "x" * 100, "x" * 100, "x" * 99, "x" * 99]
    frame = spark.createDataFrame([(i, f"http://h/{i} ", p) for i, p in enumerate(pages)], "page_id long, url string, html string").repartition(3)
    folder = f"{Scratch(spark, 'test').folder}/warc"
    warc.write_archive(frame, folder)
    found = {int(r.page_id): r for r in warc.read_archive(spark, folder).collect()}
    assert sorted(found) == list(range(len(pages)))
    for i, page in enumerate(pages):
        payload = (page or "").encode()
        assert found[i].digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if i in (5, 6):
            assert (found[i].record_type, found[i].refers_to, found[i].payload) == ("revisit", found[4].record_id, None)
        else:
            assert (found[i].record_type, bytes(found[i].payload)) == ("response", payload)


def test_repeated_and_missing_page_ids_keep_their_long_pages(spark):
    long, other = "a long page " * 20000, "another one " * 20000
    alone = "without any id " * 20
    rows = [(1, "http://h/", long), (1, "http://h/", long), (1, "http://h/", other), (None, None, alone), (None, "", alone),
            (None, "http://h/", long), (None, None, other), (2, "http://h/2", long)]
    folder = f"{Scratch(spark, 'test').folder}/warc"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder)
    found = warc.read_archive(spark, folder).collect()
    assert len({r.record_id for r in found}) == len(found) == len(rows)
    stored = {r.record_id: r for r in found if r.record_type == "response"}
    assert sorted((r.page_id or "", bytes(r.payload).decode()) for r in stored.values()) == sorted((str(i or ""), html) for i, _, html in rows[:5])
    revisits = [(r.page_id or "", stored[r.refers_to].page_id, bytes(stored[r.refers_to].payload).decode()) for r in found if r.record_type == "revisit"]
    assert sorted(revisits) == sorted([("", "1", long), ("", "1", other), ("2", "1", long)])


def test_a_missing_segment_is_an_error(spark):
    frame = spark.createDataFrame([(1, "http://h/", "y" * 400_000)], "page_id long, url string, html string")
    folder = Scratch(spark, "test").folder
    warc.write_archive(frame, f"{folder}/warc")
    text = spark.read.text(f"{folder}/warc", wholetext=True).first()[0]
    records = text.split("\r\n\r\nWARC/1.1\r\n")
    spark.createDataFrame([("\r\n\r\nWARC/1.1\r\n".join(records[:1] + records[2:])[:-4],)], "value string").write.option("lineSep", "\r\n\r\n").text(f"{folder}/cut")
    with pytest.raises(Exception, match="segments are missing"):
        warc.read_archive(spark, f"{folder}/cut").collect()


def test_similar_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 48))
    rows = [(i, (centres[i % 12] + 0.22 * rng.standard_normal(48)).tolist(), i % 12 // 4, "extra") for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2], "extra") for i in range(30)]  # exact copies
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48, [float("inf")] * 48]
    rows += [(430 + i, v, 0, "") for i, v in enumerate(odd)] + [(436, rows[0][1], None, ""), (437, [1.0, 0.0], 0, ""), (438, [2.0, 0.1], 0, "")]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")).orderBy("vec_id").collect()
    links = [set() for _ in rows]
    for i, (_, a, la, _) in enumerate(rows):
        for j, (_, b, lb, _) in enumerate(rows[:i]):
            if (i < 430 or i > 436) and (j < 430 or j > 436) and la == lb and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
    assert sum(map(len, links)) > 1000
    assert [(r.n_links, r.component_id, r.kept) for r in found] == [(len(links[i]), root[i], root[i] == i) for i in range(len(rows))]
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).agg(F.count("*")).first()[0] == 0
