import gzip
from io import BytesIO

import numpy as np
import pyarrow as pa

from mixcast.llm.main_text import content_lines, extract_main_text, main_text
from mixcast.llm.text import SLICE_BYTES
from mixcast.llm.warc import _parsed, parse_records, read_captures, write_archives

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, as many others do, all the time.</div>
%s<form><label>Mail</label><input></form>
<section id="comments"><p>A reader wrote a rather long comment about the whole article here.</p></section>
<footer>&copy; 2024</footer></body></html>"""
ARTICLE = "<p>First &amp; long enough\n  paragraph of the <b>article</b> text.<p>Yes.</p><p>Another long paragraph ends the article, with words.</p>"
TEXT = "First & long enough paragraph of the article text.\nYes.\nAnother long paragraph ends the article, with words."


def test_article_text_is_whole_and_alone():
    assert main_text(PAGE % f"<article>{ARTICLE}</article>") == TEXT
    assert main_text(PAGE % f"<div>{ARTICLE}</div>") == TEXT


def test_article_is_found_whatever_its_elements_are_called():
    for wrapper in ("<div class='content has-sidebar'>%s</div>", "<div class='widget'>%s</div>", "<form>%s</form>", "<nav>%s", "<div><div>%s</div></div>"):
        assert main_text(PAGE % wrapper % f"<article>{ARTICLE}</article>") == TEXT, wrapper
    assert main_text(PAGE % f"<div class='content has-sidebar'>{ARTICLE}</div>") == TEXT
    # Nothing names the advert or the article here.
    bare = "<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><div>Buy now.</div><div>%s</div><footer>2024</footer>"
    assert main_text(bare % (ARTICLE * 3)) == "\n".join([TEXT] * 3)


def test_every_article_of_a_page_stays():
    both = f"<article>{ARTICLE * 5}</article><div class='ad'>Buy now.</div><article><p>A shorter second article, but one with enough words to count.</p>{ARTICLE}</article>"
    assert main_text(PAGE % both) == "\n".join([TEXT] * 5 + ["A shorter second article, but one with enough words to count.", TEXT])


def test_lines_of_running_text_stand_out_from_links():
    sizes, tags = np.array([4, 5, 4, 5, 200, 30, 180, 6, 4, 5, 4]), np.array([3, 3, 3, 3, 1, 1, 2, 4, 3, 3, 3])
    content = content_lines(sizes, tags)
    assert content[4:7].all() and not content[:2].any() and not content[-2:].any()


def test_pages_without_an_article_are_empty():
    for part in ("<nav>menu</nav>", "<div class='ad'>A notice of one sentence, longer than others.</div>", "<article></article>", "<script>var a = 1</script>"):
        assert main_text(PAGE % part) == "", part


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string, n_chars int")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"] and got.count() == 0


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "plain words"), (4, "u", "<nav>menu</nav>"), (4, "u", "<p>a<p>b"), (5, "u", "<p>" + "x " * 90_000)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [(0, 11), (1, 0), (2, 0), (4, 0), (4, 3), (5, 179_999)]


def test_archives_round_trip(spark, tmp_path):
    tricky = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n"
    pages = {1: "<p>one", 2: None, 3: tricky, 4: "<p>one", 5: "", 6: "<p>one", 7: "long " * 50_000}
    docs = spark.createDataFrame([(i, f"http://x/{i} \n", h) for i, h in pages.items()] + [(7, "http://x/7 \n", pages[7])], "page_id long, url string, html string")
    write_archives(docs.repartition(3), f"{tmp_path}/warc")
    got = {int(r.metadata["page-id"]): r for r in read_captures(spark, f"{tmp_path}/warc").collect()}
    assert set(got) == set(pages)
    assert {i: r.metadata.get("refers-to-page-id") for i, r in got.items() if r.response.type == "revisit"} == {4: "1", 6: "1", 5: "2"}
    for i, r in got.items():
        assert r.response.length == len((pages[i] or "").encode()) and r.request and r.target_uri == f"http://x/{i}%20%0A"
        assert r.response.payload is None if r.response.type == "revisit" else bytes(r.response.payload) == (pages[i] or "").encode()
    assert got[4].response.digest == got[1].response.digest and got[4].response.refers_to == got[1].response.record_id


def test_an_archive_is_read_in_small_batches():
    page = b"x" * (SLICE_BYTES // 3)
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n\r\n\r\n%s\r\n\r\n"
    data = gzip.compress(b"".join(record % (i, len(page) + 4, page) for i in range(10)), 1)
    got = list(_parsed(iter([pa.RecordBatch.from_pydict({"content": [data]})])))
    assert [b.num_rows for b in got] == [3, 3, 3, 1]
    assert [x for b in got for x in b.column("record_id").to_pylist()] == [f"<{i}>" for i in range(10)]
    assert all(x == page for b in got for x in b.column("payload").to_pylist())


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "page_id long, url string, html string")
    write_archives(docs, f"{tmp_path}/warc", least_bytes=2)
    assert {r.response.type for r in read_captures(spark, f"{tmp_path}/warc").collect()} == {"response"}


def test_records_follow_their_length():
    data = b"WARC/1.1\r\nContent-Length: 4\r\nX: a:b\r\n\r\nWARC\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert list(parse_records(BytesIO(data))) == [({"content-length": "4", "x": "a:b"}, b"WARC"), ({"content-length": "0"}, b"")]
