"""Pages, conversations and vectors: round trips and plain versions of the same rules, on made-up rows."""

import glob
import hashlib
import os
import tempfile
import time

import numpy as np
import pytest
import zstandard

from tidemark.llm import chat, html, pages, vectors, warc

SITE = "<nav><a href=/>Home</a></nav><div>Welcome to the site</div>{}<div>All rights reserved</div>"


def test_conversations_read_back(spark, rng):
    signs = ["<", ">", "/", "s", "\\", "[INST]", "</s>", "<s>", "[/INST]", "<<SYS>>", "<\\/s>", "\n", "é", " "]
    rows = [(c, t, role, "".join(rng.choices(signs, k=rng.randint(0, 12))), 1) for c in range(40) for t, role in enumerate(("system", "user", "assistant"))]
    rows += [(99, None, None, None, 1), (99, 1, "assistant", "x" * 3_000_000, 1), (99, 1, "assistant", "x" * 3_000_000, 1), (99, 2, "to\nol\\", "y", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in own), learned)]
        assert tuple(row)[1:5] == (len(own), digests[0], len(learned), digests[1])
    assert chat.read_back(chat.format_conversations(table.limit(0))).count() == 0


def test_parser_rejects_what_is_not_whole_turns():
    for text in ("x", "<s>user\nx", "<s>user</s>", "<s>user\n[INST]</s>", "<s>a\nb</s> "):
        with pytest.raises(ValueError):
            chat.parse(text)


def test_archives_read_back(spark, prose):
    same, short = prose(40), "<p>x</p>"
    htmls = [None, "", short, short, same, prose(3000), same, same] + [prose(50) for _ in range(60)]
    rows = [(k, None if k == 3 else f"http://h.example/{k}\r\n", h, "x") for k, h in enumerate(htmls)]
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, first string").repartition(3), path)
    got = sorted(warc.read_archives(spark, path, payloads=True).collect())
    for row, html in zip(got, htmls):
        raw = (html or "").encode()
        again = row.page_id in (6, 7)
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", 4, b"") if again else ("response", None, raw))
    assert len(got) == len(htmls) and got[3].url is None and got[0].url == "http://h.example/0%0D%0A"
    assert all(open(f, "rb").read(4) == warc.DICTIONARY for f in glob.glob(os.path.join(path, "part-*")))


def test_archives_of_pages_that_hold_the_separator(spark, rng):
    """Made-up pages of noise, which is stored as it is, with the bytes that stand between records."""
    noise = lambda n: "".join(map(chr, rng.choices(range(33, 127), k=n)))
    htmls = [noise(200_000) + warc.BETWEEN + noise(160_000), warc.BETWEEN * 3 + noise(300) + warc.BETWEEN, warc.BETWEEN[:5], noise(90_000) + warc.BETWEEN[:4]]
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archives"
    rows = [(k, warc.BETWEEN, h) for k, h in enumerate(htmls * 5)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = sorted(warc.read_archives(spark, path, payloads=True).where("refers_to IS NULL").collect())
    assert {r.payload.decode() for r in got} == set(htmls)


@pytest.mark.parametrize("around", [b"", b"x" * 50])
def test_frames_never_hold_the_separator(rng, around):
    press, between = zstandard.ZstdCompressor(level=warc.LEVEL, write_checksum=True), warc.BETWEEN.encode()
    for _ in range(300):
        raw = around + b"".join(rng.choice([between, between[:4], between[4:], rng.randbytes(rng.randint(0, 3000))]) for _ in range(rng.randint(1, 9)))
        frame = warc.frame_of(raw, press)
        assert between not in frame and zstandard.ZstdDecompressor().decompress(frame) == raw


def longest(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


@pytest.mark.parametrize("bits", [1 << 27, 16])
def test_alignment_is_longest(rng, monkeypatch, bits):
    monkeypatch.setattr(pages, "BITS", bits)
    for _ in range(800):
        a, b = (rng.choices(range(4), k=rng.randint(0, 12)) for _ in range(2))
        found = pages.common(a, b)
        rest = iter(b)
        assert len(found) == longest(a, b) and found == sorted(set(found)) and all(a[k] in rest for k in found)


def test_main_text(spark):
    article = "<body class=has-sidebar><header>Site</header><article><header><h1>T &amp; x</h1></header><p>One <b>two</b>\n three<p>four</article><div id='comments'>no"
    rows = [
        (0, "http://a.example/x/1", SITE.format("<p>First text</p>"), "c"),
        (1, "http://a.example/x/2", SITE.format("<p>Second text</p><script>'</p>'</script>"), "c"),
        (2, "http://a.example/y", article, "c"),
        (3, "http://b.example/", SITE.format("<p>Alone</p>"), "c"),
        (4, None, None, "c"),
        (5, "http://[bad", "plain < text", "c"),
        (6, "http://c.example/1", SITE.format("<p>A much longer text that was copied whole</p>"), "c"),
        (7, "http://c.example/2", SITE.format("<p>A much longer text that was copied whole</p>"), "c"),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, keys string")
    got = {r.page_id: r.text for r in pages.extract(table).collect()}
    whole = "Welcome to the site\n{}\nAll rights reserved"
    copied = whole.format("A much longer text that was copied whole")
    assert got == {0: "First text", 1: "Second text", 2: "T & x\nOne two three\nfour", 3: whole.format("Alone"), 4: "", 5: "plain < text", 6: copied, 7: copied}
    assert pages.extract(table.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 100)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 16))
    rows = np.concatenate([base, base[:60] + 0.25 * rng.standard_normal((60, 16)), base[:1] + 0.05 * rng.standard_normal((300, 16)), base[:9], 3 * base[9:12]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0], [2.0]]
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<double>, first int")
    got = {r.vec_id: tuple(r)[1:] for r in vectors.near(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        label = np.where(linked, label, len(rows)).min(axis=1)
    n = len(rows)
    expected = {k: (int(linked[k].sum()) - 1, int(label[k])) for k in range(n)} | {n + k: (0, n + k) for k in range(6)}
    assert got == expected | {n + 6: (1, n + 6), n + 7: (1, n + 6)}
    assert vectors.near(table.limit(0)).count() == 0


def test_a_class_does_not_hide_the_article_it_wraps():
    def inside(page):
        return [b.text for b in html.blocks(page) if b.part == html.IN_ARTICLE]

    comments = "<div id=comments><article>A reply</article></div>"
    for wrapper in ("<div class=has-sidebar>", "<div class='content-sidebar-wrap'><div id=share-page>"):
        for tag in ("article", "main"):
            assert inside(f"<p>Skip</p>{wrapper}<div class=sidebar>Menu</div><{tag}>The text</{tag}>{comments}</div>") == ["The text"]
    assert inside(f"<article>The text</article>{comments}") == ["The text"]
    assert inside("<nav class=sidebar><article>Menu</article></nav>") == []
    assert inside("<p>A text without an article element</p><div class=related><article>Other</article></div>") == []


def test_a_class_inside_the_article_must_name_a_part_as_a_whole():
    """Made-up article with text in elements whose classes contain words such as notice or social."""
    kept = ["social-history", "notice-of-death", "related-work", "footer-design", "adverse"]
    gone = ["ad", "ad-slot", "share-bar", "comments", "post-comments-list", "newsletter signup", "adBox"]
    page = "<article>" + "".join(f"<section class='{c}'>{c}</section>" for c in kept + gone) + "</article>"
    assert [b.text for b in html.blocks(page) if b.part == html.IN_ARTICLE] == kept


@pytest.mark.parametrize("piece", ["<a ", "<a '\"", "<!", "<script ", "</p", "<b></i>", "<title>"])
def test_time_grows_with_the_length_of_a_page(piece):
    """Made-up pages of nothing but broken tags; at quadratic cost each would take minutes."""
    start = time.monotonic()
    html.blocks(piece * 100_000)
    assert time.monotonic() - start < 10


def test_pages_of_one_site_under_several_hosts_and_with_counting_footers(spark):
    """Made-up pages; the footer has another number on each, and so does a line of their own."""
    page = "<div>Menu</div><p>{}</p><p>2024-01-0{}</p><div>Visitor {} of a.example</div>"
    hosts = ["http://www.a.example/x/1", "https://m.A.example/x/2#top", "http://a.example/x/3"]
    rows = [(k, url, page.format(text, k, 70 + k)) for k, (url, text) in enumerate(zip(hosts, ("One", "Two", "Three")))]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "One\n2024-01-00", 1: "Two\n2024-01-01", 2: "Three\n2024-01-02"}


def test_copies_do_not_hide_the_frame(spark):
    texts = ["First text"] * 3 + ["Second text"] * 2
    rows = [(k, f"http://a.example/x?{k}", SITE.format(f"<p>{t}</p>")) for k, t in enumerate(texts)]
    got = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(got)] == texts
