"""Tokens against the tokenizer library, source mixes against their rules, page texts against known articles."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, html, mixing


def test_tokens_equal_the_library_and_decode_again():
    rng = random.Random(8)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "<|endoftext|>a <|endoftext|>", "I'll don't 'S 've 12345 ½²", "  \t\n a\x1cb\x85\xa0c　 ", "a" * 300, " " * 99]
    texts += ["".join(rng.choice(["a", "th", "e", "ing", " ", "  ", "\n", "0", "00", "--", "é", "漢", "😀", "'s"])
                      for _ in range(rng.randrange(60))) for _ in range(3_000)]
    known = bpe.vocabulary(None)
    for text in texts:
        ids = bpe.np.frombuffer(known.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert known.decode(ids.astype(int)).tobytes().decode() == text


def test_odd_documents_come_back(odd, documents):
    assert {(r.doc_id, r.text) for r in bpe.encode_documents(odd, decoded=True).collect()} == {
        (r.doc_id, r.text) for r in bpe.decode_documents(bpe.encode_documents(odd)).collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(odd)).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in odd.collect()}
    assert bpe.tokenized_documents(documents([])).count() == 0


def water_level(sizes: dict, weights: dict) -> dict:
    """Share 150 % of all words by weight, again and again, until no source has more than twice its words."""
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = [s for s in sizes if s not in full]
        target = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(weights[f] for f in free) for s in sizes}
        above = {s for s in free if target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("slice_rows", [10_000, 50])
def test_mix_reaches_its_targets(documents, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(0, 30), "en", rng.choice(["a"] * 6 + ["b", "c", "é", None])) for i in range(1_500)]
    mix = mixing.mix_sources(documents(rows)).collect()
    assert sorted((r.doc_id, r.size) for r in mix) == [(i, t.count("w")) for i, t, *_ in rows]
    size, taken = defaultdict(int), defaultdict(int)
    for r in mix:
        size[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    expected = water_level(size, dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2])))
    for r in mix:
        assert r.source_size == size[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 60 for s in size)
    assert sum(taken.values()) <= 1.5 * sum(size.values())
    assert sorted(mix) == sorted(mixing.mix_sources(documents(rows)).collect())


def test_mix_does_not_depend_on_slices(documents, monkeypatch):
    rng = random.Random(10)
    rows = [(i, "w " * rng.randrange(0, 30), "en", rng.choice("aab")) for i in range(600)]
    mixes = []
    for slice_rows in (10_000, 200, 20):
        monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
        mixes.append(sorted((r.doc_id, r.taken) for r in mixing.mix_sources(documents(rows)).collect()))
    assert mixes[0] == mixes[1] == mixes[2]


def test_mix_of_odd_rows(odd, documents):
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and {r.doc_id for r in mixed.collect()} <= {1, 2, 6, 7, 8, 9}
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mix_sources(documents([])).count() == 0 and mixing.mixed_documents(documents([(1, None, None, None)])).count() == 0


def test_mixed_documents_stay_where_they_lie(spark, documents):
    rng = random.Random(11)
    rows = [(i, "w " * rng.randrange(0, 30), "en", rng.choice(["a", "b", "c", None])) for i in range(300)]
    times = {r.doc_id: r.taken // r.size if r.size else 0 for r in mixing.mix_sources(documents(rows)).collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent
    try:
        found = [r.doc_id for r in mixing.mixed_documents(documents(rows).coalesce(1)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert set(times.values()) == {0, 1, 2} and found == [i for i in range(300) for _ in range(times[i])]


def test_rows_that_share_an_id_enter_equally_often(documents):
    rows = [(i % 40, "w " * (i % 7), "en", "abc"[i % 3]) for i in range(100)]
    luckiest = {}
    for r in mixing.mix_sources(documents(rows)).collect():
        luckiest[r.doc_id] = max(luckiest.get(r.doc_id, 0), r.taken // r.size if r.size else 0)
    found = sorted(r.doc_id for r in mixing.mixed_documents(documents(rows)).collect())
    assert found == sorted(i % 40 for i in range(100) for _ in range(luckiest[i % 40]))


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Top</header><nav><a>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div><article><h1>Title {n}</h1><p>First &amp; <b>bold {n}
text<br><p>Second{n}&nbsp;part.<form><input>Sign up</form><p>Follow us every day for more stories</p>
<div class="comments"><p>Nice!</p></div></article><aside>More</aside><footer>End</footer>"""


def test_articles_without_surroundings_and_template(spark):
    pages = [(n, f"https://Host.example/{n}", PAGE.replace("{n}", f" {n}")) for n in range(5)]
    odd = [(10, None, None), (11, "no host", ""), (12, "https://alone.example/", "plain <i>text</i> only"), (13, "https://host.example/x", "<<<>")]
    found = {r.page_id: r for r in html.extract_pages(spark.createDataFrame(pages + odd, "page_id long, url string, html string")).collect()}
    for n in range(5):
        assert found[n].text == f"Title {n}\n\nFirst & bold {n} text\n\nSecond {n} part.".replace("Title ", "Title  ").replace("  ", " ")
        assert found[n].n_chars == len(found[n].text)
    assert found[10].text == found[11].text == "" and found[12].text == "plain text only" and len(found) == 9


def page_texts(spark, pages):
    rows = [(n, f"https://host.example/{n}", page) for n, page in enumerate(pages)]
    return [r.text for r in html.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_one_article_are_not_a_template(spark):
    copies = [PAGE + " " * n for n in range(5)]
    assert page_texts(spark, copies) == [html.main_text(PAGE)] * 5


def test_template_of_a_host_with_many_copies_of_one_page(spark):
    page = "<article><h1>Title {n}</h1><p>Text {n}</p><section>Read us daily</section></article>"
    numbers = [*range(8), *[8] * 300]
    assert page_texts(spark, [page.replace("{n}", str(n)) for n in numbers]) == [f"Title {n}\n\nText {n}" for n in numbers]


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><h1>Title</h1><p>Text of it</article><div class=sidebar>More</div></div>",
    "<form><div class=menu>More</div><h1>Title</h1><p>Text of it</form>",
    "<article><div class='article-header'><h1>Title</h1></div><p>Text of it<div class=share>More</div></article>",
    "<div id=page-widget><p>Title<p>Text of it<div class=ad>More</div></div>",
    "<aside><article>More</article></aside><p>Title<p>Text of it",
    "<div><h1>Title</h1></div><article><p>Text of it</article><p>More",
    "<div><h1>More</h1></div><article><h1>Title</h1><p>Text of it</article>",
    "<article><h1>Title</h1><section class=social-history><p>Text of it</section><div class='related-posts'>More</div></article>"])
def test_wrappers_around_an_article_stay(page):
    assert html.main_text(page) == "Title\n\nText of it"


def test_template_goes_where_it_is_most_of_a_page(spark):
    page = "<article><p>One of us</p><p>Two of us</p><p>Three of us</p><p>Story {n}</p></article>"
    assert page_texts(spark, [page.replace("{n}", str(n)) for n in range(10)]) == [f"Story {n}" for n in range(10)]


def test_nodes_are_told_apart_by_alignment(spark):
    """A text stays where it varies, though another node of the same labels always holds it."""
    page = "<article><div><p>News</p><ul><li>x{n}</ul></div><div><p>{title}</p></div></article>"
    pages = [page.replace("{n}", str(n)).replace("{title}", "News" if n == 3 else f"Title {n}") for n in range(8)]
    assert page_texts(spark, pages) == [f"x{n}\n\n{'News' if n == 3 else f'Title {n}'}" for n in range(8)]


def most_shared(a, b):
    """Nodes that two trees (label, *children) share at most, by trying every choice of partners in order."""
    def rows(left, right):
        if not left or not right:
            return 0
        return max(rows(left[1:], right), rows(left, right[1:]), most_shared(left[0], right[0]) + rows(left[1:], right[1:]))
    return 1 + rows(a[1:], b[1:]) if a[0] == b[0] else 0


def test_tree_matching_shares_the_most_nodes():
    rng, shapes = random.Random(6), html.Shapes()

    def tree(depth):
        inside = {tree(depth - 1): None for _ in range(rng.randrange(4))} if depth else {}
        return (rng.choice("ab"), *inside)

    def lines(tree, depth=0):
        return "\n".join([f"{depth} {tree[0]}", *(lines(kid, depth + 1) for kid in tree[1:])])

    for _ in range(300):
        a, b = tree(3), tree(3)
        assert shapes.match(shapes.read(lines(a))[0][2], shapes.read(lines(b))[0][2])[0] == most_shared(a, b)


def test_no_pages_deep_pages_and_repeated_rows(spark):
    schema = "page_id long, url string, html string, host string, outline string"
    deep = "<div>" * 3_000 + "end"
    rows = [(n, "https://a.example/", f"<p>{n}</p>{deep if n == 3 else ''}", "h", "o") for n in (1, 1, 2, 3)]
    found = html.extract_pages(spark.createDataFrame(rows, schema))
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(1, "1"), (1, "1"), (2, "2"), (3, "3\n\nend")]
    assert html.extract_pages(spark.createDataFrame([], schema)).count() == 0
