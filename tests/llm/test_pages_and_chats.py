"""Vectors, conversations, page text and URL rules on small rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from draftlens.llm import chat_format as chat
from draftlens.llm import similar_vectors as sv
from draftlens.llm.main_text import extract_text, main_text
from draftlens.llm.url_filter import judge_urls


@pytest.mark.parametrize("cell, block", [(4000, 1500), (40, 15)])
def test_vector_links_match_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(sv, "CELL_ROWS", cell)
    monkeypatch.setattr(sv, "BLOCK_ROWS", block)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 16))
    x = (centres[draw.integers(0, 6, 240)] + 0.14 * draw.normal(size=(240, 16))).astype(np.float32)
    x[200:220] = x[0]
    labels = draw.integers(0, 2, 240)
    rows = [(k, v.tolist(), int(g)) for k, (v, g) in enumerate(zip(x, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    rows += [(300 + k, v, 0) for k, v in enumerate(odd)] + [(400, x[0].tolist(), None)]
    found = {r["vec_id"]: r for r in sv.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    least = np.arange(240)
    for _ in range(240):
        least = np.where(near, least[None, :], 999).min(axis=1)
    assert [found[k]["n_links"] for k in range(240)] == (near.sum(axis=1) - 1).tolist()
    assert [found[k]["component_id"] for k in range(240)] == least.tolist()
    assert all((found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True) for k in [*range(300, 307), 400])


def test_vectors_meet_once(spark):
    # Alike vectors are within reach of all cells, so each has guests; every two vectors still share just one pair of blocks to compare.
    draw = np.random.default_rng(2)
    x = 1 + 0.05 * draw.normal(size=(120, 8))
    frame = spark.createDataFrame([(k, v.tolist(), 0, 8, 1) for k, v in enumerate(x)], "vec_id long, embedding array<float>, label int, dims int, copies long")
    cells = sv._cells(frame, {(0, 8): sv._unit(x[:5])}, 0.2)
    assert cells.where("not home").count() == 120 * 2
    pairs = sv.block_pairs(cells, [*sv.SPACE, "cell"], "vec_id", 10, sv.F.col("dims"), 8_000_000, "home").collect()
    held = {}
    for r in pairs:
        held.setdefault((r["cell"], r["i"], r["j"]), []).append((r["vec_id"], r["own"]))
    met = [tuple(sorted((a, b))) for (_, i, j), rows in held.items() for a, at in rows for b, to in rows if (at, to) == (i, j) and (i < j or a < b)]
    assert len(met) == len(set(met)) == 120 * 119 // 2


def test_equal_vectors_are_joined_by_hash(spark):
    # Negative zeros are zeros, and a vec_id may repeat or be null.
    rows = [(4, [0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (None, [0.0, 1.0], 0), (7, [1.0, 0.0], 0), (8, [0.0, 1.0], 1)]
    found = sv.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(4, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True), (None, 0, None, False), (7, 0, 7, True), (8, 0, 8, True)], key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join [draw" in plan


def test_empty_vector_table(spark):
    assert sv.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("text", ["", "plain", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\| <| |>", "a<", "<|im_start|>", "%0A\n"])
def test_turns_read_the_same(text):
    for role in ("user", text):
        written, start, end = chat.render(role, text)
        assert [t[:2] for t in chat.parse(written * 2)] == [(role, text)] * 2
        assert chat.unescape(written[start:end]) == text
        assert written.count(chat.START) == written.count(chat.END) == 1


def test_conversations_in_parts_have_the_same_digests(spark, monkeypatch):
    rows = [(1, 2, "assistant", "yes <|im_end|>"), (1, 1, "user", "é?"), (2, 1, None, None), (None, 1, "assistant", "a"), (1, 3, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    said = "user\né?\nassistant\nyes <|im_end|>\nassistant\nb\n"
    assert whole[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (whole[1]["n_turns"], whole[1]["loss_chars"]) == (3, 15)
    assert whole[1]["loss_sha256"] == hashlib.sha256(b"yes <|im_end|>b").hexdigest()
    assert whole[2]["n_turns"] == 1 and whole[None]["loss_chars"] == 1
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_main_text():
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>OK?</div>"
            "<article><h1>A &amp; B</h1><p>One,\n  two<br>three<p>Four <b>five</b><script>x='<p>no</p>'</script>"
            "<section class=comments><p>First, reader</p></section></article><aside>More</aside><form>Mail</form><footer>End</footer></body></html>")
    assert main_text(page) == "A & B\nOne, two three\nFour five"
    assert [main_text(x) for x in (None, "", "<p>", "just text", "<div>" * 3000 + "deep")] == ["", "", "", "just text", "deep"]


def test_names_of_asides_do_not_delete_the_article():
    long = "A sentence of the page, with commas, and more. " * 9
    body = long.strip()
    assert main_text(f"<div class='layout has-sidebar'><nav><a>x</a></nav><article><p>{long}</article></div>") == body
    assert main_text(f"<form><div class=widget><main><p>{long}</main></div></form><footer>End</footer>") == body
    assert main_text(f"<div id=sidebar><div><p>{long}</div></div><div class=ad>Buy</div>") == body
    page = (f"<article><p>{long}<h2 id=related-work>Related work</h2><p>x <span class=ad>Buy</span> y<section id='social-policy'><p>Policy</section>"
            "<div class='share-buttons'>Share</div><div class=related><article>Next</article></div></article>")
    assert main_text(page) == f"{body}\nRelated work\nx y\nPolicy"


def test_text_beside_the_best_element_is_kept():
    long = ("A sentence of the page, with commas, and more. " * 9).strip()
    links = "<div><a>One</a> <a>Two</a></div><p><a>Three</a></p>"
    assert main_text(f"<div><h1>Title</h1><p>Lead</p><div>{long}</div><div>Short end</div>{links}</div>") == f"Title\nLead\n{long}\nShort end"
    assert main_text(f"<div>Lead<h1>Title</h1><div><div>{long}</div><div class=ad>Buy</div></div></div><footer>End</footer>") == f"Lead\nTitle\n{long}"
    assert main_text(f"<body><h1>Title</h1><div>Log in</div><article>{long}</article>{links}") == f"Title\n{long}"


def test_reader_comments_stay_only_without_other_text():
    long = ("A sentence of the page, with commas, and more. " * 9).strip()
    said = ("I think, as a reader, that this is fine. " * 5).strip()
    for tag in ("div", "article"):
        thread = "<div class='comments'>" + f"<{tag} class=comment><p>{said}</p></{tag}>" * 10 + "</div>"
        for page in (f"<article><h1>T</h1><p>{long}</article>{thread}", f"<article><h1>T</h1><p>{long}{thread}</article>",
                     f"<div><h1>T</h1><p>{long}</p></div>{thread}", f"<div><h1>T</h1><p>{long}</p>{thread}</div>"):
            assert main_text(page) == f"T\n{long}"
    assert main_text(f"<h1>T</h1><div class='comments'><p>{said}</div>") == f"T\n{said}"


def test_formulas_stay():
    page = "<article><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>, see <svg><style>a{}</style><text>A</text></svg>.</article>"
    assert main_text(page) == "If x=1, see A."


def test_extracted_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", "old"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(r["text"] for r in extract_text(pages).collect()) == ["", "a"]
    assert extract_text(pages.limit(0)).count() == 0


def test_url_rules_reach_aliases(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = [(1, "http://a.com/x", "<link href='http://b.net/y' rel=canonical>"), (2, "HTTP://B.net/y?#q", None), (3, "https://a.com/z", '<meta http-equiv="refresh" content="0; url=/x">'),
            (4, "http://www.example.net/en/1", ""), (5, "http://example.net", ""), (6, "http://notexample.com/de/", ""), (7, None, None), (8, "net/", ""),
            (9, "http://c.com/", "<link rel='canonical' href='http://x.org/fr/1'>"), (10, "http://x.example.com/de/?a", "")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("a.com", "/x", None, "block"), 2: ("b.net", "/y", "net/", "block"), 3: ("a.com", "/z", None, "block"),
                     4: ("www.example.net", "/en/1", "example.net/en/", "allow"), 5: ("example.net", "", None, "allow"), 6: ("notexample.com", "/de/", None, "allow"),
                     7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("c.com", "/", None, "allow"), 10: ("x.example.com", "/de/", "example.com/de/", "block")}


def test_urls_without_host_and_clashing_columns(spark):
    rows = [(1, "http://a.net/", "<link rel=canonical href='http://'>", "x"), (2, "no url", "", None), (3, "http://", "", "y"), (3, "http://", "", "y"), (4, "://b.com", None, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, shared string").selectExpr("*", "1 as address", "2 as component", "shared as _address", "3 as rule")
    found = judge_urls(pages, {"net/": "block"}).collect()
    assert sorted((r["page_id"], r["shared"] or "", r["verdict"]) for r in found) == [(1, "x", "block"), (2, "", "allow"), (3, "y", "allow"), (3, "y", "allow"), (4, "z", "allow")]
    assert judge_urls(pages.limit(0), {"net/": "block"}).count() == 0
