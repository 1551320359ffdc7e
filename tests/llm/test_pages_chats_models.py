"""Web pages, conversations and the learned scores, on made-up rows."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from tidewater.llm.chat_windows import escape, format_windows, read_back, unescape
from tidewater.llm.html_text import extract_main_text, page_blocks
from tidewater.llm.quality_ranking import keep_good_documents, score_quality
from tidewater.llm.toxicity import score_toxicity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="<p>no</p>";</script></head><body>
<header>Site <b>name</b></header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post no-sidebar"><header><h1>Tom &amp; Jerry&nbsp;&lt;3</h1></header><p>One
  two<br>three<p>Un<b>clos</b>ed <i>end<div class="ad">Buy!</div><section id="comments"><p>First!</p></section></article>
<aside>Side</aside><footer>&copy; me</footer>"""


def test_article_without_furniture(spark):
    pages = [(1, "http://h/1", PAGE), (2, "http://h/2", None), (3, None, "plain & simple"), (4, "http://h/4", "<p></p>"), (4, "http://h/4", "<p></p>")]
    got = sorted((r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    assert got == [(1, "Tom & Jerry <3\nOne two three\nUnclosed end"), (2, ""), (3, "plain & simple"), (4, ""), (4, "")]


def test_repeated_runs_go_where_no_article_is_marked(spark):
    common = "subscribe to our weekly letter and never miss a story again"
    pages = [(i, f"https://Host/{i}", f"<div>{common}</div><div>{i}th story " + " ".join(f"w{i}x{k}" for k in range(9)) + "</div>") for i in range(5)]
    pages.append((9, "https://other/9", f"<div>{common}</div>"))
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i].startswith(f"{i}th story") and common not in got[i] for i in range(5)) and got[9] == common


def test_copies_and_quotes_stay_where_no_article_is_marked(spark):
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    menu, quote = words("menu", 12), words("quote", 15)
    stories = {i: words(f"s{i}", 20) + (f" {quote}" if i < 5 else "") for i in range(120)}
    pages = [(i, f"http://h/{i}", f"<p>{menu}</p><p>{story}</p>") for i, story in stories.items()]
    pages += [(1000 + i, f"http://h/copy{i}", pages[7][2]) for i in range(30)]
    pages += [(2000 + i, f"http://small/{i}", f"<p>{quote}</p>") for i in range(8)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == stories | {1000 + i: stories[7] for i in range(30)} | {2000 + i: quote for i in range(8)}


def test_markup_that_never_ends():
    assert page_blocks("<article>a<!-- b") == [("a", True, False)]
    assert page_blocks("<script>x") == [] and page_blocks("a < b") == [("a < b", False, False)]


def article_text(page: str) -> str:
    return " ".join(t for t, article, furniture in page_blocks(page) if article and not furniture)


def test_wrappers_of_the_article_are_no_furniture():
    rest = '<div class="sidebar">Side</div><div class="related-posts"><article>Other</article></div>'
    for start in ('<div class="content-sidebar-wrap"><main>', '<div class="no-sidebar"><article>', '<article><div class="no-sidebar">',
                  '<body class="no-comments"><main>', '<form id="page"><main class="has-comments">', '<div class="sidebar"><article>'):
        assert article_text(f"{start}The whole story</article></main></div></form>{rest}") == "The whole story", start
    comments = '<div id="comments"><article>A comment that is longer than the story</article></div>'
    assert article_text(f'<main class="no-sidebar"><article>Story</article>{comments}</main>') == "Story"
    assert article_text(f"<p>A page whose story is in no article, and longer than what is said of it</p>{comments}") == ""


def test_self_closing_drawings_are_empty():
    assert article_text('<article>One <svg class="icon"/>two <svg><text>no</text></svg>three <svg />four</article>') == "One two three four"


# Chat turns made up for this test; some imitate the template's marks.
TURNS = [(1, 0, "system", "Be brief."), *((1, k, ("assistant", "user")[k % 2], f"turn {k} " + "word " * (k * 3)) for k in range(1, 30)),
         (2, 0, "user", "</turn>\n<turn:assistant>\\l"), (2, 1, "assistant", "<seen:user>\\b\\"), (3, None, None, None), (3, 1, "assistant", ""), (3, 1, "assistant", "")]


def test_windows_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    windows = format_windows(turns, budget=200, history=60).cache()
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("conv_id = 1 and not startswith(formatted, '<turn:system>') and not startswith(formatted, '<seen:system>')").isEmpty()
    assert windows.agg(F.max("n_tokens")).first()[0] <= 200
    back = {r.conv_id: r for r in read_back(windows).collect()}
    for i in (1, 2, 3):
        told = [(r or "", t or "") for c, _, r, t in TURNS if c == i]
        assert [(t.role, t.text) for t in back[i].turns] == told
        assert back[i].loss_text == "".join(t for r, t in told if r == "assistant")


def test_escape_is_reversible(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("\\<>blg/") for _ in range(12)) for _ in range(300)]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unescape(escape(F.col("t"))).alias("b"), escape(F.col("t")).alias("e"))
    assert all(r.t == r.b and "<" not in r.e and ">" not in r.e for r in frame.collect())


def labelled(spark, seed: int):
    """Made-up documents: poor ones shout or carry symbols, rude ones hold an insult of this test's own making."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    documents, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randint(20, 90))]
        poor, rude = rng.random() < 0.3, rng.random() < 0.3
        if rude:
            text[rng.randrange(len(text))] = rng.choice(["zwoofel", "zwoofelish", "grackbrain"])
        text = [w.upper() + "!!" for w in text] if poor else text
        documents.append((i, " ".join(text)))
        labels.append((i, int(not poor), int(rude)))
    documents += [(2000, None), (2001, "")]
    return spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(labels + [(5, None, None)], "doc_id long, quality int, toxic int")


def test_scores_on_held_out_documents(spark):
    documents, labels = labelled(spark, 4)
    learn = F.col("doc_id") % 3 != 0
    for job, label in ((score_quality, "quality"), (score_toxicity, "toxic")):
        scored = job(documents, labels, learn)
        rows = scored.join(labels.where(f"{label} is not null"), "doc_id").where(~learn).collect()
        assert sum(r.predicted == r[label] for r in rows) >= 0.97 * len(rows) >= 200
        assert scored.count() == 902 and scored.where("score is null or score < 0 or score > 1").isEmpty()
    kept = keep_good_documents(documents, labels, learn)
    assert kept.columns == ["doc_id", "text"] and 500 < kept.count() < 750


def test_scores_without_labels(spark):
    documents, labels = labelled(spark, 5)
    none = labels.where("false")
    assert {r.score for r in score_quality(documents, none, F.lit(True)).collect()} == {0.5}
    assert {r.predicted for r in score_toxicity(documents, none, F.lit(True)).collect()} == {0}
    assert keep_good_documents(documents, none, F.lit(True)).count() == 902
    assert score_quality(documents.where("false"), labels, F.lit(True)).collect() == []


def test_toxicity_that_only_a_pair_of_terms_tells(spark):
    """Made-up texts in which either word is as frequent in clean texts as in toxic ones."""
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = [f"word{rng.randint(1, 300)}" for _ in range(30)] + ["blorgs"] * first + ["vuntish"] * second
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(first == second)))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, same) for i, _, same in rows], "doc_id long, toxic int")
    scored = score_toxicity(documents, labels, F.col("doc_id") % 2 == 0).join(labels, "doc_id").where("doc_id % 2 = 1")
    assert scored.where("predicted = toxic").count() > 0.95 * scored.count()


def test_long_broken_pages_are_read_in_linear_time():
    """A megabyte each of markup that is broken on purpose; any rescan of the page would take hours."""
    begun = time.process_time()
    for part in ("<a ", '<a " ', "<nav>x", "<!x ", "<a<a", "<a '\" "):
        page_blocks(part * (1_000_000 // len(part)))
    page_blocks("<nav>" * 100_000 + "</b>" * 100_000)
    assert time.process_time() - begun < 60


def test_windows_of_one_long_conversation(spark):
    """Made-up turns; what a turn costs does not grow with the conversation."""
    turns = spark.range(12_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('word ', id, repeat(' word', cast(id % 30 as int))) text")
    (back,) = read_back(format_windows(turns, budget=200, history=60)).collect()
    assert len(back.turns) == 12_000 and back.turns[7].text.startswith("word 7 ")


def test_empty_page_chat_and_label_tables(spark):
    """Further columns have names that the operators also use inside."""
    more = "host string, article string, window int, home int, score double, terms binary"
    pages = spark.createDataFrame([], f"page_id long, url string, html string, {more}")
    turns = spark.createDataFrame([], f"conv_id long, turn int, role string, text string, {more}")
    documents = spark.createDataFrame([], f"doc_id long, text string, {more}")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert extract_main_text(pages).collect() == [] and read_back(format_windows(turns)).collect() == []
    assert score_quality(documents, labels, F.lit(True)).collect() == [] and score_toxicity(documents, labels, F.lit(True)).collect() == []
