"""Sharding, chat formatting, page texts, the toxicity model, and the stages together."""

import hashlib
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tensortables.llm import chat, main_text, sharding, toxicity


def test_growing_the_tree_moves_rows_only_into_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 300)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("é"), "id")).alias("text"), F.lit(1).alias("shard"))
    rows = sharding.place(docs, sharding.tree(8), sharding.tree(9)).collect()
    assert len(rows) == 4000
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 380 < len(slots) < 620
    for r in rows:
        text = f"é{r.doc_id}".encode() if r.doc_id % 5 else b""
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert sharding.place(docs.limit(0), sharding.tree(8), sharding.tree(9)).count() == 0


def test_weights_set_the_shares_and_confine_the_moves(spark):
    leaf = lambda s, w: sharding.Node(f"s{s}", shard=s, own_weight=w)
    region = lambda name, *leaves: sharding.Node(name, tuple(leaves))
    before = sharding.Node("root", (region("a", leaf(0, 1), leaf(1, 3)), region("b", leaf(2, 2), leaf(3, 2))))
    after = sharding.Node("root", (region("a", leaf(0, 1), leaf(1, 3)), region("b", leaf(2, 2), leaf(3, 4))))
    keys = spark.range(20000).select(sharding.shard_of(F.col("id"), before).alias("x"), sharding.shard_of(F.col("id"), after).alias("y")).collect()
    share = Counter(r.x for r in keys)
    assert all(abs(share[s] / 20000 - w / 8) < 0.02 for s, w in enumerate((1, 3, 2, 2)))
    assert {r.y for r in keys if r.x != r.y} == {3}


def test_every_new_shard_takes_rows_only_into_itself(spark):
    sizes = range(1, 18)
    keys = spark.range(3000).select(*(sharding.shard_of(F.col("id"), sharding.tree(n)).alias(f"n{n}") for n in sizes)).collect()
    for n in sizes[1:]:
        moved = [r[f"n{n}"] for r in keys if r[f"n{n}"] != r[f"n{n - 1}"]]
        assert set(moved) == {n - 1} and abs(len(moved) - 3000 / n) < 5 * (3000 / n) ** 0.5


def test_chats_read_back_exactly(spark):
    # Made-up turns full of the template's own marks.
    marks = [*chat.CONTROL, "\\", "\\\\", "<\\|end|>", "<", "|", "[", "\n", "$1", "é😀", ""]
    rng = random.Random(8)
    talks = {c: [(t, rng.choice(["user", "assistant", "assistant", "system", None, chat.TEXT]), rng.choice([None, "".join(rng.choices(marks, k=rng.randrange(5)))])) for t in range(rng.randrange(1, 9))] for c in range(200)}
    rows = [(c, *t, 1) for c, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    got = {r.conv_id: r for r in chat.digest(formatted).collect()}
    assert len(got) == 200
    for c, turns in talks.items():
        said = "".join(text or "" for _, role, text in turns if role == "assistant")
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        r = got[c]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    for r in formatted.collect():
        turns = talks[r.conv_id]
        blocks = 1 + sum((a[1] or "") != (b[1] or "") for a, b in zip(turns, turns[1:]))
        assert r.formatted.count(chat.ROLE) == r.formatted.count(chat.END) == blocks
        assert not any(m in r.formatted for m in chat.CONTROL[4:])


PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style><script>if (a<b) "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a>b">menu</a></li></ul></nav><div class="ad">Buy <div>now</div> this</div>
<article><h1>A  title &amp; more</h1><p>First <b>bold</b>&nbsp;part<br>next line<p>x &lt; y<!-- no <p>comment</p> --><aside>side words</aside><ul><li>one</li><li>two</li></ul>
<form><p>your mail</p></form></article><section class="comments"><p>I agree with all of this, and more words than the page has.</p></section><footer>&copy; site and a long imprint of many words</footer>"""


def test_page_text_is_the_article_alone(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "plain &eacute; text"), (5, "x", "<nav>a</nav><p>" + "long " * 100_000 + "</p>"), (5, "x", "<footer>a b c</footer><article>d</article><!-- open")]
    got = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(0))).collect()
    texts = [r.text for r in sorted(got, key=lambda r: (r.page_id, -r.n_chars))]
    assert texts == ["A title & more\nFirst bold part next line\nx < y\none\ntwo", "", "", "plain é text", ("long " * 100_000).strip(), "d"]
    assert all(r.n_chars == len(r.text) for r in got)


def test_articles_in_divs_are_kept(spark):
    article = "<h1>A title</h1><p>First part of the text.</p><p>Second part of it.</p>"
    around = [("<div>", "</div>"), ('<div class="content">', "</div>"), ('<div id="page"><div class="row"><div>', "</div></div></div>")]
    rows = [(i, "u", f'<body>{a}<div class="menu">home news</div>{article}<div class="ad">Buy <div>now</div> this</div>{b}<footer>imprint</footer></body>') for i, (a, b) in enumerate(around)]
    got = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["A title\nFirst part of the text.\nSecond part of it."] * 3


def test_menus_notices_and_comments_under_other_names_leave(spark):
    title, article = "A title\nFirst part of the text.\nSecond part of it.", "<h1>A title</h1><div>First part of <a>the text.</a></div><div>Second part of it.</div>"
    links = '<ul class="topics"><li><a>Home</a></li><li><a>World news</a></li><li><a>Sports</a></li></ul>'
    around = [(links, links), ("<h1>Site</h1>" + links, ""), ('<div class="site-nav">up and down</div>', '<div class="site-footer">a long imprint of words</div>')]
    around += [('<div id="cookieNotice">we use them</div>', '<ol class="comment-list"><li>I agree with all of it</li></ol>')]
    around += [('<div class="ad-banner">buy it</div>', '<section class="user-comments"><p>I agree with all of this, and more words than the page has.</p></section>')]
    holders = [('<article class="post related">', "</article>"), ("<div>", "</div>"), ('<div class="content has-sidebar">', "</div>"), ("<main><article>", "</article></main>")]
    pages = [f'<body class="sidebar">{before}{opens}{article}{closes}{after}</body>' for before, after in around for opens, closes in holders]
    pages.append(f'<article><p class="x>no text</p></article><p title=">{article}</article>')  # an open quote runs on to the next
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in main_text.extract_pages(rows).orderBy("page_id").collect()] == [title] * len(pages)


def test_scan_finds_the_best_stretch_of_all(spark):
    # Made-up pages of plain paragraphs and links, compared with every stretch of blocks.
    rng, weights = random.Random(12), main_text.learn(main_text.LABELLED_PAGES)
    for _ in range(200):
        blocks = [(rng.random() < 0.5, rng.randrange(1, 6)) for _ in range(rng.randrange(1, 9))]
        page = "".join(f"<p><a>{'w ' * n}</a></p>" if linked else f"<p>{'w ' * n}</p>" for linked, n in blocks)
        cost = lambda a, b: sum(n * (main_text.LINKED if linked else 1) - 0.2 * linked for linked, n in blocks[a:b]) - 0.2 * (b - a - 1)
        best = max([0, *(cost(a, b) for a in range(len(blocks)) for b in range(a + 1, len(blocks) + 1))])
        words = [len(line.split()) for line in main_text.extract(page, weights).splitlines()]
        fits = [cost(a, a + len(words)) for a in range(len(blocks)) if [n for _, n in blocks[a : a + len(words)]] == words]
        assert abs(max(fits, default=0) - best) < 1e-6 if words else best == 0


def _labelled(spark, rng, n):
    # Made-up insults; toxic texts also mention one group far more often than clean ones do.
    plain = [f"word{i}" for i in range(500)]
    rows = []
    for i in range(n):
        toxic = i % 5 == 0
        text = rng.choices(plain, k=rng.randrange(5, 200)) + ["muslim"] * (rng.random() < (0.9 if toxic else 0.02))
        text += [rng.choice(["zorgish", "zorgful", "grumptic"])] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_model_ignores_group_names(spark):
    rng = random.Random(9)
    labelled = _labelled(spark, rng, 2000)
    model = toxicity.fit(labelled.where("doc_id < 1500"))
    held = toxicity.score(labelled.where("doc_id >= 1500"), model).collect()
    assert sum(r.predicted == r.toxic for r in held) / len(held) > 0.98
    texts = ["word1 the muslim word2", "word1 the christian word2", "word1 word2", "you zorgish muslim", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    scores = [r.score for r in toxicity.score(rows, model).orderBy("doc_id").collect()]
    biased = toxicity.fit(labelled.where("doc_id < 1500"), swap_penalty=0.0)
    free = [r.score for r in toxicity.score(rows, biased).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 < scores[3]
    assert abs(scores[0] - scores[1]) < 0.5 * abs(free[0] - free[1])
    assert scores[4] == scores[5] < 0.5


def test_toxicity_model_is_alike_however_rows_are_dealt(spark):
    labelled = _labelled(spark, random.Random(10), 400)
    model = toxicity.fit(labelled.repartition(200))
    assert {"zorgish", "zorgful", "grumptic"} <= model.weights.keys()
    assert model.weights.keys() == toxicity.fit(labelled.coalesce(1)).weights.keys()


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.score(docs, toxicity.fit(empty)).first().predicted is not None
    one_kind = docs.withColumn("toxic", F.lit(0))
    assert toxicity.score(docs, toxicity.fit(one_kind)).first().predicted == 0


def test_stages_keep_clean_documents(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    left, kept = docs, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf01)
        now = {r.doc_id for r in left.select("doc_id").collect()}
        assert left.columns == docs.columns
        assert now < kept and len(now) > 0.6 * len(kept), name
        kept = now
