"""Main text of pages and formatted reply trees, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from docsift.llm.main_text import extract_main_text, main_text
from docsift.llm.reply_trees import (best_paths, escape, format_reply_trees, read_loss_text, read_turns,
                                     turns_as_trees, unescape)

BODY = "<p>One long sentence, with a <a href=x>link</a> and an &amp; in it.</p><p>Short.</p><h2>Next</h2><p>More, and more text here.</p>"
TEXT = "One long sentence, with a link and an & in it.\nShort.\nNext\nMore, and more text here."


@pytest.mark.parametrize("page", [
    f"<body><nav><a href=a>Home</a></nav><article>{BODY}</article><footer>&copy; us</footer>",
    f"<body><div class='top-menu'><ul><li>Home</ul></div><main>{BODY}</main><aside>Ad, ad.</aside></body>",
    f"<div id=sidebar><p>Links, all over the place.</p></div><div class=post-content>{BODY}</div>"
    "<section class=comments><article><p>A reader, who says something long and quite angry.</p></article></section>",
    f"<header><p>Our site, since 1999.</p></header><article>{BODY}<form><label>Mail</label></form></article>"
    "<div class='cookie-notice'><p>We use cookies, as all do.</p></div><script>var a = '<p>no</p>';</script>",
])
def test_only_the_article_is_kept(page):
    assert main_text(page) == TEXT


def test_content_beside_the_largest_container_is_kept():
    lead, end = "What the story is about, in one sentence.", "Where it ended, and when."
    body = [f"Sentence {i} of the story, with some more words, as stories have." for i in range(8)]
    page = (f"<body><div class=lead><p>{lead}</p></div><div class=body>{''.join(f'<p>{p}</p>' for p in body)}</div>"
            f"<div class=last><h2>End</h2><p>{end}</p></div><div class=tools><span>Print</span></div></body>")
    assert main_text(page) == "\n".join([lead, *body, "End", end])


@pytest.mark.parametrize("part, lines", [
    ("<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>", ["First source", "Second source"]),
    ("<p title=Bob's>Tall tale</p><p>Bob's end</p>", ["Tall tale", "Bob's end"]), ('<p>See <img alt=5"> here</p>', ["See here"]),
    ("<section class=related-work><p>Earlier studies.</p></section>", ["Earlier studies."]),
    ("<section class=share-price><p>It rose.</p></section>", ["It rose."]), ("<section id=menu><p>Soup.</p></section>", ["Soup."]),
    ("<p>super<wbr>cali</p>", ["supercali"]),
    ("<div class=share-buttons>Tweet</div><section id=comments><p>Nice!</p></section><div class=related-posts><a href=1>More</a></div>", [])])
def test_parts_of_an_article(part, lines):
    page = f"<nav><a href=/>Home</a></nav><article>{BODY}{part}</article><footer>us</footer>"
    assert main_text(page).split("\n") == TEXT.split("\n") + lines


def test_an_article_that_is_one_link():
    assert main_text("<nav>menu</nav><article><p><a href=x>Only a link</a></p></article>") == "Only a link"


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<article><p>a\n\t b<p>c", "x"), (3, "<article><p>a\n\t b<p>c", "x"), (None, "<nav>n</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted(((r.id or 0, r.text) for r in extract_main_text(pages).collect()))
    assert found == [(0, ""), (1, ""), (2, ""), (3, "a b\nc"), (3, "a b\nc")]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert main_text("<p>" + "word, " * 100_000) == ("word, " * 100_000).strip()


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>", "<\\|x", "<\\\\</s>", "[\\INST]", "plain < | [", ""])
def test_escape_is_reversible(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(escape("t").alias("e"), unescape(escape(F.col("t"))).alias("u")).first()
    assert row.u == text
    assert not any(mark in row.e for mark in ("<|", "</s>", "[INST]", "[/INST]"))


# A made-up tree: 1 answers nothing, 2 and 3 answer 1, 4 answers 3; 8 and 9 answer each other.
NODES = [("t", 1, None, "user", "q <|end|>\n", 1.0), ("t", 2, 1, "assistant", "a", 0.9), ("t", 3, 1, "assistant", None, 0.2),
         ("t", 4, 3, "user", "more", 0.1), ("t", 8, 9, "user", "x", 5.0), ("t", 9, 8, "user", "y", 5.0), ("u", 1, 7, None, "alone", None)]


def test_best_branches_and_loss(spark):
    nodes = spark.createDataFrame(NODES, "tree string, node long, parent long, role string, text string, score double")
    paths = {}
    for row in sorted(best_paths(nodes, 2).collect(), key=lambda r: r.depth):
        paths.setdefault((row.tree, row.branch), []).append(row.node)
    assert paths == {("t", 1): [1, 2], ("t", 2): [1, 3, 4], ("u", 1): [1]}
    out = format_reply_trees(nodes, 2).select("tree", "branch", read_turns(F.col("formatted")).alias("turns"),
                                              read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    got = {(r.tree, r.branch): ([tuple(t) for t in r.turns], r.loss) for r in out.collect()}
    assert got == {("t", 1): ([("user", "q <|end|>\n"), ("assistant", "a")], "a"),
                   ("t", 2): ([("user", "q <|end|>\n"), ("assistant", ""), ("user", "more")], ""), ("u", 1): ([("", "alone")], "")}


def test_plans_stay_small_for_long_chats(spark):
    turns = spark.range(1000).selectExpr("1 as conv_id", "id as turn", "'user' as role", "'x' as text")
    paths = best_paths(turns_as_trees(turns))
    assert paths.count() == 1000
    assert paths._jdf.queryExecution().optimizedPlan().toString().count("Join") <= 1


def test_paths_equal_a_walk_up_the_tree(spark):
    # Made-up trees: each message answers a random earlier one.
    rng, rows = random.Random(2), []
    for tree in range(6):
        rows += [(tree, node, rng.randrange(node) if node else None, "user", str(node), rng.random()) for node in range(40)]
    held = {(r[0], r[1]): r for r in rows}
    wanted = {}
    for tree in range(6):
        walks = []
        for leaf in set(range(40)) - {r[2] for r in rows if r[0] == tree}:
            walk = [leaf]
            while (up := held[tree, walk[-1]][2]) is not None:
                walk.append(up)
            walks.append((-sum(held[tree, node][5] for node in walk) / len(walk), walk[::-1]))
        wanted.update({(tree, i): walk for i, (_, walk) in enumerate(sorted(walks)[:3], 1)})
    nodes = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {}
    for row in sorted(best_paths(nodes, 3).collect(), key=lambda r: r.depth):
        found.setdefault((row.tree, row.branch), []).append(row.node)
    assert found == wanted


def test_long_chain_and_no_rows(spark):
    turns = spark.range(300).selectExpr("1 as conv_id", "id as turn", "'user' as role", "cast(id as string) as text")
    row = format_reply_trees(turns_as_trees(turns)).select(read_turns(F.col("formatted")).text.alias("t")).first()
    assert row.t == [str(i) for i in range(300)]
    assert format_reply_trees(turns_as_trees(turns.limit(0))).count() == 0
