"""Copied passages, boilerplate lines and benchmark passages on small made-up documents."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fitforge.llm import leaks
from fitforge.llm.leaks import benchmark_passages
from fitforge.llm.lines import drop_boilerplate, html_lines
from fitforge.llm.passages import drop_copied_passages
from tests.llm.brute import edited, made_up_words


def without_copies(rows):
    """Plain version: a word goes if a 20-word window over it starts earlier elsewhere."""
    first, parsed = {}, [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in parsed:
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            first[window] = min(first.get(window, (i, at)), (i, at))
    for i, words in parsed:
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            if first[tuple(words[at : at + 20])] < (i, at):
                keep[at : at + 20] = [False] * 20
        yield i, len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode()


def test_copied_passages(spark):
    passage, base = made_up_words(1, 60), made_up_words(2, 300)
    rows = [(i, " ".join(made_up_words(100 + i, 40) + passage[i % 30 :] + made_up_words(200 + i, 15))) for i in range(40)]
    rows += [(100 + i, "\n".join(edited(base, i, 4))) for i in range(30)]
    rows += [(200, "de " * 500), (201, None), (202, ""), (203, " \t"), (204, " ".join(passage[:19])), (205, " ".join(made_up_words(7, 30_000)))]
    rows += [(206, rows[0][1]), (206, rows[0][1]), (-5, " ".join(passage))]
    out = drop_copied_passages(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, version int"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(without_copies(rows))
    unnamed = drop_copied_passages(spark.createDataFrame([(None, rows[0][1]), (1, rows[0][1])], "doc_id long, text string"))
    assert [r.n_removed for r in unnamed.collect()] == [0, 0]
    assert drop_copied_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_are_judged_by_site(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["big"] * 20 + ["small", "tiny", None]), "\n".join(rng.choice(["menu", "foot", "", "x", f"own {i}"]) for _ in range(rng.randrange(5)))) for i in range(150)]
    rows += [(1000 + i, "rare", f"text {i}\n" + "menu\n" * (i < 2)) for i in range(40)]  # on a twentieth of the site's pages
    rows += [(2000, "one", "menu\nmenu"), (2001, "big", None), (2002, "copies", "a\nb"), (2003, "copies", "a\nb")]
    pages, on = Counter(site for _, site, _ in rows), Counter((site, line) for _, site, text in rows for line in set((text or "").split("\n")))
    gone = lambda site, line: line != "" and on[site, line] > max(1, 0.1 * pages[site])
    table = spark.createDataFrame(rows, "page_id long, site string, text string").withColumns({c: F.lit("mine") for c in ("lines", "kept_lines", "n_removed", "total")})
    judged = {spare: drop_boilerplate(table, F.col("site"), F.split("text", "\n"), spare_copies=spare) for spare in (False, True)}
    out, spared = ({r.page_id: r for r in rows.collect()} for rows in judged.values())
    assert len(out) == len(rows) and judged[True].columns == ["page_id", "site", "text", "lines", "total", "kept_lines", "n_lines", "n_removed"]
    for page, site, text in rows:
        lines = None if text is None else text.split("\n")
        kept = lines and [line for line in lines if not gone(site, line)]
        assert (out[page].kept_lines, out[page].n_removed) == (kept, len(lines or []) - len(kept or []))
        assert spared[page].kept_lines == (kept if any(kept or []) else lines)
    assert out[2002].kept_lines == [] and drop_boilerplate(table.limit(0), F.col("site"), F.split("text", "\n")).count() == 0


def test_visible_lines_of_a_page(spark):
    html = "<html><head><title>t</title></head><body><!-- x --><p>One <b>two</b></p><script>no()</script><li>three<br>four</body>"
    assert spark.createDataFrame([(html,)], "html string").select(html_lines(F.col("html"))).first()[0] == ["One two", "three", "four"]


def test_benchmark_passages(spark):
    items = [(i, " ".join(made_up_words(i, 12 + 4 * i))) for i in range(10)] + [(50, "too short"), (51, None)]
    docs = [(i, " ".join([*made_up_words(60 + i, 50), items[i][1].upper(), *made_up_words(80 + i, 50)])) for i in range(10)]
    words = items[9][1].split()
    docs += [(20, " ".join(["other", *words[1:]])), (21, " ".join(words[:20])), (22, None), (23, ""), (24, " ".join(made_up_words(5000, 3000))), (0, "x")]
    out = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id, r.start_word): r.similarity for r in out.collect()}
    assert found.keys() == {(i, i, 50) for i in range(10)} | {(20, 9, 0)}
    assert 0.75 <= found[20, 9, 0] < 1 == found[3, 3, 50]
    assert benchmark_passages(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_benchmark_passages_cut_at_the_edges(spark):
    item, long = made_up_words(1, 50), made_up_words(2, 60)
    texts = {
        0: made_up_words(10, 60) + item[:-1],
        1: item[1:] + made_up_words(11, 60),
        2: made_up_words(12, 60) + item[:-5],
        3: item[5:] + made_up_words(13, 60),
        4: item[:-1],
        5: item[3:-3],
        6: made_up_words(14, 60) + item[:-20],
        7: item[:20],
    }
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.start_word, r.n_words, round(r.similarity, 3)) for r in benchmark_passages(docs, items).collect()}
    assert found == {
        0: (1, 59, 50, 0.957),
        1: (1, 0, 50, 0.957),
        2: (1, 55, 50, 0.804),
        3: (1, 0, 50, 0.804),
        4: (1, 0, 49, 0.978),
        5: (1, 0, 44, 0.87),
    }


def test_recall_of_edited_benchmark_items(spark, monkeypatch):
    """Fingerprints may lie outside the searched radius for windows that are only just similar; few do."""
    monkeypatch.setattr(leaks, "BROADCAST_ROWS", 300)  # several passes
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    items = {i: made_up_words(i, 40 + 5 * i) for i in range(12)}
    docs = {100 * i + edits: edited(items[i], 50 * i + edits, edits % 4) for i in items for edits in range(40)}
    similar = set()
    for doc, words in docs.items():
        a, b = shingles(words), shingles(items[doc // 100])
        if (a & b).total() >= 0.75 * (a | b).total():
            similar.add((doc, doc // 100))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert found <= similar and len(found) >= 0.98 * len(similar) > 300
