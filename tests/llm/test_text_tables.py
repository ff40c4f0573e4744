"""Piece tokens, benchmark leaks, repeated passages, page text and vector search on small tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import sentencepiece

from regimelens.llm import decontaminate, passages, pieces, rendering, topk
from regimelens.llm.wordtable import Words


def sentence(rng, n=9):
    return " ".join("".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(n)).capitalize() + "."


def test_ids_equal_the_piece_models_own():
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(8)
    texts = ["", " ", "   a", "a" + " " * 37 + "b  ", "\n\t\0", "日本 語😀", "MERCHANTABILITY " + "=" * 50, "a" * 5000]
    texts += ["".join(rng.choice("ab eéß\n.T1 日") for _ in range(60)) for _ in range(500)]
    texts += [open(os.path.join(os.path.dirname(__file__), f), encoding="utf-8").read()
              for f in sorted(os.listdir(os.path.dirname(__file__))) if f.endswith(".py")]
    ids, ends = pieces.Encoder(pieces.Pieces.load(pieces.default_model())).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends, strict=False)] == model.encode(texts)


def test_round_trip(spark):
    vocabulary = pieces.Pieces.load(pieces.default_model())
    rows = [(1, "Some  text\nhere é"), (1, "Some  text\nhere é"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pieces.tokenized(docs, vocabulary).collect()
    assert [r.lossless for r in found] == [True] * 4 and sorted(r.n_tokens == 0 for r in found) == [False, False, True, True]
    back = docs.select(pieces.decode(vocabulary)(pieces.encode(vocabulary)(docs.text)).alias("t")).collect()
    assert [r.t for r in back] == [t or "" for _, t in rows]


def test_reworded_figures_are_leaks(spark):
    rng = random.Random(9)
    item = "A train leaves the old town with 12 coaches and 12 drivers for a trip of 340 km across the plain."
    changed = item.replace("12", "7").replace("340", "95")
    broken = item.replace("12 coaches", "7 coaches").replace("340", "95")
    filler = " ".join(sentence(rng) for _ in range(10))
    texts = {1: f"{filler} {item} {filler}", 2: f"{filler}\n{changed.upper()}", 3: filler, 4: None, 5: "",
             6: f"{filler} coaches and 12 drivers {filler}", 7: f"{broken[24:62]} {filler}"}
    docs = spark.createDataFrame([*texts.items(), (None, item), (1, texts[1])], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, "the old town"), (None, item), (12, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()} == {(1, 10), (2, 10)}
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_short_questions_are_found_word_for_word(spark):
    items = {1: "Which planet is closest to the sun", 2: "Compute 12 + 35 + 48 + 7", 3: "Which box holds 12 red balls"}
    texts = {10: f"Question: {items[1]}?", 11: f"Now {items[2].lower()} = ?", 12: "He asked: \"Which box holds 7 red balls?\"",
             13: "Compute 12 + 35 + 48 + 9", 14: "The planet that is closest to the sun"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (11, 2), (12, 3)}


def test_only_the_first_copy_of_a_passage_stays(spark):
    rng = random.Random(10)
    passage = " ".join(sentence(rng) for _ in range(8))
    own = {i: [" ".join(sentence(rng) for _ in range(6)) for _ in range(2)] for i in range(1, 6)}
    texts = {i: f"{a} {passage} {b}" for i, (a, b) in own.items()}
    texts |= {6: " ".join(sentence(rng) for _ in range(12)), 7: texts[1], 8: None, 9: "", 10: "Short."}
    docs = spark.createDataFrame([*texts.items(), (None, texts[1])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert found[1] == texts[1] and found[None] == texts[1] and found[6] == texts[6]
    assert (found[7], found[8], found[9], found[10]) == ("", "", "", "Short.")
    for i in range(2, 6):
        left = set(found[i].split()) & (set(passage.split()) - set(" ".join(own[i]).split()))
        # Words at the border may share a cut with the text around the passage.
        assert len(left) <= 20 and len(found[i]) >= 0.95 * len(" ".join(own[i])) - 20


def test_copies_go_with_their_last_sentences(spark):
    rng = random.Random(12)
    passage = " ".join(sentence(rng, n) for n in (12, 10, 5, 3))
    around = [" ".join(sentence(rng) for _ in range(4)) for _ in range(2)]
    texts = {1: passage, 2: passage, 3: f"{around[0]} {passage} {around[1]}", 4: "Too short.", 5: "Too short.",
             6: sentence(rng, 3), 7: f"Too short. {around[1][:20]}"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert found == texts | {2: "", 3: f"{around[0]} {around[1]}", 5: ""}


def test_repeats_equal_a_loop_over_all_runs(spark, monkeypatch):
    rng = random.Random(14)
    pool = [sentence(rng, rng.randint(2, 14)) for _ in range(25)]
    rows = [(rng.randint(1, 60), " ".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for _ in range(120)]
    rows += rows[:3] + [(61, pool[0]), (62, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    places = [tuple(r) for r in passages.runs(docs).distinct().collect()]
    first = {}
    for h, *place in places:
        first[h] = min(first.get(h, place), place)
    expected = {tuple(place) for h, *place in places if place != first[h]}
    for often in (1, 5, 10 ** 6):
        monkeypatch.setattr(passages, "OFTEN", often)
        assert {tuple(r) for r in passages.repeated_runs(docs).collect()} == expected


def characters(rng, alphabet, n):
    return "".join(chr(rng.choice(alphabet)) for _ in range(n))


def test_passages_and_questions_without_spaces_are_found(spark):
    rng = random.Random(21)
    for alphabet, stop in ((range(0x4E00, 0x5400), "。"), (range(0x3042, 0x3090), "？"), (range(0xE01, 0xE2F), " ")):
        item = characters(rng, alphabet, 36)
        passage, *around = ("".join(characters(rng, alphabet, 30) + stop for _ in range(8)) for _ in range(4))
        texts = {1: around[0] + passage, 2: around[1] + passage + around[2], 3: around[0][:60] + item + around[1][:60]}
        docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
        found = {r.doc_id: r.text for r in passages.without_repeats(docs.where("doc_id < 3")).collect()}
        assert found == {1: texts[1], 2: around[1] + around[2]}
        items = spark.createDataFrame([(7, item), (8, characters(rng, alphabet, 36))], "item_id long, text string")
        assert [(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()] == [(3, 7)]


def test_words_of_mixed_scripts():
    texts = ["don\u2019t \u201cstop\u201d \u00abici\u00bb", "dont stop ici", "\u4f7f\u7528Python 3\u4e2a", "\u4e2a", "", "\U0001f600 x", "\u00e9t\u00e9"]
    words = Words.of(texts)
    found = [[t.encode()[a:b].decode() for a, b in zip(words.start[i:j], words.end[i:j], strict=True)]
             for t, i, j in zip(texts, words.bounds[:-1], words.bounds[1:], strict=True)]
    assert words.hash[:3].tolist() == words.hash[3:6].tolist()
    assert found[1] == ["dont", "stop", "ici"] and {"Python", "3"} <= set(found[2]) and "".join(found[2]) == texts[2].replace(" ", "")
    assert found[3:] == [["\u4e2a"], [], ["\U0001f600", "x"], ["\u00e9t\u00e9"]]


def test_texts_under_one_id_are_kept_apart(spark):
    rng = random.Random(15)
    shared, own = (" ".join(sentence(rng) for _ in range(6)) for _ in range(2))
    alone = " ".join(sentence(rng) for _ in range(6))
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, own), (3, own), (3, own), (4, alone), (4, alone)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in passages.without_repeats(docs).collect())
    assert found == sorted([(1, shared), (2, ""), (2, own), (3, ""), (3, ""), (4, alone), (4, alone)])


def test_page_layout(spark):
    page = """<html><head><title>no</title></head><body><h1>Top &amp; more</h1><p>one<p>two <b>bo</b>ld<br>next
      <ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul><table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>after
      <div hidden>no<p>no</div><script>if (a<b) "</p>"</script>end <!-- no --> 1 < 2"""
    expected = ("Top & more\n\none\n\ntwo bold\nnext\n\n- a\n- b\n  1. x\n  2. y\n- c\n\n"
                "Name       Qty\napple pie  3\n\nafter end 1 < 2")
    assert rendering.rendered(page) == expected
    for odd in ("", "<", "<a \"" * 9000, "<!--" * 9000, "</p></td>", "<div>" * 9000 + "x", "<td>x<tr><li>y</table>"):
        rendering.rendered(odd)
    pages = spark.createDataFrame([(1, page, "x"), (1, page, "x"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(r.text for r in rendering.visible_text(pages).collect()) == ["", expected, expected]


def test_drawings_formulas_and_fields_are_shown():
    for page, expected in {
        "a <svg width=9><title>no</title><defs><text>no</text></defs><path d='x'/><text>Pump</text><text>Tank</text></svg> b":
            "a\nPump\nTank\nb",
        "so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math>, then": "so x = 1 2 , then",
        "a<textarea name=t>1 &lt; 2 <b>\nend</textarea>b": "a\n1 < 2 <b>\nend\nb",
        "a <svg class='i'/> b <math/> c <svg viewBox=\"0 0\" /> d <svg width=10/>e</svg> f": "a b c d e f",
        "<a title='The hidden valley'>x</a> <a title='display: none'>y</a> <p class=hidden>z": "x y\n\nz",
        "a<i hidden>no</i><i HIDDEN=''>no</i><i style='color:red; Display : none'>no</i><i style=visibility:hidden>no</i>b": "ab",
    }.items():
        assert rendering.rendered(page) == expected, page


def test_cells_stay_in_their_columns():
    for page, expected in {
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f</table>": "a  b  c\n   d  e\nf",
        "<table><tr><td>a</div></li></b><td>b</p></section><td>c<tr><td>dd<td>e</table>z": "a   b  c\ndd  e\n\nz",
        "<div><table><tr><td>a</div><td>b</table>c</div>d": "a  b\n\nc\nd",
        "<table><tr><td>" + "<b>" * 90 + "w<td>" + "<i>" * 90 + "x<tr><td>y<td>z</table>": "w  x\ny  z",
        "<table><tr><td colspan=400>a<td>b<tr><td>c<td>d</table>": "a     b\nc  d",
        "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
        "<table><tr><td>" + "n" * 50 + "<td>b<td>c<tr><td>d<td>e<td>f</table>":
            "n" * 50 + "  b  c\nd" + " " * 41 + "e  f",
        "<table><tr><td>a<td><table><tr><td rowspan=2>p<td>q<tr><td>r</table><td>c</table>": "a  p  q  c\n      r",
    }.items():
        assert rendering.rendered(page) == expected, page
    steps = "".join(f"<tr><td rowspan=99999999999 colspan=99999999999>{i}" for i in range(40))
    assert len(rendering.rendered(f"<table>{steps}</table>").split("\n")) == 40


def test_search_matches_all_products(spark, monkeypatch):
    for name, value in (("SHARD", 200), ("BLOCK", 8), ("STRIDE", 32)):
        monkeypatch.setattr(topk, name, value)
    rng = np.random.default_rng(11)
    data = np.round(rng.normal(size=(900, 6)), 1)
    data[100:140] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 6), (2300, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score)
             for r in topk.nearest(vectors, vectors.vec_id % 50 == 0, k=7).collect()}
    whole = np.floor(data * 1024).astype(int)
    expected = {}
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        expected |= {(q, n): (i, scores[i]) for n, i in enumerate(best, 1)}
    assert found == expected


def test_scores_of_large_components_are_exact(spark):
    rng = random.Random(18)
    data = {i: [rng.uniform(-1e6, 1e6) for _ in range(9)] for i in range(80)}
    vectors = spark.createDataFrame([*data.items()], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in data.items()}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.nearest(vectors, vectors.vec_id % 40 == 0).collect()}
    for q in (0, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        assert [found[q, n] for n in range(1, 11)] == [(i, -s) for s, i in scores[:10]]
