"""Language identification, quality scores and main text, by held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from incidentlens.llm.language_id import fit_languages, predict_languages
from incidentlens.llm.main_text import fit, marginals, page_texts, parse, plant
from incidentlens.llm.page_layouts import labelled_pages
from incidentlens.llm.quality import TABLE_BITS, QualityModel, fit_quality, score_quality

SYLLABLES = {"x": ["ka", "to", "mi", "ren", "shi"], "y": ["ård", "løs", "gen", "fjel", "sk"]}


def made_up_text(pick: random.Random, lang: str) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(30))


def test_languages_of_unseen_texts(spark, docs):
    pick = random.Random(5)
    labelled = spark.createDataFrame([(k, made_up_text(pick, "xy"[k % 2]), "xy"[k % 2]) for k in range(60)] + [(99, "none", None)], "doc_id long, text string, lang string")
    unseen = docs(*((k, made_up_text(pick, "xy"[k % 2])) for k in range(20)), (20, None), (21, "123 !"), (22, ""))
    found = {r.doc_id: r.lang_pred for r in predict_languages(unseen, fit_languages(labelled)).collect()}
    assert found == {**{k: "xy"[k % 2] for k in range(20)}, 20: "und", 21: "und", 22: "und"}


def test_without_labels_every_language_is_undetermined(docs):
    table = docs((1, "some text"))
    assert predict_languages(table, fit_languages(table.where("false"))).first().lang_pred == "und"


def test_quality_of_unseen_texts(spark, docs):
    pick = random.Random(6)
    text = lambda good: made_up_text(pick, "x") if good else made_up_text(pick, "x").upper().replace(" ", "!! ")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)], "doc_id long, quality int")
    model = fit_quality(docs(*((k, text(k % 3 > 0)) for k in range(150))), labels)
    found = {r.doc_id: r.score for r in score_quality(docs(*((k, text(k % 2)) for k in range(20)), (20, None)), model).collect()}
    assert all((found[k] >= 0.3) == bool(k % 2) for k in range(20)) and 0 <= found[20] <= 1


def test_quality_does_not_depend_on_neighbouring_rows(docs):
    pick = random.Random(8)
    model = QualityModel(np.random.Generator(np.random.PCG64(1)).normal(0, 5, 1 << TABLE_BITS), 0.0)
    texts = [(k, made_up_text(pick, "xy"[k % 2])[: pick.choice([0, 1, 2, 5, 90])]) for k in range(60)]
    scores = lambda rows: {r.doc_id: round(r.score, 9) for r in score_quality(docs(*rows).coalesce(1), model).collect()}
    alone = {k: v for row in texts[:8] for k, v in scores([row]).items()}
    assert scores(texts) == scores(texts[::-1])
    assert {k: scores(texts)[k] for k in alone} == alone


def test_main_text_of_unseen_pages():
    model = fit(labelled_pages())
    trees = [parse(page) for page in labelled_pages(100, seed=9)]
    forest = plant(trees)
    chance = marginals(forest, model)[0][:, 1]
    nodes = [start + node for tree, start in zip(trees, forest.starts) for node, _ in tree.blocks]
    assert sum((chance[k] >= 0.5) == forest.labels[k] for k in nodes) >= 0.97 * len(nodes)
    page = (
        "<body><nav><a href=/>Home</a></nav><!-- <p>no</p> --><script>'<p>no</p>'</script><article><h1>A &amp; B</h1><p>One\n two &lt;three&gt;<br>four"
        "<p>Second <a href=x>link</a> here.</p></article><div class=ad>Buy now</div><form><label>Mail</label></form><footer>&copy; us</footer>"
    )
    assert page_texts([page, ""], model) == ["A & B\nOne two <three> four\nSecond link here.", ""]


def test_main_text_without_an_article_element():
    story = "".join(f"<p>{'A long paragraph of a story, with a good many words in it. ' * 4}{k}</p>" for k in range(3))
    menu = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>About us</a></li></ul>"
    layouts = ["{}", "<div>{}</div>", "<main>{}</main>", "<div class='lede'>{}</div>", menu + "{}<footer>Us</footer>", f"<table><tr><td>{menu}</td><td>{{}}</td></tr></table>"]
    for text in page_texts([f"<html><body>{x.format(story)}</body></html>" for x in layouts], fit(labelled_pages())):
        assert [line[-1] for line in text.split("\n")] == ["0", "1", "2"]
