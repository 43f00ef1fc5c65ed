"""Names in texts and answers about people, against plain searches over the same pages."""

import re

import numpy as np
import pytest

from docfacts import jobs
from docfacts.operators.names import names_in_texts
from docfacts.plans import people
from docfacts.sources.tables import Tables


def _tokens(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def _places(name, text):
    return sum(text[i:i + len(name)] == name for i in range(len(text) - len(name) + 1))


def test_names_of_any_length_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    texts = [(i, " ".join(rng.choice(["a", "b", "é"], n))) for i, n in enumerate([0, 1, 2, 3, 5, 40, 300])] + [(7, None)]
    names = sorted({" ".join(rng.choice(["a", "b", "é"], n)) for n in [1, 2, 3, 4, 5, 6, 7, 8] * 6} | {"a a a a a a a"})
    expected = {(i, name, n) for i, text in texts for name in names if (n := _places(name.split(), _tokens(text)))}
    found = names_in_texts(spark.createDataFrame(texts, "id long, text string"), "id", "text",
                           spark.createDataFrame([(n,) for n in names * 2] + [(None,)], "name string")).collect()
    assert {(r.id, r.name, r.mentions) for r in found} == expected and len(found) == len(expected)


def _page(page_id, name, text, links=()):
    """A made-up page of a person."""
    body = "".join(f'<a href="{link}">x</a>' for link in links)
    return (page_id, f"https://kb.test/{page_id}", "actors", f"<nav>{body}</nav><h1>{name}</h1><article>{text}</article>")


PAGES = "page_id long, url string, page_type string, html string, fetched_at timestamp_ntz"


@pytest.fixture
def made_up_pages(spark):
    rows = [_page(1, "Ann Lee", "Met ANN-LEE SMITH, then Ann Lee.", ["/2"]), _page(2, "Ann Lee Smith", "No one."),
            _page(3, "Ann Lee", "Ann Lee and bob"), _page(4, "Bob", ""), _page(5, "42", "Bob, Bob"), _page(6, "Éva", "Eva")]
    return spark.createDataFrame([(*r, None) for r in rows], PAGES)


def test_pages_that_name_each_other(made_up_pages):
    found = {tuple(r) for r in people.kb_entity_links(made_up_pages).collect()}
    assert found == {(1, 2, 1, True), (1, 3, 2, False), (3, 1, 1, False), (3, 4, 1, False), (5, 4, 2, False)}


def test_answers_take_the_longest_name(spark, made_up_pages):
    asked = [(1, "who is ann lee smith?"), (2, "ANN LEE"), (3, "and bob?"), (4, "no one"), (5, " "), (6, None), (7, "who is ann lee smith?")]
    found = people.kb_answer(made_up_pages, spark.createDataFrame(asked, "question_id long, question string")).collect()
    assert {r.question_id: (r.page_id, r.passage) for r in found} == {
        1: (2, "No one."), 2: (1, "Met ANN-LEE SMITH, then Ann Lee."), 3: (4, None), 4: (None, "No one."), 7: (2, "No one.")}
    assert {r.question_id: r.highlights for r in found}[4] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_pages_and_questions(spark, request, folder):
    root = request.getfixturevalue(folder)
    pages = people.named_pages(Tables(spark, root).kb_pages).collect()
    expected = {(a.page_id, b.page_id, n) for a in pages for b in pages if a.page_id != b.page_id and b.name
                if (n := _places(b.name.split(), _tokens(a.text)))}
    links = jobs.kb_entity_links(spark, root).collect()
    assert {(r.page_id, r.named_page_id, r.mentions) for r in links} == expected and len(links) == len(expected)
    answers = jobs.kb_answer(spark, root).collect()
    questions = {r.question_id: _tokens(r.question) for r in Tables(spark, root).kb_questions.collect() if (r.question or "").strip()}
    meant = {q: min(((-len(p.name.split()), p.page_id) for p in pages if p.name and _places(p.name.split(), text)),
                    default=(0, None))[1] for q, text in questions.items()}
    assert {r.question_id: r.page_id for r in answers} == meant and len(answers) == len(meant)
    assert all(r.passage for r in answers)
