"""Who is named where in the knowledge base, and answers to questions about people.

A page's name is its first heading. Names are compared by their letters, so case and
punctuation never matter, while accents do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions import html as H
from docfacts.functions.text import trim_unicode_ws
from docfacts.functions.vectors import dot
from docfacts.operators.names import name_key, names_in_texts
from docfacts.plans.knowledge import (chunk_words, current_pages, embed_chunks, embedded_questions, kb_facts, kb_links,
                                      search)
from docfacts.session import staged


def named_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``name`` (null without a letter) and article ``text`` of every current page."""
    doc = F.col("html")
    return staged(current_pages(pages).select(
        "page_id", "url", H.clean(H.first_element_inner(doc, "h1")).alias("_heading"),
        H.clean(H.first_element_inner(doc, "article")).alias("text")).select(
        "page_id", "url", name_key("_heading").alias("name"), "text"), "named_pages")


def kb_entity_links(pages: DataFrame) -> DataFrame:
    """Pairs of pages where one's text names the other, how often, and whether it links there too."""
    people = named_pages(pages)
    found = names_in_texts(people, "page_id", "text", people)
    named = people.select("name", F.col("page_id").alias("named_page_id"), F.col("url").alias("target_url"))
    links = kb_links(pages).select("page_id", "target_url", F.lit(True).alias("linked"))
    return (found.join(named, "name").filter(F.col("page_id") != F.col("named_page_id"))
            .join(links, ["page_id", "target_url"], "left")
            .select("page_id", "named_page_id", "mentions", F.coalesce("linked", F.lit(False)).alias("linked")))


def kb_answer(pages: DataFrame, questions: DataFrame, dim: int = 64) -> DataFrame:
    """Per question: the page of the person it names, that page's facts and its passage nearest to the question.

    The longest name counts, then the smallest ``page_id``. A question that names
    nobody gets the nearest passage of all pages, without facts.
    """
    people = named_pages(pages)
    chunks = staged(embed_chunks(chunk_words(people), dim), "chunk_vectors")
    asked = questions.filter(trim_unicode_ws("question") != "").select("question_id", "question")
    first_page = people.groupBy("name").agg(F.min("page_id").alias("page_id"))
    meant = staged(names_in_texts(asked, "question_id", "question", people).join(first_page, "name")
                   .groupBy("question_id").agg(F.min(F.struct(-F.col("name_tokens"), "page_id")).alias("_best"))
                   .select("question_id", "_best.page_id"), "people_meant")
    vectors = embedded_questions(questions, dim)

    millionths = F.floor(dot(F.col("q_vec"), F.col("embedding")) * 1e6 + 0.5)  # exact ties, as in the search
    own = meant.join(vectors, "question_id").join(chunks, "page_id").groupBy("question_id").agg(
        F.max_by("chunk_text", F.struct(millionths, -F.col("chunk_no"))).alias("passage"))
    others = search(chunks, vectors.join(meant, "question_id", "left_anti"), 1)
    anywhere = others.join(chunks, ["page_id", "chunk_no"]).select("question_id", F.col("chunk_text").alias("passage"))
    return (asked.select("question_id").join(meant, "question_id", "left").join(kb_facts(pages), "page_id", "left")
            .join(own.union(anywhere), "question_id", "left")
            .select("question_id", "page_id", "birth_date", "highlights", "event_years", "passage"))
