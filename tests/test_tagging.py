"""Tagging plans agree with each other and with a brute-force scan."""

from __future__ import annotations

import pytest
from helpers import posts_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from reelpulse.operators import mentions as men

PLANS = ["array", "automaton", "grams"]
# Made-up titles covering substrings, regex characters, accents, padding,
# case variants, a tab and the text "null".
TITLES = ["Echo", "Echo Bay", "Home", "Run", "C*Star", "Back|Slash", "$Money$ Talks",
          "Café Brûlée", "  Spaced Out ", "NIGHT HARBOR", "Night Harbor", "null", "Tab\tTitle",
          "[Static]", "Dots..."]


def brute_force(texts, titles):
    out = []
    for text in texts:
        hit = None
        if text is not None:
            for t in titles:
                if t in text:
                    hit = t
                    break
        out.append(hit)
    return out


def dictionary_df(spark, titles):
    schema = T.StructType([T.StructField("priority", T.LongType()),
                           T.StructField("title", T.StringType())])
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(titles)], schema)


def tag(spark, texts, titles, plan, keep_untagged=False):
    posts = posts_df(spark, [{"id": i, "text": t} for i, t in enumerate(texts)])
    out = men.tag_mentions(posts.select("id", "text"), dictionary_df(spark, titles), plan=plan,
                           keep_untagged=keep_untagged)
    return {r.id: r.title for r in out.collect()}


# Made-up post texts with the awkward cases the tagger must handle.
TEXTS = ["Echo Bay tonight", "ECHO!!! and", "#EchoBay", "Home alone", "Run", "running",
         "C*Star was fun", "Back|Slash", "$Money$ Talks!", "Cafe Brulee", "Café Brûlée again",
         "so   Spaced Out  ok", "Night Harbor", "null and void", "Tab\tTitle", "", None,
         "[Static] noise", "Dots... dots", "x" * 5000 + "Echo"]


@pytest.mark.parametrize("plan", PLANS)
def test_plans_match_brute_force(spark, plan):
    expected = brute_force(TEXTS, TITLES)
    got = tag(spark, TEXTS, TITLES, plan, keep_untagged=True)
    assert [got[i] for i in range(len(TEXTS))] == expected


@pytest.mark.parametrize("plan", PLANS)
def test_untagged_posts_dropped(spark, plan):
    got = tag(spark, TEXTS, TITLES, plan)
    assert set(got) == {i for i, t in enumerate(brute_force(TEXTS, TITLES)) if t is not None}


def test_dictionary_order_beats_length(spark):
    got = tag(spark, ["Mad Max was great"], ["Max", "Mad Max"], "automaton")
    assert got == {0: "Max"}


def test_empty_dictionary(spark):
    assert tag(spark, ["anything"], [], "auto") == {}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="abcAB é*|$", max_size=30)),
                      min_size=1, max_size=12),
       titles=st.lists(st.text(alphabet="abcAB é*|$", min_size=1, max_size=4),
                       min_size=1, max_size=6, unique=True))
def test_property_plans_agree(spark, texts, titles):
    expected = brute_force(texts, titles)
    for plan in ("array", "automaton"):
        got = tag(spark, texts, titles, plan, keep_untagged=True)
        assert [got[i] for i in range(len(texts))] == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="abAB é*", max_size=25)),
                      min_size=1, max_size=8),
       titles=st.lists(st.text(alphabet="abAB é*", min_size=1, max_size=4),
                       min_size=1, max_size=5, unique=True))
def test_property_gram_plan_matches_brute_force(spark, texts, titles):
    got = tag(spark, texts, titles, "grams", keep_untagged=True)
    assert [got[i] for i in range(len(texts))] == brute_force(texts, titles)
