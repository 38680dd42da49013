"""Quotations of single sentences and the lines that introduce them. All messages are made up for the tests."""

from __future__ import annotations

from trigon.llm import quotations


def test_sentences_are_linked_and_introductions_go(spark):
    messages = [
        ("a", 1, "We could meet on Monday. The office is closed on Tuesday. Bring cake."),
        ("b", 2, "On Mon, 5 Jan, Ann wrote:\n> The office is closed on Tuesday.\n\nThen Monday it is."),
        ("c", 3, "Bob wrote:\n> Ann wrote:\n> > The office is closed\n> >  on tuesday.\n>\n> Then Monday it is.\n\nI wrote:\nFine."),
        ("d", 4, "My list:\n> Bring cake.\n\nWhich cake?"), ("e", 5, "He wrote:"),
    ]
    table = spark.createDataFrame(messages, "message_id string, sent int, text string")
    got = {r.message_id: (r.reply_to, r.text) for r in quotations.link_quotations(table).collect()}
    assert got == {
        "a": (None, messages[0][2]), "b": ("a", "Then Monday it is."), "c": ("b", "I wrote:\nFine."),
        "d": (None, "My list:\n\nWhich cake?"), "e": (None, "He wrote:"),  # "Bring cake." is too short to be looked for
    }
