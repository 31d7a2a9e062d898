"""Personal data in forms that the exact patterns miss, and what only looks like it."""

from __future__ import annotations

import pytest

from careline.llm import personal_data


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit(spark)


def redacted(spark, model, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in personal_data.redact(df, model).orderBy("doc_id").collect()]


def test_wider_forms_are_found(spark, model):
    # Addresses and numbers are made up for the test.
    texts = ["Ask carol.b [at] example.org about it.", "Ring 212-555-0187 before noon.", "Tel. (030) 23125 771",
             "Old card 4111.1111.1111.1111 is void.", "Blocked 203[.]0[.]113[.]9 today."]
    assert redacted(spark, model, texts) == [
        "Ask [email] about it.", "Ring [phone] before noon.", "Tel. [phone]", "Old card [card] is void.",
        "Blocked [ip] today."]


def test_look_alikes_stay(spark, model):
    texts = ["We met [at] noon.", "Six pears @ 3.20 each", "Opened on 2021-04-09 again", "Order 48302917 came.",
             "Some 4 512 300 people", "Old number 4111.1111.1111.1112 is void.", "It cost 1,204,332,118 in all."]
    assert redacted(spark, model, texts) == texts


def test_neighbouring_cards_are_both_found(spark, model):
    # Card numbers are made up for the test; those of the last text have wrong check digits.
    texts = ["Paid by 7536784127813050 4845168114407329 today.", "Paid by 4111 1111 1111 1111 5500 0000 0000 0004 today.",
             "Boxes 4111111111111112 5500000000000005 are full."]
    assert redacted(spark, model, texts) == ["Paid by [card] [card] today."] * 2 + texts[2:]


def test_long_texts_give_what_their_parts_give(spark, model):
    """Texts are searched in pieces; a span near an end of one must not be lost, moved or judged differently."""
    # Addresses and numbers are made up for the test.
    parts = ["ask carol.b [at] example.org about ", "ring 212-555-0187 before noon, ", "from 10.1.2.3\n", "mail a.b@example.org now ",
             "card 4111 1111 1111 1111 is void ", "ünd wörds ", "+49 (30) 2312 5771 "]
    text = "".join(parts[i * i % 7] + parts[i % 7] for i in range(700)) + "end"
    short = "".join(parts[i % 7] for i in range(7)) + "end"
    got, once = (redacted(spark, model, [t])[0] for t in (text, short))
    assert [once.count(f"[{k}]") for k in personal_data.KINDS] == [2, 1, 1, 2]
    clean = {p: c for p, c in zip(parts, ["ask [email] about ", "ring [phone] before noon, ", "from [ip]\n", "mail [email] now ",
                                          "card [card] is void ", "ünd wörds ", "[phone] "])}
    assert got == "".join(clean[parts[i * i % 7]] + clean[parts[i % 7]] for i in range(700)) + "end"

    found = personal_data.choose(personal_data.propose(spark.createDataFrame([(text,)], "text string")), model).first()
    for start, kind, end in found.exact_spans:
        assert text[start:end] in {"10.1.2.3", "a.b@example.org", "4111 1111 1111 1111", "+49 (30) 2312 5771"}
