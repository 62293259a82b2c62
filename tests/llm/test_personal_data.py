"""Personal data in texts made up here: the patterns against their plain forms, and what the field adds."""

from __future__ import annotations

import random
import re

import pytest

from marketlens.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_finds(text):
    """Leftmost matches of the plain patterns that pass their checks."""
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub(r"[^0-9]", "", m.group())]
            doubled = [d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def certain(text):
    return [(kind, start, end) for kind, places in zip(personal_data.KINDS, personal_data.find_patterns(text))
            for start, end, sure in places if sure]


def test_patterns_equal_their_plain_forms():
    rng = random.Random(1)
    pieces = ["@", ".", "+1", "+", " ", "-", "a", "b.c", "é", "%", "1.2.3.4", "0255", "256", "4111111111111111", "(", ")",
              "\n", "55", "d-e.fr", "4111-1111 1111-1111", "x@y.z", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert certain(text) == list(plain_finds(text)), text


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(2)

    def number(n):
        return "".join(rng.choices("0123456789", k=n))

    def card():
        start = number(15)
        return next(start + d for d in "0123456789" if personal_data.passes_luhn(start + d))

    rows = []
    for n in range(300):  # made-up people, and numbers that are nobody's
        email, phone, pay = f"ann.{n}@mail.example", f"+1 ({number(3)}) 555-{number(4)}", card()
        rows.append((f"Write to {email} or call {phone} and again {phone}. Card {pay}, yes {pay} in {rng.randint(1900, 2030)}, "
                     f"{number(2)} times from 10.0.{n % 256}.7, page {number(3)}.",))
    return personal_data.fit_field(spark.createDataFrame([*rows, *rows[:5], (None,), ("",), ("none",)], "text string"))


def added(text, field):
    base, spans = personal_data.personal_spans(text, field)
    assert base == list(plain_finds(text)) and set(base) <= set(spans)
    return [(kind, text[start:end]) for kind, start, end in spans if (kind, start, end) not in base]


def test_likes_of_a_found_number_are_marked_wherever_they_stand(field):
    gap = "nothing here " * 3000
    text = f"Call +1 (743) 555-3824. {gap} The number 743-555-3824, or 5553824 at 12:30 in 2024, 42 times."
    assert added(text, field) == [("phone", "743-555-3824"), ("phone", "5553824")]
    assert added(text.replace("+1 (743) 555-3824", "her"), field) == []


def test_mistyped_card_numbers_are_marked_and_plain_numbers_are_not(field):
    assert added("paid with 4111111111111112!", field) == [("card", "4111111111111112")]
    assert added("In 1999, 300 men and 42 ships; page 17, 3 of 4.", field) == []


def test_odd_texts(spark, field):
    texts = [None, "", " ", "@", "1" * 300_000, "a" * 300_000 + "@", "+1" + " " * 300_000, "1." * 100_000, "@" * 50_000,
             "1 " * 150_000, "日本 x@y.zz 日本"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, spans int")
    found = [r.f for r in rows.select(personal_data.find_personal_data("text", field).alias("f")).collect()]
    assert [[tuple(s) for s in f.base] for f in found] == [list(plain_finds(t or "")) if len(t or "") < 99 else
                                                           certain(t) for t in texts]
    assert [tuple(s) for s in found[-1].spans] == [("email", 3, 9)]


def test_nothing_to_learn_from(spark):
    field = personal_data.fit_field(spark.createDataFrame([], "text string"))
    assert personal_data.personal_spans("4111111111111112 a@b.cd", field)[1] == [("email", 17, 23)]
