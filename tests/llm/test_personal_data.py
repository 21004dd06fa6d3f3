"""Personal data: the patterns against their definition, and second mentions that only the field finds.

All names, addresses and numbers are made up for these tests.
"""

import random
import re

from tessera.llm.personal_data import KINDS, pattern_spans, train_field


def plain_spans(text):
    """The four patterns as they are defined, without any shortcut."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, passes in (
        (2, r"[0-9]([\x20-]?[0-9])+", lambda d: 12 <= len(d) <= 19 and luhn(d)), (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda d: 9 <= len(d) <= 15),
    ):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if passes(re.sub("[^0-9]", "", m[0]))]
    return sorted(found)


def test_patterns_equal_their_definition():
    r = random.Random(7)
    pieces = ["a.b", "@", "c.org", "-", ".", " ", "+", "(", ")", "4111", "1111", "0", "255", "256", "10.0.0.1", "+44 20", "7946", "é", "x_%", "\n", "٣"]
    for _ in range(30_000):
        text = "".join(r.choices(pieces, k=r.randrange(16)))
        assert pattern_spans(text) == plain_spans(text), text


def people(n):
    r = random.Random(n)
    for i in range(n):
        number, card = "".join(r.choices("0123456789", k=10)), "4111 1111 1111 1111"
        yield i, [f"call +1 ({number[:3]}) {number[3:6]}-{number[6:]} today", f"mail user{i}@mail.example.org", f"card {card}",
                  f"host 10.{i % 250}.3.{i % 200}", f"in {1900 + i % 120} there were {number[:5]} of {number[:2]}", "nothing here", None][i % 7]


def test_second_mentions_are_found_and_clean_documents_stay_clean(spark):
    docs = spark.createDataFrame(list(people(420)), "doc_id long, text string")
    rows = {
        "call +442079460958, later 442079460958 or 020 7946 0958": ["442079460958", "020 7946 0958"],
        "mail ann.lee@post.example.org; ann.lee@post is away, bob@post too": ["ann.lee@post", "bob@post"],  # a mailbox without a full host is an address too
        "card 4111 1111 1111 1111 as 4111.1111.1111.1111, paid 4000.12": ["4111.1111.1111.1111"],
        "call 442079460958, later 442079460958": [],  # no mention says what it is
        "in 1984 there were 1984 of 12345 and 555-1234": [],
        "+442079460958 " + "filler 12 " * 20_000 + "and 442079460958": ["442079460958"],
    }
    field = train_field(docs)
    asked = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for text, r in zip(rows, asked.select(field.finder()("text").alias("s")).collect()):
        assert [text[x["start"] : x["end"]] for x in r["s"] if x["added"]] == rows[text], text[:80]
        assert [(x["start"], KINDS.index(x["kind"]), x["end"]) for x in r["s"] if not x["added"]] == plain_spans(text)
    clean = docs.where("doc_id % 7 > 3").select(field.finder()("text").alias("s")).where("size(s) > 0")
    assert clean.count() == 0


def test_field_without_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "no data")], "doc_id long, text string")
    for rows in (docs, docs.limit(0)):
        assert docs.select(train_field(rows).finder()("text").alias("s")).where("size(s) > 0").count() == 0
