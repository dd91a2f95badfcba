"""Personal data in made-up texts. All names, addresses and numbers are invented for the tests."""

import random
import re

import pytest

from cohortkit.llm.personal_data import document_personal_data, find_in_texts, find_personal_data, passes_luhn

CARD = "4111 1111 1111 1111"


def find_in_text(text):
    (found,) = find_in_texts([text])
    return found


def plain_by_patterns(text):
    """Plain identifiers by the bare patterns, whatever time these take."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in patterns.items() for m in re.finditer(pattern, text) if good(m)]


def test_plain_identifiers_equal_the_bare_patterns():
    rng = random.Random(8)
    pieces = ["a", "Zé", "_", ".", "..", "@", "@", "1", "42", "255", "256", "007", " ", "-", "+", "+4", "(", ")", "%", "x.org", "1.2.3.4", CARD, "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 25)))
        assert [span[:3] for span in find_in_text(text) if not span[3]] == plain_by_patterns(text), text


@pytest.mark.parametrize(
    "text, kind, shown, value",
    [
        ("Ask jo.li [at] mail [dot] example (dot) org!", "email", "jo.li [at] mail [dot] example (dot) org", "jo.li@mail.example.org"),
        ("Ask jo dot li at mail dot example dot com today", "email", "jo dot li at mail dot example dot com", "jo.li@mail.example.com"),
        ("Ask jo.34 at mail.example.com today", "email", "jo.34 at mail.example.com", "jo.34@mail.example.com"),
        ("écris à jo arobase exemple point fr", "email", "jo arobase exemple point fr", "jo@exemple.fr"),
        ("é jо＠mаil.example.org", "email", "jо＠mаil.example.org", "jo@mail.example.org"),
        ("é jo@ma\u200bil.org", "email", "jo@ma\u200bil.org", "jo@mail.org"),
        ("call plus four four two zero seven nine four six zero nine five eight now", "phone", "plus four four two zero seven nine four six zero nine five eight", "+442079460958"),
        ("Karte: vier eins eins eins 1111 1111 1111.", "card", "vier eins eins eins 1111 1111 1111", "4111 1111 1111 1111"),
        ("host one nine two dot one six eight dot zero dot one is up", "ip", "one nine two dot one six eight dot zero dot one", "192.168.0.1"),
        ("pay ٤١١١ 1111 1111 1111", "card", "٤١١١ 1111 1111 1111", "4111 1111 1111 1111"),
        ("pay 4111‑1111‑1111‑1111", "card", "4111‑1111‑1111‑1111", "4111-1111-1111-1111"),
    ],
)
def test_disguised_identifiers(text, kind, shown, value):
    found = [(k, text[start:end], v) for k, start, end, disguised, v in find_in_text(text) if disguised]
    assert found == [(kind, shown, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot on the map, at one point five of us did.",
        "We sold three @ 2.50 each, and one two three four five went.",
        "one two three four five six seven eight nine zero one two three four",
        "Read more at example.com, or in 2019 at example.org, or e.g. at example.net.",
        "Version 1.2.3.400 came out at noon. Punkt.",
        "“Meet at ten” – said é, ß and ñ.",
        "",
    ],
)
def test_clean_texts_have_nothing(text):
    assert find_in_text(text) == []


def test_long_unbroken_texts_end_soon():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+" * 1_000_000, "one " * 250_000, "at dot " * 100_000, "a." * 400_000 + " at b", "+1" + " " * 500_000):
        assert not [s for s in find_in_text(text) if s[0] != "ip"]


def test_rows(spark):
    mail = "é jo@mail.org"
    rows = [(1, mail, "x", 1), (1, mail, "x", 1), (2, None, None, 2), (3, "", "x", 3), (None, mail, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int").repartition(2)
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect())
    one = [("email", 2, 13, False, "jo@mail.org")]
    assert found == [(0, one), (1, one), (1, one), (2, []), (3, [])]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_counts_of_documents(spark, small_dir):
    rows = document_personal_data(spark, small_dir).where("n_email + n_ip + n_card + n_phone > 0").collect()
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for row in rows:
        found = plain_by_patterns(texts[row.doc_id])
        assert [sum(kind == k for k, *_ in found) for kind in ("email", "ip", "card", "phone")] == list(row)[1:5]
        assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in found) and row.n_disguised == 0
