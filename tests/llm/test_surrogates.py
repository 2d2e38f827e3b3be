"""Surrogates keep type and look, agree across spellings and stay distinct. All personal data here is made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from railpulse.llm import surrogates


def replaced(docs, key="k"):
    return {r.doc_id: (r.text, r.n_private) for r in surrogates.replace_private(docs, key).collect()}


def test_surrogates_keep_their_look(documents):
    rows = [
        (1, "Write to Ann.Lee7@mail.example.com or +1 (499) 555-6503, host 188.54.39.104."),
        (2, "+1 499 555 6503"),
        (3, "Mrs Anna Smith met Mr Smith and Госпожа Анна Петрова"),
        (4, "Card 4111 1111 1111 1111, number 123-45-6789; version 1.2.3, 2023-10-10 and 3.14."),
        (5, None),
        (6, ""),
        (7, "ANN.lee7@mail.example.com"),
    ]
    got = replaced(documents(rows))
    match = re.fullmatch(r"Write to ([A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\.example) or (\+1 \(\d{3}\) \d{3}-\d{4}), host (\d+(?:\.\d+){3})\.", got[1][0])
    assert match and got[1][1] == 3 and "499" not in match[2]
    assert re.sub(r"\D", "", match[2]) == re.sub(r"\D", "", got[2][0])
    assert got[7][0].lower() == match[1].lower()
    first = "|".join(surrogates.NAMES["latin", "female"].split())
    assert re.fullmatch(rf"Mrs (?:{first}) [A-Z][a-z]+ met Mr [A-Z][a-z]+ and Госпожа [А-Я][а-я]+ [А-Я][а-я]+ова", got[3][0])
    assert re.fullmatch(r"Card 4\d{3} \d{4} \d{4} \d{4}, number 1\d\d-\d\d-\d{4}; version 1\.2\.3, 2023-10-10 and 3\.14\.", got[4][0])
    assert got[5] == (None, 0) and got[6] == ("", 0)
    assert replaced(documents(rows), "other")[1] != got[1]


def test_people_keep_one_surrogate_with_and_without_title_and_first_name(documents):
    rows = [
        (1, "Mr. John Smith, Mr Smith and Mr. Smith; John Smith, Smith's and John. Blacksmith."),
        (2, "Mr John Paul Smith"),
        (3, "Mrs Smith-Jones, Mr McDonald, Mr O'Brien, Mr J. Smith and Herr von Braun; McDonald"),
        (4, "Smith without a title elsewhere"),
    ] + [(10 + k, f"Mr {first} Smith") for k, first in enumerate("James Peter Frank Harry Louis Simon Roger Ralph Brian Kevin".split())]
    got = {key: text for key, (text, _) in replaced(documents(rows)).items()}
    john, smith = re.match(r"Mr\. (\w+) (\w+),", got[1]).groups()
    assert got[1] == f"Mr. {john} {smith}, Mr {smith} and Mr. {smith}; {john} {smith}, {smith}'s and {john}. Blacksmith."
    assert re.fullmatch(rf"Mr {john} \w+ {smith}", got[2])
    other = re.fullmatch(rf"Mrs \w+, Mr (\w+), Mr \w+, Mr \w\. {smith} and Herr von \w+; (\w+)", got[3])
    assert other and other[1] == other[2] and not re.search("Smith|Jones|Donald|Brien|Braun", got[3])
    assert got[4] == rows[3][1]
    assert len({got[key] for key in got if key >= 10} | {f"Mr {john} {smith}"}) == 11


def test_collisions_draw_again(documents):
    # One-character users have few surrogates of their own look.
    rows = [(k, f"{user}@{host}.org and {user}@{host}.org") for k, (user, host) in enumerate((u, h) for u in "0123456789" for h in "abcdefgh")]
    got = [text.split(" and ") for text, _ in replaced(documents(rows)).values()]
    assert all(a == b for a, b in got) and len({a for a, _ in got}) == len(rows)


def test_extra_columns_and_no_rows(documents):
    docs = documents([(1, "x a@b.org")]).withColumns({"entity": F.lit(1), "draw": F.lit(2), "n_private": F.lit(3)})
    row = surrogates.replace_private(docs, "k").first()
    assert (row.entity, row.draw, row.n_private) == (1, 2, 1)
    assert surrogates.replace_private(docs.limit(0), "k").collect() == []


def test_very_long_texts(documents):
    host = ".".join(["part"] * 20_000)
    rows = [(1, "Mr " + "Smith " * 3000 + "left."), (2, f"Write to a.lee@{host}.org."), (3, "x" * 200_000), (4, "a.lee@mail.example.org, b@4you.example.org."), (5, "Mr J. went on; Mr John Smith2")]
    got = replaced(documents(rows))
    assert [got[key][1] for key in range(1, 6)] == [1, 1, 0, 2, 2]
    assert "Smith" not in got[1][0] and got[1][0].endswith(" left.") and "part" not in got[2][0]
    assert got[3][0] == rows[2][1] and "lee" not in got[4][0] and "4you" not in got[4][0]


def test_quick_search_finds_the_same_as_the_plain_patterns(documents):
    numbers = ["188.54.39.104", "x1.2.3.4", "4111-1111-1111-1111", "123-45-6789", "+1 (499) 555-6503", "(499) 555-6503", "499.555.6503", "v1.2.3"]
    titles = f"{surrogates.MALE_TITLES}|{surrogates.FEMALE_TITLES}".replace(".?", "").replace("\\", "").split("|")
    found = [*numbers, *(f"{title} Smith" for title in titles), "Mr", "XMr Smith", "a.lee@mail.example.org", "@", "1@2", ""]
    texts = [*found, *(f"{text}, a.lee@mail.example.org" for text in found), " and ".join(found), " ".join(numbers), None]
    kinds = (surrogates.EMAIL, surrogates.IPV4, surrogates.CARD, surrogates.SOCIAL_SECURITY, surrogates.PHONE, surrogates.PERSON)
    plain = F.regexp_extract_all("text", F.lit("|".join(f"(?:{kind})" for kind in kinds)), F.lit(0))
    got = documents(enumerate(texts)).select("text", plain.alias("plain"), surrogates.entities_in(F.col("text")).alias("quick")).collect()
    assert all(row.quick == row.plain for row in got)
    assert all(row.plain == [row.text] for row in got if row.text in [f"{title} Smith" for title in titles])
