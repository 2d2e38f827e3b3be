"""Replace personal data by surrogates of the same type and look.

E-mail addresses, phone, card and social security numbers, IPv4 addresses and titled
names get replacements derived from a secret key, so that one person or number has the same
surrogate everywhere, however it is formatted. Digits stay digits in their places,
letters keep case and script, and names keep the gender of their title.

A titled name is replaced word by word, the family name and the first names each by
their own surrogate, so that a person is the same with and without title or first
name. Names found with a title are also replaced where the same text has them without.

Two entities must not share a surrogate. All different entities of the corpus are
checked against each other, and those that collide draw again until every surrogate
is unique. Only such entities are looked up by a join; all other replacements are
computed where the text is.

Everything is built-in column expressions. Nulls and odd rows: a null text stays
null and has no entities. Repeated rows are treated alike. Other columns pass through.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import checkpoint_root, prepare_session
from railpulse.llm.tables import read_table

# Groups that repeat without limit are possessive: they never give back, so a very long match needs no deep stack.
EMAIL = r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]++\.(?=[A-Za-z]{2}|[A-Za-z0-9-]++\.[A-Za-z0-9]))++[A-Za-z]{2,}"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD = r"(?<![\w-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])"
SOCIAL_SECURITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = (
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}([.-])\d{3}\2\d{4}(?![\w-])"
)
MALE_TITLES = r"Mr\.?|Herr|Señor|Sr\.|Monsieur|Господин"
FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Señora|Sra\.|Madame|Mme|Госпожа"
#: A word of a name, such as McDonald, O'Brien or Smith-Jones, and what may stand before it.
NAME = r"\p{Lu}[\p{L}\p{M}]*(?:['’-]\p{Lu}[\p{L}\p{M}]*)*+"
BEFORE_NAME = r"(?:(?:\p{Lu}\.|van|von|der|den|de|del|della|di|da|dos|du|la|le|zu|bin|al|el) ){0,9}"
PERSON = rf"(?<![\p{{L}}\w])(?:{MALE_TITLES}|{FEMALE_TITLES})(?: {BEFORE_NAME}{NAME}(?![\p{{L}}\w]))++"
#: Few characters can begin a number or a name, so each place is tested for them before the long patterns are tried there.
FIRST_OF_TITLES = "".join(sorted({title[0] for title in f"{MALE_TITLES}|{FEMALE_TITLES}".split("|")}))
NUMBER_OR_PERSON = rf"(?=[\d(+{FIRST_OF_TITLES}])(?:{'|'.join(f'(?:{p})' for p in (IPV4, CARD, SOCIAL_SECURITY, PHONE, PERSON))})"
ENTITY = rf"(?:{EMAIL})|{NUMBER_OR_PERSON}"

#: First names by script and gender, and syllables that make up family names.
NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Hugo Oscar",
    ("latin", "female"): "Alma Clara Diana Emma Julia Laura Nora Vera",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Иван Олег Павел Юрий",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Ирина Лидия Мария Ольга",
}
SYLLABLES = {"latin": "ba den for gil har kel lo mar nor pe ris sol tan ver wil zan", "cyrillic": "ба вер гор дан зим кар лес мир нов пав рог сол тар фед хол чер"}
#: A letter is replaced by one of the same row.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")


def kind_of(entity: Column) -> Column:
    """Type of a detected entity."""
    whole = lambda pattern: entity.rlike(rf"^(?:{pattern})$")
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^\p{L}"), "person")
        .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), "ip")
        .when(whole(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}"), "card")
        .when(whole(r"\d{3}-\d{2}-\d{4}"), "social_security")
        .otherwise("phone")
    )


def identity_of(entity: Column) -> Column:
    """What all spellings of an entity share: its kind with digits, or lower-case text."""
    kind = kind_of(entity)
    plain = F.when(kind.isin("email", "person", "ip"), F.lower(entity)).otherwise(F.regexp_replace(entity, r"\D", ""))
    return F.concat(kind, F.lit(":"), plain)


def _byte(digest: Column, place: Column) -> Column:
    """A number below 65536 from a hexadecimal digest."""
    return F.conv(F.substring(digest, F.pmod(place, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")


def _pick(words: str, digest: Column, place: int) -> Column:
    options = F.array(*map(F.lit, words.split()))
    return F.get(options, _byte(digest, F.lit(place)) % len(words.split()))


def _same_look(text: Column, digest: Column) -> Column:
    """``text`` with every ASCII letter and digit replaced by one of its own sort."""

    def replaced(place: Column) -> Column:
        char = found = F.substring(text, place, F.lit(1))
        for alphabet in ALPHABETS:
            drawn = F.substring(F.lit(alphabet), _byte(digest, place * 3) % len(alphabet) + 1, F.lit(1))
            found = F.when(F.lit(alphabet).contains(char), drawn).otherwise(found)
        return found

    return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), replaced), "")


def _new_digits(entity: Column, digest: Column) -> Column:
    """The entity's format with other digits; the first digit, which tells country or issuer, stays."""

    def replaced(place: Column) -> Column:
        char = F.substring(entity, place, F.lit(1))
        number = F.length(F.regexp_replace(F.substring(entity, F.lit(1), place), r"\D", ""))
        return F.when(char.rlike(r"\d") & (number > 1), (_byte(digest, number * 3) % 10).cast("string")).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), replaced), "")


def name_parts(person: Column, known: Column) -> Column:
    """The words of a person's name, each after its role: family, given or plain, which stays.

    Roles end in -f where the surrogate depends on a female title. A name without title has the roles of ``known`` parts.
    """
    words = F.split(person, " ")
    titled, female = person.rlike(rf"^(?:{MALE_TITLES}|{FEMALE_TITLES}) "), person.rlike(rf"^(?:{FEMALE_TITLES}) ")

    def part(word: Column, place: Column) -> Column:
        family = F.when(female & word.rlike(r"\p{IsCyrillic}"), "family-f ").otherwise("family ")
        role = F.when(place == F.size(words) - 1, family).when(female, "given-f ").otherwise("given ")
        plain = (titled & (place == 0)) | word.rlike(r"^\p{Ll}")
        same = F.get(F.filter(known, lambda x: F.substring_index(x, " ", -1) == word), F.lit(0))
        return F.when(plain, F.concat(F.lit("plain "), word)).when(titled, F.concat(role, word)).otherwise(same)

    return F.transform(words, part)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once: it is the one element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def entities_in(text: Column) -> Column:
    """The entities of a text as they are spelled; a text without an @ isn't searched for e-mail addresses."""
    every = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains("@"), every(ENTITY)).otherwise(every(NUMBER_OR_PERSON))


def dissect(text: Column) -> Column:
    """The text's ``pieces`` between entities, and the ``parts`` of every entity; only names have several."""
    nobody = F.array().cast("array<string>")
    nothing = F.struct(F.array(text).alias("pieces"), F.array(nobody).alias("parts"))
    nothing = nothing.withField("parts", F.slice(nothing["parts"], 1, 0))

    def names_in(entities: Column) -> Column:
        people = F.filter(entities, lambda entity: kind_of(entity) == "person")
        titled = F.flatten(F.transform(people, lambda person: name_parts(person, nobody)))
        return F.array_sort(F.array_distinct(F.filter(titled, lambda part: ~part.rlike(r"^plain |\.$| .$"))))

    def cut(entities: Column, known: Column) -> Column:
        names = F.array_join(F.transform(known, lambda part: F.substring_index(part, " ", -1)), "|")
        untitled = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\w])(?:"), names, F.lit(")(?: (?:"), names, F.lit(r"))*+(?![\p{L}\w])"))
        pattern = F.when(F.size(known) > 0, untitled).otherwise(ENTITY)
        # Only texts with a titled name are searched again, for its mentions without a title.
        mentions = F.when(F.size(known) > 0, F.regexp_extract_all(text, untitled, F.lit(0))).otherwise(entities)
        parts = lambda entity: F.when(kind_of(entity) == "person", name_parts(entity, known)).otherwise(F.array(entity))
        return F.struct(F.split(text, pattern, -1).alias("pieces"), F.transform(mentions, parts).alias("parts"))

    found = lambda entities: F.when(F.size(entities) > 0, _bound(names_in(entities), lambda known: cut(entities, known))).otherwise(nothing)
    return _bound(entities_in(text), found)


def _new_name(part: Column, digest: Column, draw: Column) -> Column:
    """The role and surrogate of one word of a name."""
    role, word = F.substring_index(part, " ", 1), F.substring_index(part, " ", -1)
    female, cyrillic = role.endswith("-f"), word.rlike(r"\p{IsCyrillic}")
    by_script = lambda make: F.when(cyrillic, make("cyrillic")).otherwise(make("latin"))
    syllables = lambda *places: by_script(lambda s: F.concat(*(_pick(SYLLABLES[s], digest, 5 * n) for n in places)))
    more = F.when(draw > 0, syllables(4, 5, 6)).otherwise("")
    ending = F.when(cyrillic & female, "ова").when(cyrillic, "ов").otherwise("")
    family = F.initcap(F.concat(syllables(1, 2, 3), more, ending))
    usual = by_script(lambda s: F.when(female, _pick(NAMES[s, "female"], digest, 0)).otherwise(_pick(NAMES[s, "male"], digest, 0)))
    rare = F.initcap(F.concat(syllables(1, 2, 3), more, F.when(female, by_script(lambda s: F.lit("а" if s == "cyrillic" else "a"))).otherwise("")))
    given = F.when(draw > 0, rare).otherwise(usual)
    new = F.when(role.startswith("family"), family).when(word.endswith("."), F.concat(F.substring(given, 1, 1), F.lit("."))).otherwise(given)
    return F.when(role == "plain", part).otherwise(F.concat_ws(" ", role, new))


def surrogate_of(entity: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th replacement of an entity, or of a part of a name, under a secret key."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), identity_of(entity), draw.cast("string")), 256)

    def build(drawn: Column) -> Column:
        kind, digest, draw = kind_of(entity), drawn["digest"], drawn["draw"]
        user, host = F.substring_index(entity, "@", 1), F.regexp_extract(entity, r"@([^.]+)", 1)
        more = F.when(draw > 0, F.substring(digest, 1, 12)).otherwise("")
        email = F.concat(_same_look(user, digest), more, F.lit("@"), _same_look(host, F.reverse(digest)), F.lit(".example"))
        octets = F.concat_ws(".", *((_byte(digest, F.lit(5 * n)) % 254 + 1).cast("string") for n in range(4)))
        return (
            F.when(kind == "email", email)
            .when(kind == "person", _new_name(entity, digest, draw))
            .when(kind == "ip", octets)
            .otherwise(_new_digits(entity, digest))
        )

    return _bound(F.struct(seed.alias("digest"), draw.alias("draw")), build)


def colliding_entities(entities: DataFrame, key: str) -> DataFrame:
    """(identity, draw) of the entities whose first surrogate is taken, with the draw that is free.

    ``entities`` has one column, entity. A surrogate is taken if an entity with a
    smaller identity has it, or if it occurs in the corpus itself.
    """
    checkpoint_root(entities.sparkSession)
    spelled = entities.groupBy(identity_of(F.col("entity")).alias("identity")).agg(F.min("entity").alias("entity"))
    drawn = spelled.withColumn("draw", F.lit(0)).checkpoint()
    while True:
        surrogate = F.array(surrogate_of(F.col("entity"), key, F.col("draw")))
        named = drawn.withColumn("own", F.get(F.transform(surrogate, identity_of), F.lit(0)))
        # The earliest draw keeps a surrogate, so that settled entities never change again.
        holders = named.groupBy("own").agg(F.min(F.struct("draw", "identity")).alias("holder"), F.count(F.lit(1)).alias("n"))
        shared = named.join(holders.where("n > 1"), "own").where("identity <> holder.identity").select("identity")
        real = named.join(drawn.select(F.col("identity").alias("own")), "own", "left_semi").select("identity")
        again = shared.unionByName(real).distinct().withColumn("more", F.lit(1)).checkpoint()
        if again.isEmpty():
            return drawn.where("draw > 0").select("identity", "draw")
        drawn = drawn.join(again, "identity", "left").select("identity", "entity", (F.col("draw") + F.coalesce("more", F.lit(0))).alias("draw"))
        drawn = drawn.checkpoint()


def replace_private(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text column, and ``n_private``, the number of replaced entities."""
    text = F.col(f"`{text_col}`")
    # Initials and titles are too few to be unique.
    found = F.filter(F.flatten(dissect(text)["parts"]), lambda part: ~part.rlike(r"^plain |^given\S* .\.$"))
    checkpoint_root(docs.sparkSession)
    # The entities of every text, by the digest of the text; copies of a text share them.
    held = docs.select(F.sha2(text, 256).alias("of_text"), F.explode(found).alias("entity")).distinct().checkpoint()
    redrawn = colliding_entities(held.select("entity").distinct(), key).checkpoint()
    names = [name for name in docs.columns if name != "n_private"]
    free = "_" * (1 + max(map(len, names)))
    draws, digest, entities = free + "draws", free + "digest", free + "entities"
    if redrawn.isEmpty():
        ready = docs.withColumn(draws, F.lit(None).cast("map<string,int>"))
    else:
        used = held.select(F.col("of_text").alias(digest), identity_of(F.col("entity")).alias("identity")).distinct().join(redrawn, "identity")
        used = used.groupBy(digest).agg(F.map_from_entries(F.collect_list(F.struct("identity", "draw"))).alias(draws))
        ready = docs.withColumn(digest, F.sha2(text, 256)).join(used, digest, "left")
    ready = ready.withColumn(entities, dissect(text))
    pieces, held = F.col(entities)["pieces"], F.col(entities)["parts"]
    draw = lambda entity: F.coalesce(F.element_at(F.col(draws), identity_of(entity)), F.lit(0))
    shown = lambda new: F.regexp_replace(new, r"^(?:plain|family|given)(?:-f)? ", "")
    new = F.transform(held, lambda parts: F.array_join(F.transform(parts, lambda part: shown(surrogate_of(part, key, draw(part)))), " "))
    joined = F.array_join(F.transform(F.arrays_zip(pieces.alias("piece"), new.alias("new")), lambda x: F.concat(x["piece"], F.coalesce(x["new"], F.lit("")))), "")
    replaced = F.when(F.size(held) > 0, joined).otherwise(text)
    others = [replaced.alias(name) if name == text_col else F.col(f"`{name}`") for name in names]
    return ready.select(*others, F.greatest(F.size(held), F.lit(0)).cast("long").alias("n_private"))


def documents_without_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with surrogates for personal data.

    The key is the environment's SURROGATE_KEY; without one, every run draws a key of its own.
    """
    prepare_session(spark)
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    return replace_private(read_table(spark, tables_dir, "documents", "doc_id", "text"), key)
