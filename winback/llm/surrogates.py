"""Replaces personal data and secrets by keyed surrogates of the same type and format.

The same entity gets the same surrogate in every document, different entities get different ones,
and neither can be told without the key.  Digits become digits and letters become letters of their
script and case; separators stay.  Cards keep a valid check digit, addresses stay addresses, given
names keep their gender.  A person named once is also replaced where the text says only one of the
names later on.  Letters of scripts without a list of their own become Latin ones.  Everything here is DataFrame functions.
"""

from __future__ import annotations

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.llm.staging import stored, working_tables

_WORD = r"\p{L}\p{M}\p{N}"
_MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|г-н|Г-н|господин|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Señorita|г-жа|Г-жа|госпожа|Госпожа"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|Dr|Dra|Prof|Professor|Doctor|Docteur|Doktor|Sir|Lord|Lady|Judge|Captain|Don|Doña|д-р|доктор)\.? "

# Given names by gender and script; they also stand in for others of their kind.
GIVEN_NAMES = {
    ("male", "latin"): "Adam Bruno Carl David Edgar Felix Georg Hugo Ivan Jonas Karl Leon Martin Nils Oscar Paul Robert Simon Thomas Victor",
    ("female", "latin"): "Alice Berta Clara Diana Emma Flora Greta Hanna Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман Сергей Тимур Юрий",
    ("female", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Ирина Ксения Лариса Мария Нина Ольга Полина Софья Юлия",
}
# Further common given names, by which people are found who have no title.
_MEN = "Alexander Andrew Anthony Antonio Carlos Charles Christopher Daniel Edward Francisco George Hans James Jean John Jorge Joseph José Juan Jürgen Kevin Luis Manuel Mark Matthew Michael Miguel Patrick Peter Philippe Pierre Richard Stefan Steven Wolfgang William"
_WOMEN = "Andrea Anna Barbara Carmen Catherine Christine Elizabeth Emily Hannah Helen Jane Jennifer Jessica Karen Linda Margaret Mary Monika Nathalie Patricia Petra Sabine Sandra Sarah Sophie Susan Ursula"
_MALE_NAMES = "|".join([*GIVEN_NAMES["male", "latin"].split(), *GIVEN_NAMES["male", "cyrillic"].split(), *_MEN.split()])
_FEMALE_NAMES = "|".join([*GIVEN_NAMES["female", "latin"].split(), *GIVEN_NAMES["female", "cyrillic"].split(), *_WOMEN.split()])
_NAME = r"\p{Lu}[\p{L}\p{M}]+"
# One pattern for each kind of entity.  Possessive quantifiers keep them linear on long words.
PATTERNS = {
    "email": rf"(?<![{_WORD}._%+-])[{_WORD}._%+-]++@[{_WORD}-]++(?:\.[{_WORD}-]++)*(?<=\.\p{{L}}{{2,24}})",
    "secret": rf"(?<![{_WORD}])(?:[0-9a-fA-F]{{32,}}+|AKIA[0-9A-Z]{{16}}|gh[pousr]_[0-9A-Za-z]{{36}}|sk-[0-9A-Za-z]{{20,}}+)(?![{_WORD}])",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\p{N}]|\.\p{N})",
    "iban": rf"(?<![{_WORD}])[A-Z]{{2}}\d{{2}}(?: ?[0-9A-Z]{{4}}){{3,7}}(?: ?[0-9A-Z]{{1,3}})?(?![{_WORD}])",
    "phone": r"(?<![\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\p{N})",
    "national_id": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "card": r"(?<![\p{N}])\d(?:[ -]?\d){12,18}(?!\p{N})",
    "name": rf"(?<![{_WORD}])(?=\p{{L}})(?:{_TITLE}{_NAME}(?: {_NAME})?|(?:{_MALE_NAMES}|{_FEMALE_NAMES}) {_NAME})",
}
ENTITY = "|".join(PATTERNS.values())

# The letters that stand in for others of their kind.
_LETTERS = [
    (r"\p{N}", "0123456789"),
    ("[aeiouyáàâäãåæéèêëíìîïóòôöõøœúùûüýÿ]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αειου"),
    (r"\p{IsGreek}", "βγδζκλμνπρστ"),
    (r"\p{IsHan}", "山川田中村林森木金水火土石高原野"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてと"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテト"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsArabic}", "بتجحدرزسصطعفقكلمنه"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעפצקרשת"),
    (r"\p{IsDevanagari}", "कखगघचजटडतदनपबमयरलवसह"),
    (r"\p{IsThai}", "กขคงจชดตถทนบปพมยรลวสห"),
    (r"[\p{L}\p{M}]", "bcdfghjklmnprstvwz"),
]


def _core(value: Column) -> Column:
    """What identifies an entity however it is written: its letters and digits in lower case."""
    return F.lower(F.regexp_replace(value, r"[^\p{L}\p{M}\p{N}]", ""))


def _local_size(value: Column) -> Column:
    """Letters and digits before the @ of an address."""
    return F.length(_core(F.substring_index(value, "@", 1)))


def _number(seed: Column, place) -> Column:
    """A keyed number below 2^31 for one place of an entity."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", seed, F.lit(place) if isinstance(place, int) else place), 256), 1, 7), 16, 10).cast("int")


def _pick(options: str, seed: Column, place) -> Column:
    return F.substring(F.lit(options), _number(seed, place) % len(options) + 1, F.lit(1))


def surrogate_core(kind: Column, core: Column, value: Column, attempt: Column, key: Column) -> Column:
    """The letters and digits that replace ``core``; another attempt gives others, out of more."""
    seed = F.concat_ws("|", key, core, attempt)

    def letter(c: Column, i: Column) -> Column:
        out = F.when(kind.isin("secret") & c.rlike("[a-f]"), _pick("abcdef", seed, i))
        for pattern, options in _LETTERS:
            out = out.when(c.rlike(pattern), _pick(options, seed, i))
        return out.otherwise(c)

    # The country of a phone number or account and the last part of an address stay.
    front = F.when(kind == "iban", 2).when((kind == "phone") & value.startswith("+") & (attempt < 3), 1).otherwise(0)
    back = F.when(kind == "email", F.length(_core(F.substring_index(value, ".", -1)))).otherwise(0)
    size = F.length(core)
    letters = F.array_join(F.transform(F.split(core, ""), lambda c, i: F.when((i < front) | (i >= size - back), c).otherwise(letter(c, i))), "")

    def more(options: str) -> Column:
        """One letter for each attempt after the first."""
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.when(i < attempt, _pick(options, seed, i + 100)).otherwise("")), "")

    def octet(part: Column, i: Column) -> Column:
        low = F.when(attempt > 0, 0).otherwise(F.element_at(F.array(F.lit(1), F.lit(10), F.lit(100)), F.length(part)))
        high = F.when(attempt > 0, 255).otherwise(F.element_at(F.array(F.lit(9), F.lit(99), F.lit(255)), F.length(part)))
        return (low + _number(seed, i) % (high - low + 1)).cast("string")

    address = F.array_join(F.transform(F.split(value, r"\."), octet), ".")
    valid = lambda number: F.call_function("luhn_check", number)
    most = F.substring(letters, F.lit(1), size - 1)
    checked = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: valid(F.concat(most, d.cast("string"))) == valid(core))
    card = F.concat(most, F.element_at(checked, 1).cast("string"))

    def given(gender: str) -> Column:
        # Later attempts give double names, so there are enough for everybody.
        def name(script: str) -> Column:
            names = F.filter(F.array(*[F.lit(n.lower()) for n in GIVEN_NAMES[gender, script].split()]), lambda n: n != core)
            return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.get(names, _number(seed, i) % F.size(names))), "-")

        return F.when(core.rlike(r"^\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))

    # The ending of a family name can tell the gender, so it stays.
    vowels = F.when(core.rlike(r"^\p{IsCyrillic}"), more("аеиоу")).when(core.rlike(r"^\p{IsGreek}"), more("αειου")).otherwise(more("aeiou"))
    family = F.concat(most, vowels, F.substring(core, -1, 1))
    return (
        F.when(kind == "ip", address).when(kind == "card", card).when(kind == "male", given("male")).when(kind == "female", given("female")).when(kind == "family", family)
        .when(kind == "email", F.concat(more("bcdfghjklmnprstvwz"), letters)).otherwise(letters)
    )


def _in_format(value: Column, core: Column, kind: Column) -> Column:
    """``core`` with the separators and the case of ``value``; what it has more than ``value`` comes first."""
    longer = F.greatest(F.lit(0), F.length(core) - F.length(F.regexp_replace(value, r"[^\p{L}\p{M}\p{N}]", "")))
    start = F.struct(F.substring(core, F.lit(1), longer).alias("text"), (longer + 1).alias("at"))

    def step(done: Column, c: Column) -> Column:
        taken = F.substring(core, done["at"], F.lit(1))
        written = F.when(c.rlike(r"\p{Lu}"), F.upper(taken)).otherwise(taken)
        is_part = c.rlike(r"[\p{L}\p{M}\p{N}]")
        return F.struct(F.concat(done["text"], F.when(is_part, written).otherwise(c)).alias("text"), (done["at"] + is_part.cast("int")).alias("at"))

    formatted = F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])
    # Names can change their length.
    name = F.when(value == F.upper(value), F.upper(core)).otherwise(F.array_join(F.transform(F.split(core, "-"), F.initcap), "-"))
    return F.when(kind.isin("male", "female", "family"), name).when(kind == "ip", core).otherwise(formatted)


def assigned_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, core, surrogate) for the distinct entities (kind, core, value), no two alike within a kind.

    Of entities that drew the same surrogate one keeps it, and the others draw again until all differ.
    Entities that drew themselves, and addresses that drew their own local part, draw again too.
    """
    # Of addresses with the same letters, the shortest local part has to change.
    shortest = F.min(F.struct(_local_size(F.col("value")).alias("size"), "value"))["value"]
    known = entities.groupBy("kind", "core").agg(shortest.alias("value")).withColumn("attempt", F.lit(0))
    # Each kind has a key of its own.  They come as a table, so that no plan or event log shows them.
    kinds = [*PATTERNS, "male", "female", "family"]
    keys = known.sparkSession.createDataFrame([(k, hmac.digest(key.encode(), k.encode(), hashlib.sha256).hex()) for k in kinds], "kind string, key string")
    for _ in count():
        drawn = surrogate_core(F.col("kind"), F.col("core"), F.col("value"), F.col("attempt"), F.col("key"))
        known = stored(known.join(F.broadcast(keys), "kind").withColumn("surrogate", drawn).drop("key"), "surrogates")
        keepers = known.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "core")).alias("keeper"), F.count(F.lit(1)).alias("same"))
        lost = known.join(keepers.where("same > 1"), ["kind", "surrogate"]).where(F.col("keeper.core") != F.col("core"))
        local = _local_size(F.col("value"))
        same_local = (F.col("kind") == "email") & (local > 0) & (F.substring("surrogate", F.col("attempt") + 1, local) == F.substring("core", F.lit(1), local))
        unchanged = known.where((F.col("core") == F.col("surrogate")) | same_local)
        again = lost.select("kind", "core").unionByName(unchanged.select("kind", "core")).distinct()
        if again.isEmpty():
            return known.select("kind", "core", "surrogate")
        known = known.join(again.withColumn("again", F.lit(1)), ["kind", "core"], "left")
        known = known.select("kind", "core", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def _parts(entity: Column) -> Column:
    """(kind, value) of an entity; of a name, one for each of its words after the title."""
    kind = F.coalesce(*[F.when(entity.rlike(f"^(?:{pattern})$"), name) for name, pattern in PATTERNS.items()], F.lit("secret"))
    words = F.split(F.regexp_replace(entity, f"^{_TITLE}", ""), " ")
    gender = F.when(entity.rlike(rf"^(?:(?:{_FEMALE})\.? |(?:{_TITLE})?(?:{_FEMALE_NAMES}) )"), "female").otherwise("male")
    names = F.transform(words, lambda w, i: F.struct(F.when(i < F.size(words) - 1, gender).otherwise("family").alias("kind"), w.alias("value")))
    return F.when(kind == "name", names).otherwise(F.array(F.struct(kind.alias("kind"), entity.alias("value"))))


def _with_later_mentions(text: Column, names: Column, pattern: Column) -> Column:
    """``text`` with the words of ``names`` (value, written), which ``pattern`` finds, replaced."""
    said = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda word: F.element_at(F.filter(names, lambda n: n["value"] == word), 1)["written"])
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.array_append(said, F.lit("")), lambda gap, word: F.concat(gap, word)), "")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity of ``text`` replaced; other columns, and texts without entities, stay.

    Rows may repeat and ids may be null; a null text stays null.  The tables that pair entities with
    their surrogates are deleted before this returns.
    """
    text = F.col("text").cast("string")
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    marked = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole, found.alias("found")), "marked-documents", lasting=True)
    hit = F.coalesce(F.size("found") > 0, F.lit(False))
    with working_tables(docs.sparkSession):
        changed = stored(_rewritten(marked.where(hit), docs.columns, key), "documents-with-surrogates", lasting=True)
    return marked.where(~hit).select(*[F.col(f"document.`{c}`") for c in docs.columns]).unionByName(changed)


def _rewritten(marked: DataFrame, columns: list[str], key: str) -> DataFrame:
    """The documents of ``marked`` (row, document, found) with their entities replaced."""
    entities = marked.select("row", F.posexplode("found").alias("place", "entity"))
    parts = entities.select("row", "place", "entity", F.posexplode(_parts(F.col("entity"))).alias("part", "of"))
    # The dots of an IP address tell 1.11.1.1 from 11.1.1.1.
    core = F.when(F.col("of.kind") == "ip", F.col("of.value")).otherwise(_core(F.col("of.value")))
    parts = stored(parts.select("row", "place", "entity", "part", "of.kind", "of.value", core.alias("core")), "entities")
    replaced = parts.join(assigned_surrogates(parts, key), ["kind", "core"])
    written = replaced.select("row", "place", "part", "entity", "kind", "value", _in_format(F.col("value"), F.col("surrogate"), F.col("kind")).alias("written"))
    # A document's entities come together here; they are at most as long as its text.
    in_order = F.array_sort(F.collect_list(F.struct("place", "part", "entity", "kind", "value", "written"))).alias("written")
    by_row = written.groupBy("row").agg(in_order)

    is_name = lambda w: w["kind"].isin("male", "female", "family")
    joined = marked.select("row", "document", F.split(F.col("document.text").cast("string"), ENTITY, -1).alias("pieces")).join(by_row, "row")
    joined = joined.withColumn("names", F.array_distinct(F.transform(F.filter("written", is_name), lambda w: F.struct(w["value"].alias("value"), w["written"].alias("written")))))
    words = F.array_join(F.array_distinct(F.transform("names", lambda n: n["value"])), "|")
    joined = joined.withColumn("pattern", F.concat(F.lit(f"(?<![{_WORD}])(?:"), words, F.lit(f")(?![{_WORD}])")))
    mentions = F.transform("pieces", lambda p: _with_later_mentions(p, F.col("names"), F.col("pattern")))
    joined = joined.withColumn("pieces", F.when(F.size("names") > 0, mentions).otherwise(F.col("pieces")))

    def follow(w: Column) -> Column:
        """Text from this part up to the next."""
        title = F.when(is_name(w) & (w["part"] == 0), F.regexp_extract(w["entity"], f"^{_TITLE}", 0)).when(is_name(w), F.lit(" ")).otherwise("")
        is_last = ~is_name(w) | (w["kind"] == "family")
        return F.concat(title, w["written"], F.when(is_last, F.get(F.col("pieces"), w["place"] + 1)).otherwise(""))

    new_text = F.concat(F.get("pieces", F.lit(0)), F.array_join(F.transform("written", follow), ""))
    renamed = joined.select("document", new_text.alias("new_text"))
    return renamed.select(*[F.col("new_text").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in columns])
