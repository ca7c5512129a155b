"""Replacing personal data with surrogates of the same kind and format.

Mail addresses, phone and card numbers, IP addresses, access tokens and names
after a form of address are found in whole texts. A name found once is replaced
wherever the text has it, with or without a form of address. Each distinct entity gets
one surrogate derived from a secret key, so the same person or number stays
the same everywhere (coreference) and the original cannot be recomputed
without the key. Surrogates that two entities share, or that equal a real
entity of the corpus, are drawn again until all are distinct.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import table
from lotline.sources.tables import materialize

MALE_TITLES = "Mr|Herr|Herrn|Monsieur|Señor|Sr|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
#: What may stand between two digits of a phone number.
GAP = r"(?: ?[()/-] ?|[ .])?"
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
NO_CARD = r"(?!\d{4}(?:[ -]?\d{4}){3})"
PHONE = r"(?=[+(\d])(?:" + "|".join([
    r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # With country code: of the usual length where that is fixed, else 8 to 15 digits.
    rf"(?<![\p{{L}}\p{{N}}_])(?:\+|{NO_CARD}00 ?)(?:3[34](?: ?\(0\))?(?:{GAP}\d){{9}}|(?:1|7|44(?: ?\(0\))?)(?:{GAP}\d){{10}}|[1-9](?:{GAP}\d){{7,14}})(?!\d)",
    # National: in pairs after 0, other groups after 0 but no dates, nine digits as in Spain, ten as in North America, 8 and ten as in Russia.
    NO_CARD + r"(?<![\p{L}\p{N}_])(?<!\d[.,])(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
    rf"|(?!\d\d[./-]\d\d[./-]\d)0[1-9](?:{GAP}\d){{7,10}}"
    r"|[6-9](?:\d{8}|\d\d(?: \d{3}){2}|\d\d(?: \d\d){3}|\d \d{3} \d\d \d\d)|1?[2-9]\d\d[2-9]\d{6}"
    r"|8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d\d[ -]?\d\d)(?![.,]?\d)(?![\p{L}_])",
]) + ")"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
TOKEN = r"(?<![\p{L}\p{N}])(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])"


#: Words in lower case that may stand before or between the names of a person.
PARTICLES = "von|van|vom|zu|de|der|den|del|di|da|du|la|las|los|le|y|фон"
NO_TITLE = rf"(?!(?:{MALE_TITLES}|{FEMALE_TITLES})(?!\p{{L}}))"
NAME = r"(?:\p{Lu}|(?<=\p{L}-)\p{Ll})[\p{L}\p{M}]+"


def _named(titles: str) -> str:
    """Any name of the up to six after a form of address, as a group; initials and particles may stand between."""
    word = rf"{NO_TITLE}(?:\p{{Lu}}\. ?|(?:\p{{Lu}}[\p{{L}}\p{{M}}-]{{0,30}}|{PARTICLES})[ '’-])"
    # Nested, since Java refuses a counted group of this kind when it looks behind.
    before = f"(?:{word}" * 5 + ")?" * 5
    return rf"(?=\p{{Lu}}|(?<=-)\p{{Ll}}){NO_TITLE}(?<=(?<!\p{{L}})(?:{titles})\.? {before})({NAME})"


NUMBERS = "|".join([MAIL, IP, PHONE, CARD, TOKEN])
PATTERN = "|".join([NUMBERS, _named(MALE_TITLES), _named(FEMALE_TITLES)])

#: Texts without a digit, an @ or a form of address hold nothing to find. Looking at first letters before whole titles makes this fast.
INITIALS = "".join(sorted({title[0] for title in f"{MALE_TITLES}|{FEMALE_TITLES}".split("|")}))
TITLED = rf"(?=[{INITIALS}])(?:{MALE_TITLES}|{FEMALE_TITLES})\.? (?:\p{{Lu}}|(?:{PARTICLES})[ '’])"
HINT = "[@0-9]"

#: Stands between the pieces of a text that is cut at its personal data. Texts get ESCAPED for START, so they never hold it.
START, ESCAPED, CUT, GROUP = "\x01", "\x01\x02", "\x01\x03", "\x02"

#: Where words of letters begin and end.
WORD_EDGE = r"(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])|(?<![\p{L}\p{M}])(?=[\p{L}\p{M}])"

#: Sixteen syllables of each script, one for each hexadecimal digit.
LATIN = "ba be bi do du fa fe ga go ka ke la li mo na ra".split()
CYRILLIC = "ба бе би до ду фа фе га го ка ке ла ли мо на ра".split()


def personal(text: Column) -> Column:
    """Whether ``text`` holds personal data; false for null."""
    return F.coalesce(F.when(text.rlike(TITLED), text.rlike(PATTERN)).when(text.rlike(HINT), text.rlike(NUMBERS)), F.lit(False))


def pieces(text: Column) -> Column:
    """``text`` cut at its personal data: other text and personal data by turns, from other text to other text.

    Behind each piece of personal data stand a man's and a woman's name, if it
    is one, so a text is searched only once.
    """
    safe = F.replace(text, F.lit(START), F.lit(ESCAPED))
    # Looking behind for forms of address is slow, so texts without one are spared it.
    marked = (F.when(text.rlike(TITLED), F.regexp_replace(safe, PATTERN, f"{CUT}$0{GROUP}$1{GROUP}$2{CUT}"))
              .otherwise(F.regexp_replace(safe, NUMBERS, f"{CUT}$0{GROUP}{GROUP}{CUT}")))
    return F.split(marked, CUT, -1)


def gaps(cut: Column) -> Column:
    """The text between the personal data of ``pieces``."""
    return F.transform(F.filter(cut, lambda _, at: at % 2 == 0), lambda gap: F.replace(gap, F.lit(ESCAPED), F.lit(START)))


def entities(cut: Column) -> Column:
    """Array of structs (found, kind, entity) of all personal data in ``pieces``, in order.

    ``entity`` is what two spellings of one thing share: the digits alone for
    numbers, and lower case for all else. Phone numbers keep their country
    code, marked with +, except for the North American 1, which is optional.
    """
    def described(piece: Column) -> Column:
        found, male, female = (F.split_part(piece, F.lit(GROUP), F.lit(part)) for part in (1, 2, 3))
        digits = F.regexp_replace(found, r"\D", "")
        gender = F.when(male != "", "male").when(female != "", "female")
        script = F.when(found.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        kind = (F.when(gender.isNotNull(), F.concat(gender, F.lit(" "), script)).when(found.contains("@"), "mail")
                .when(found.rlike(f"^(?:{IP})$"), "ip").when(found.rlike(f"^(?:{PHONE})$"), "phone")
                .when(found.rlike(f"^(?:{CARD})$"), "card").otherwise("token"))
        phone = F.regexp_replace(F.regexp_replace(found, r"\(0\)|[^\d+]", ""), "^00", "+")
        entity = F.when(kind == "phone", F.regexp_replace(phone, r"^\+?1(?=\d{10}$)", "")).when(kind == "card", digits).otherwise(F.lower(found))
        return F.struct(found.alias("found"), kind.alias("kind"), entity.alias("entity"))

    return F.transform(F.filter(cut, lambda _, at: at % 2 == 1), described)


def is_name(kind: Column) -> Column:
    return kind.startswith("male") | kind.startswith("female")


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th replacement for an entity; for phones and cards without separators."""
    drawn = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 256)
    digits = F.translate(drawn, "abcdef", "012345")

    def octet(at: int) -> Column:
        return F.conv(F.substring(drawn, at, 2), 16, 10)

    def name(syllables: list[str], ending: str) -> Column:
        # Later attempts are longer, so distinct names never run out.
        marks = F.split(F.substring(drawn, F.lit(1), F.least(attempt + 3, F.lit(64))), "(?!^)")
        parts = F.transform(marks, lambda m: F.element_at(F.array(*map(F.lit, syllables)), F.conv(m, 16, 10).cast("int") + 1))
        return F.concat(F.array_join(parts, ""), F.lit(ending))

    # One hash is 64 digits; longer tokens take further ones.
    further = F.transform(F.sequence(F.lit(0), (F.length(entity) / 64).cast("int")), lambda at: F.sha2(F.concat_ws("\x1f", F.lit(key), drawn, at.cast("string")), 256))
    token = F.substring(F.concat(drawn, F.array_join(further, "")), F.lit(1), F.length(entity))
    # Country code and leading 0 stay, unless all numbers behind them seem to be taken.
    prefix = F.when(attempt < 16, F.regexp_extract(entity, rf"^(?:\+{COUNTRY}|0)?", 0)).otherwise(F.regexp_extract(entity, r"^\+?", 0))
    rest = F.length(entity) - F.length(prefix)
    phone = F.concat(prefix, F.translate(F.substring(digits, 1, 1), "01", "23"), F.substring(digits, F.lit(2), rest - 1))
    letters = F.translate(drawn, "0123456789", "ghijklmnop")
    mail = F.concat(F.substring(letters, F.lit(1), F.greatest(F.instr(entity, "@") - 1, F.lit(8))), F.lit("@mail.example"))
    return (F.when(kind == "mail", mail)
            .when(kind == "ip", F.concat_ws(".", F.when(attempt < 8, F.lit("10")).otherwise(octet(7)), octet(1), octet(3), octet(5)))
            .when(kind == "phone", phone)
            .when(kind == "card", F.concat(F.lit("9"), F.substring(digits, F.lit(2), F.length(entity) - 1)))
            .when(kind == "token", token)
            .when(kind == "male latin", name(LATIN, "n")).when(kind == "female latin", name(LATIN, "a"))
            .when(kind == "male cyrillic", name(CYRILLIC, "н")).otherwise(name(CYRILLIC, "а")))


def cased_name(found: Column, drawn: Column) -> Column:
    """The name ``drawn`` in upper or lower case throughout if ``found`` is, else with a capital."""
    return F.when(found == F.upper(found), F.upper(drawn)).when(found == F.lower(found), drawn).otherwise(F.initcap(drawn))


def dressed(found: Column, kind: Column, drawn: Column) -> Column:
    """``drawn`` in the format of ``found``.

    A number's digits take the places of the old ones; further old ones before them stay. A
    token is in upper case where the old one is, throughout if that has no
    lower case.
    """
    marks = F.split(found, "(?!^)")
    # The 0 in +44 (0)20 is not part of the number.
    places = F.split(F.replace(found, F.lit("(0)"), F.lit("(o)")), "(?!^)")
    new_digits = F.translate(drawn, "+", "")
    old = F.size(F.filter(places, lambda mark: mark.rlike(r"^\d$")))
    start = F.struct(F.lit("").alias("text"), (F.length(new_digits) - old).alias("at"))

    def place(done: Column, mark: Column) -> Column:
        digit = mark.rlike(r"^\d$")
        new = F.when(digit & (done["at"] >= 0), F.substring(new_digits, done["at"] + 1, F.lit(1))).otherwise(mark)
        return F.struct(F.concat(done["text"], new).alias("text"), (done["at"] + digit.cast("int")).alias("at"))

    mixed = F.zip_with(marks, F.split(drawn, "(?!^)"), lambda old, new: F.when(old.rlike("[A-F]"), F.upper(new)).otherwise(new))
    token = F.when(found == F.lower(found), drawn).when(found == F.upper(found), F.upper(drawn)).otherwise(F.array_join(mixed, ""))
    return (F.when(kind.isin("phone", "card"), F.aggregate(places, start, place, lambda done: F.replace(done["text"], F.lit("(o)"), F.lit("(0)"))))
            .when(kind == "token", token).when(is_name(kind), cased_name(found, drawn)).otherwise(drawn))


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """One row for each distinct (``kind``, ``entity``) of ``found`` with its ``surrogate``, all distinct within a kind."""
    known = materialize(found.select("kind", "entity").distinct(), "entities")
    drawn = known.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key))
        drawn = materialize(drawn, "surrogates")
        first = drawn.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("attempt", "entity"))["entity"].alias("holder"))
        shared = drawn.join(first.filter("n > 1"), ["kind", "surrogate"]).filter("entity != holder").select("kind", "entity")
        real = known.withColumnRenamed("entity", "surrogate")
        again = materialize(shared.union(drawn.join(real, ["kind", "surrogate"]).select("kind", "entity")).distinct(), "collisions")
        if again.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        drawn = (drawn.drop("surrogate").join(again.withColumn("more", F.lit(1)), ["kind", "entity"], "left")
                 .select("kind", "entity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` with surrogates, and ``n_replaced``.

    Null texts stay null, texts without personal data stay as they are. Equal
    texts are searched once, so repeated rows come out alike. A bare name that
    a man and a woman of the text share counts as that of the one named first.
    """
    texts = docs.select("doc_id", "text")
    # Only texts with something to replace are cut, stored and moved to their replacements.
    concerned = materialize(texts.filter(personal(F.col("text"))).select("doc_id", F.sha2("text", 256).alias("digest"), pieces(F.col("text")).alias("pieces")), "pieces")
    found = (concerned.select("digest", entities(F.col("pieces")).alias("all"))
             .groupBy("digest").agg(F.first("all").alias("all"))
             .select("digest", F.posexplode("all").alias("at", "e")).select("digest", "at", "e.*"))
    found = materialize(found, "found")
    drawn = found.join(assign_surrogates(found, key), ["kind", "entity"])
    new = (drawn.select("digest", F.struct("at", dressed(F.col("found"), F.col("kind"), F.col("surrogate")).alias("new")).alias("new"))
           .groupBy("digest").agg(F.transform(F.array_sort(F.collect_list("new")), lambda n: n["new"]).alias("new")))
    names = (drawn.filter(is_name(F.col("kind"))).groupBy("digest", "entity").agg(F.min_by("surrogate", "at").alias("surrogate"))
             .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("names")))
    replacements = materialize(new.join(names, "digest", "left"), "replacements")

    def bare_name(word: Column) -> Column:
        """The surrogate of a capitalised word that is a name elsewhere in the text, else null."""
        return F.when(word.rlike(r"^\p{Lu}"), F.try_element_at("names", F.lower(word)))

    def without_names(gap: Column) -> Column:
        return F.array_join(F.transform(F.split(gap, WORD_EDGE), lambda w: F.coalesce(cased_name(w, bare_name(w)), w)), "")

    others = gaps(F.col("pieces"))
    named = F.col("names").isNotNull()
    kept = F.when(named, F.transform(others, without_names)).otherwise(others)
    n_bare = F.when(named, F.size(F.filter(F.flatten(F.transform(others, lambda gap: F.split(gap, WORD_EDGE))), lambda w: bare_name(w).isNotNull())))
    rebuilt = F.array_join(F.zip_with(kept, F.col("new"), lambda gap, n: F.concat(gap, F.coalesce(n, F.lit("")))), "")
    replaced = (concerned.join(replacements, "digest")
                .select("doc_id", rebuilt.alias("text"), (F.size("new") + F.coalesce(n_bare, F.lit(0))).alias("n_replaced")))
    return texts.filter(~personal(F.col("text"))).withColumn("n_replaced", F.lit(0)).union(replaced)


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "replace this key") -> DataFrame:
    """All documents with personal data replaced; pass a secret ``key`` in production."""
    return replace_personal_data(table(spark, data_dir, "documents"), key)
