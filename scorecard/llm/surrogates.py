"""Personal data replaced by surrogates of the same kind.

Each entity gets a replacement made from a keyed hash: the same entity gets the same one wherever
it stands and however it is written, and different entities get different ones. A register of all
entities checks that: where two would share a surrogate, or one is another's real value, it is
made anew. E-mail addresses move to a domain that nobody has, numbers keep their grouping, first
digit and check digit, names keep their title, script and gender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.llm.tables import stored

#: Forms of address by gender; a capitalized name follows.
FEMALE, MALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа", "Mr|Herr|Señor|Sr|Monsieur|Господин"
NAME = rf"(?:{FEMALE}|{MALE})\.?\x20\p{{Lu}}\p{{Ll}}+(?:\x20\p{{Lu}}\p{{Ll}}+)?"
#: What stands before the @ has at most 64 characters; without that bound, long lines of dashes take forever.
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
ACCOUNT = r"[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?"
GAP = r"[\x20.-]"
#: What follows the area code of a national number that starts with 0; a slash may stand between them.
TRUNK = rf"(?:{GAP}|\x20?/\x20?)"
PHONE = "|".join(
    [
        rf"(?:\+?\d{{1,3}}{GAP}?)?\(\d{{2,4}}\){GAP}?(?:\d{{3,4}}{GAP}?\d{{3,4}}|\d{{2,3}}(?:{GAP}\d{{2}}){{2,3}})",
        # A country code; the area code may have one digit, or a 0 in brackets before it.
        rf"(?:\+\d{{1,3}}|00\x20?[1-9]\d{{0,2}}(?={GAP}))(?:{GAP}?\(0\))?(?:{GAP}?\d)?(?:{GAP}?\d{{2,4}}){{2,5}}",
        rf"(?:[18]{GAP})?\d{{3}}{GAP}\d{{3}}{GAP}\d{{2}}{GAP}?\d{{2}}",
        # National numbers from 0 on: 01 23 45 67 89, 0171-1234567, 020 7946 0958, 0171 123 45 67. Dates have fewer digits.
        rf"(?<!\d[.,/-])0[1-9](?:(?:{GAP}\d{{2}}){{4}}|\d?{TRUNK}\d{{6,8}}|\d{{2,3}}{TRUNK}\d{{5,8}}"
        rf"|\d{{0,3}}{TRUNK}\d{{3,4}}{GAP}\d{{3,4}}|\d{{1,3}}{TRUNK}\d{{2,3}}(?:{GAP}\d{{2}}){{1,2}}{GAP}\d{{2,3}})",
        # Nine digits without a 0. Three groups of three with spaces are a figure, unless a word before them says otherwise.
        rf"(?<!\d[.,/-])[6-9]\d(?:\d(?:{GAP}\d{{2}}){{3}}|{GAP}\d{{3}}{GAP}\d{{2}}{GAP}\d{{2}}|\d-\d{{3}}-\d{{3}})",
        r"[6-9]\d\d\x20\d{3}\x20\d{3}(?<=(?iu:tel|tél|teléfono|tfno|móvil|phone)[.:]{0,2}\x20.{11})",
    ]
)
INSURANCE = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d(?:[\x20-]?\d){12,18}"
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join([NAME, EMAIL, ADDRESS, ACCOUNT, PHONE, INSURANCE, CARD])})(?![\p{{L}}\p{{N}}])"

LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email")
        .when(found.rlike(rf"^(?:{FEMALE})\.?\x20"), "female")
        .when(found.rlike(rf"^(?:{MALE})\.?\x20"), "male")
        .when(found.rlike(rf"^{ADDRESS}$"), "address")
        .when(found.rlike("^[A-Z]"), "account")
        .otherwise("number")
    )


def _entity(found: Column) -> Column:
    """The kind and value of what was found, however it is written: ``number:15551234567``."""
    kind = _kind(found)
    value = (
        F.when(kind == "number", F.regexp_replace(found, r"\D", ""))
        .when(kind == "account", F.replace(found, F.lit(" "), F.lit("")))
        .when(kind.isin("male", "female"), F.regexp_replace(found, r"^\S+\x20", ""))
        .when(kind == "email", F.lower(found))
        .otherwise(found)
    )
    return F.concat_ws(":", kind, value)


def _like(value: Column, key: Column) -> Column:
    """``value`` with digits for digits and letters for letters, of the same case and script."""
    code = F.sha2(F.concat(key, value), 512)

    def one(c: Column, i: Column) -> Column:
        n = F.conv(F.substring(code, i % 62 * 2 + 1, F.lit(4)), 16, 10).cast("int")
        letter = F.when(F.lower(c).between("а", "я"), F.substring(F.lit(CYRILLIC), n % len(CYRILLIC) + 1, F.lit(1))).otherwise(
            F.substring(F.lit(LATIN), n % len(LATIN) + 1, F.lit(1))
        )
        return (
            F.when(c.rlike(r"\d"), (n % 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), F.upper(letter))
            .when(c.rlike(r"\p{L}"), letter)
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _name(value: Column, key: Column, female: Column) -> Column:
    """Names word by word, so that a surname alone fits the full name; vowels and consonants take turns."""

    def word(w: Column, i: Column) -> Column:
        code = F.sha2(F.concat(key, w), 256)
        cyrillic = w.rlike(r"\p{IsCyrillic}")

        def letter(n: Column) -> Column:
            at = F.conv(F.substring(code, n * 4 + 1, F.lit(4)), 16, 10).cast("int")

            def pick(letters: str) -> Column:
                return F.substring(F.lit(letters), at % len(letters) + 1, F.lit(1))

            return F.when(n % 2 == 0, F.when(cyrillic, pick("бвгдклмнпрст")).otherwise(pick("bdfgklmnprstv"))).otherwise(
                F.when(cyrillic, pick("аеиоу")).otherwise(pick("aeiou"))
            )

        stem = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(6)), letter), "")
        end = F.when(female, F.when(cyrillic, "а").otherwise("a")).otherwise("")
        return F.initcap(F.concat(stem, end))

    return F.array_join(F.transform(F.split(value, " "), word), " ")


def _has_check_digit(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _surrogate(entity: Column, key: str, attempt: Column) -> Column:
    kind, value = F.substring_index(entity, ":", 1), F.regexp_replace(entity, "^[a-z]+:", "")
    salt = F.concat(F.lit(key + ":"), F.when(attempt > 0, attempt.cast("string")).otherwise(""), F.lit(":"))
    digits = F.concat(F.substring(value, 1, 1), F.substring(_like(value, salt), F.lit(2), F.length(value)))
    stem = F.substring(digits, F.lit(1), F.length(digits) - 1)
    last = F.array(*[F.lit(str(d)) for d in range(10)])
    check = F.get(F.filter(last, lambda d: _has_check_digit(F.concat(stem, d))), F.lit(0))
    octets = F.transform(
        F.sequence(F.lit(0), F.lit(3)),
        lambda i: (F.conv(F.substring(F.sha2(F.concat(salt, value), 256), i * 4 + 1, F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string"),
    )
    return (
        F.when(
            kind == "email",
            F.concat(
                _like(F.substring_index(value, "@", 1), F.concat(salt, value)),
                # Short names soon run out, so further attempts get a longer one.
                F.when(attempt > 0, F.concat(F.lit("."), attempt.cast("string"))).otherwise(""),
                F.lit("@"),
                _like(F.substring_index(F.substring_index(value, "@", -1), ".", 1), salt),
                F.lit(".example.com"),
            ),
        )
        .when(kind == "address", F.array_join(octets, "."))
        .when(kind == "account", F.concat(F.substring(value, 1, 2), F.substring(_like(value, salt), F.lit(3), F.length(value))))
        .when(kind == "number", F.when((F.length(value) > 12) & _has_check_digit(value), F.concat(stem, check)).otherwise(digits))
        .otherwise(_name(value, salt, kind == "female"))
    )


def register(entities: DataFrame, key: str) -> DataFrame:
    """The surrogate of each distinct ``entity``; none is shared or is the value of another entity."""
    made = entities.select("entity", F.lit(0).alias("attempt")).distinct()
    while True:
        made = stored(made.withColumn("surrogate", _surrogate(F.col("entity"), key, F.col("attempt"))), "surrogates")
        real = made.select(F.regexp_replace("entity", "^[a-z]+:", "").alias("surrogate")).distinct()
        first = Window.partitionBy("surrogate").orderBy("attempt", "entity")
        double = made.withColumn("n", F.row_number().over(first)).where("n > 1").select("entity")
        clash = stored(double.union(made.join(real, "surrogate", "left_semi").select("entity")).distinct(), "clashes")
        if clash.isEmpty():
            return made.select("entity", "surrogate")
        again = clash.withColumn("more", F.lit(1))
        made = made.join(again, "entity", "left").select("entity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))


def _written(found: Column, surrogate: Column) -> Column:
    """The surrogate in the format of ``found``: its characters, or its title."""
    into = F.struct(F.lit("").alias("text"), surrogate.alias("left"))

    def step(done: Column, c: Column) -> Column:
        taken = c.rlike(r"[A-Z\d]")
        return F.struct(
            F.concat(done["text"], F.when(taken, F.substring(done["left"], 1, 1)).otherwise(c)).alias("text"),
            F.when(taken, F.substring(done["left"], 2, 1 << 20)).otherwise(done["left"]).alias("left"),
        )

    kind = _kind(found)
    return (
        F.when(kind.isin("number", "account"), F.aggregate(F.split(found, ""), into, step, lambda done: done["text"]))
        .when(kind.isin("male", "female"), F.concat(F.substring_index(found, " ", 1), F.lit(" "), surrogate))
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, insurance and account numbers, and names after a title.

    Adds ``n_replaced``, the number of places; a column of that name is replaced. All else in the
    texts stays as it is; texts without such data, null and empty ones included, don't change.
    Repeated rows change alike. The same ``key`` gives the same surrogates, unless they clash
    with other data. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("n_replaced", "_row")]
    has = F.coalesce(F.col(text).rlike(ENTITY), F.lit(False))
    rest = docs.where(~has).select(*columns, F.lit(0).cast("long").alias("n_replaced"))
    # Written once, so that the numbers of the rows hold.
    rows = stored(docs.where(has).select(*columns, F.monotonically_increasing_id().alias("_row")), "personal")
    found = rows.withColumn("_found", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    named = found.select("_row", F.explode(F.array_distinct(F.transform("_found", _entity))).alias("entity"))
    made = register(named, key)
    maps = (
        named.join(made, "entity")
        .groupBy("_row")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_map"))
    )
    pieces = F.zip_with(
        F.split(text, ENTITY, -1),
        F.transform("_found", lambda f: _written(f, F.element_at("_map", _entity(f)))),
        lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))),
    )
    replaced = found.join(maps, "_row").withColumn("n_replaced", F.size("_found").cast("long"))
    return replaced.withColumn(text, F.array_join(pieces, "")).select(*columns, "n_replaced").union(rest)
