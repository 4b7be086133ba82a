"""Personal data replaced by surrogates of the same kind.

Email addresses, phone, card, bank account and social security numbers, IP
addresses, long hexadecimal secrets and names behind a title are replaced,
whatever stands around them stays.  A name found behind a title, or a part of it, is replaced
wherever else it stands in the text.

A surrogate follows from a secret key and the value: of numbers from the digits
alone, however they are written, and of names from each part by itself.  So one
person or number gets one surrogate in all documents.  It has the format of the
value: digits stay digits, letters keep their case, script and vowel or
consonant sound (those of scripts other than Latin, Greek and Cyrillic become
Latin ones), punctuation stays.  A name keeps its title and the last letter
of each part, which carry the gender.  Addresses are moved to ranges reserved
for examples.

Two values never share a surrogate, and no surrogate is a value found in the
texts: candidates that clash are drawn again until none does.  Where a short
format runs out of free surrogates, they get longer.

Only texts that hold such values are shuffled; all others pass through.  Only
Spark's own functions are used.  Null and empty texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.columns import free_name
from meterframe.llm.storage import stored

NAME_PART = r"\p{Lu}(?=[\p{L}'-])\p{L}*+(?:['-]\p{L}{2,}+)*+"
NAME = f"{NAME_PART}(?: {NAME_PART})?"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\p{L}\p{N}:])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])|(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])|(?<![0-9.,])0[1-9][0-9]{1,3}[ /-][0-9]{5,8}(?![0-9])",
    "ssn": r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "name": r"(?<=\b(?:Mr|Mrs|Ms|Dr|Mme|Sr|Sra)\.? |\b(?:Herr|Frau|Madame|Monsieur|Señor|Señora|Господин|Госпожа) )" + NAME,
}
UNNAMED = "|".join(f"(?:{p})" for name, p in PATTERNS.items() if name != "name")
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})"
HINT = r"[0-9]{2}|[0-9]\.[0-9]|@|::|[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:|[0-9A-Fa-f]{32}|\b(?:M[rs]|Dr|Mme|Sr|Herr|Frau|Madame|Monsieur|Señor|Господин|Госпожа)"
STRICT_ATTEMPTS = 4  # draws before a surrogate may be longer than its value
#: Letters and digits that replace each other: vowels and consonants of each script.
SOUNDS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "ćčçďđğłńňñřśšşťźżž",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "ґєії",
]
#: Takes the place of all other letters.
OTHER_LETTERS = SOUNDS[2]
NUMBERS = ("phone", "ssn", "card", "iban")  # written with or without spaces


def pattern(text: Column) -> Column:
    """What to replace in a text: values known by their form, and the names that it has behind titles, wherever they stand."""
    names = F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))
    # In falling order a double name comes before its first half.
    parts = F.array_join(F.sort_array(F.array_distinct(F.split(F.array_join(names, " "), " ")), asc=False), "|")
    part = F.concat(F.lit("(?:"), parts, F.lit(r")(?=s?(?!\p{L}))"))  # also in the genitive
    named = F.concat(F.lit(UNNAMED + r"|(?<!\p{L})"), part, F.lit("(?: "), part, F.lit(")*+"))
    return F.when(text.rlike(PATTERNS["name"]), named).otherwise(F.lit(UNNAMED))


def entities(text: Column) -> Column:
    """All values to replace, in order; most texts have no hint of any and are not searched further."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, pattern(text), F.lit(0)))


def kind(value: Column) -> Column:
    found = F.lit("name")
    for name in reversed([n for n in PATTERNS if n != "name"]):
        found = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), F.lit(name)).otherwise(found)
    return found


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest."""
    return F.conv(F.substring(digest, at * 4 + 1, F.lit(4)) if isinstance(at, Column) else F.substring(digest, at * 4 + 1, 4), 16, 10).cast("int")


def _same_sounds(value: Column, digest: Column) -> Column:
    """Each letter and digit replaced by one of its group."""
    stream = F.transform(F.array(digest), lambda d: F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: _number(d, i)))[0]
    stream = F.flatten(F.array_repeat(stream, F.ceil(F.length(value) / 16).cast("int")))

    def replace(letter: Column, number: Column) -> Column:
        low = F.lower(letter)

        def drawn(group: str) -> Column:
            new = F.substring(F.lit(group), number % len(group) + 1, F.lit(1))
            return F.when(low == letter, new).otherwise(F.upper(new))

        out = F.when(letter.rlike(r"[\p{L}\p{M}]"), drawn(OTHER_LETTERS)).otherwise(letter)
        for group in reversed(SOUNDS):
            out = F.when(F.instr(F.lit(group), low) > 0, drawn(group)).otherwise(out)
        return F.when(low == "", letter).otherwise(out)

    letters = F.split(value, "")
    return F.array_join(F.zip_with(letters, F.slice(stream, 1, F.size(letters)), replace), "")


def surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The candidate that a value gets at an attempt."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, F.when(kind == "email", F.lower(value)).otherwise(value), attempt), 256)
    hexadecimal = F.substring(F.repeat(digest, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))
    country = F.length(F.regexp_extract(value, COUNTRY, 0))

    def made(sounds: Column) -> Column:
        return (
            F.when(kind == "email", F.concat(F.substring_index(sounds, "@", 1), F.lit("@"), F.substring(digest, 1, 6), F.lit(".example.com")))
            .when(kind == "ip", F.concat_ws(".", 240 + _number(digest, 0) % 15, *[_number(digest, i) % 256 for i in (1, 2, 3)]))
            .when(kind == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, 4 * i + 1, 4) for i in range(6)]))
            .when(kind == "iban", F.concat(F.left(value, F.lit(2)), F.substring(sounds, F.lit(3), F.length(value))))
            .when(kind == "secret", F.when(value == F.upper(value), F.upper(hexadecimal)).otherwise(hexadecimal))
            .when(kind == "name", F.concat(F.substring(sounds, F.lit(1), F.length(value) - 1), F.right(value, F.lit(1))))
            .when(value.startswith("+"), F.concat(F.left(value, country), F.substring(sounds, country + 1, F.length(value))))
            .otherwise(sounds)
        )

    new = F.transform(F.array(_same_sounds(value, digest)), made)[0]
    # Short values may have fewer surrogates of their format than there are values.
    return F.when(attempt < STRICT_ATTEMPTS, new).otherwise(F.concat_ws("-", new, F.right(digest, attempt)))


def bare(value: Column, kind: Column) -> Column:
    """Numbers without the spaces and signs between their digits; other values as they are."""
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(value, r"(?!^\+)[^0-9A-Z]", "")).otherwise(value)


def written_like(value: Column, digits: Column) -> Column:
    """The digits with the spaces and signs of the value; digits that it has no place for come last."""
    between, digits = F.split(value, "[0-9A-Z]", -1), F.regexp_replace(digits, r"^\+", "")
    places = F.size(between) - 1
    new = F.zip_with(between, F.split(F.substring(digits, F.lit(1), places), ""), lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))
    return F.concat(F.array_join(new, ""), F.substring(digits, places + 1, F.length(digits)))


def assign(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each row of ``value``: a number in any writing, or one part of a name.

    Different values get different surrogates, and none of these is a value itself.
    """
    values = values.select("value", kind(F.col("value")).alias("kind")).withColumn("bare", bare(F.col("value"), F.col("kind")))
    table = _drawn_apart(values.groupBy(F.col("bare").alias("value")).agg(F.min("kind").alias("kind")), key)
    return values.join(table.withColumnRenamed("value", "bare"), "bare").select("value", F.when(
        F.col("kind").isin(*NUMBERS), written_like(F.col("value"), F.col("surrogate"))).otherwise(F.col("surrogate")).alias("surrogate"))


def assign_whole(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each row of ``value``, put together from those of its parts if it is a name."""
    value = F.col("value")
    parts = values.select("value", F.posexplode(F.when(kind(value) == "name", F.split(value, " ")).otherwise(F.array(value))).alias("at", "part"))
    parts = stored(parts, "value-parts")
    table = assign(parts.select(F.col("part").alias("value")).distinct(), key).withColumnRenamed("value", "part")
    whole = parts.join(table, "part").groupBy("value").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    return whole.select("value", F.array_join("new.surrogate", " ").alias("surrogate"))


def _drawn_apart(values: DataFrame, key: str) -> DataFrame:
    """Surrogates drawn again until no two are the same and none is a value."""
    def drawn(rows: DataFrame) -> DataFrame:
        return stored(rows.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), key, F.col("attempt"))), "surrogates")

    found = drawn(values.select("value", "kind", F.lit(0).alias("attempt")))
    while True:
        first = found.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        late = found.join(first, "surrogate").where(F.struct("attempt", "value") > F.col("first")).select("value")
        real = found.join(found.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")
        clashes = stored(late.union(real).distinct(), "surrogate-clashes")
        if clashes.isEmpty():
            return found.select("value", "surrogate")
        again = found.join(clashes.withColumn("clash", F.lit(1)), "value", "left")
        found = drawn(again.select("value", "kind", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt")))


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The input with surrogates in its texts, and ``n_replaced``.

    If the input has a column of that name, it stays and the new one is called ``n_replaced_``.
    """
    text, count = F.col(text_column), free_name(docs.columns, "n_replaced")
    holds_some = F.coalesce(text.rlike(HINT) & text.rlike(PATTERNS["name"] + "|" + UNNAMED), F.lit(False))
    found = stored(docs.where(holds_some).select(
        F.struct(*docs.columns).alias("row"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
        entities(text).alias("values")), "texts-with-personal-data")
    different = found.dropDuplicates(["a", "b"]).select("a", "b", F.posexplode("values").alias("place", "value"))
    different = stored(different, "personal-data")
    table = assign_whole(different.select("value").distinct(), key)
    new = different.join(table, "value").groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    new = stored(new, "surrogates-of-texts")  # so that the join below can split the copies of one text
    # The pattern that found the values also cuts the text between them.
    old = F.col("row")[text_column]
    changed = F.array_join(F.zip_with(F.split(old, pattern(old), -1), F.col("new.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = found.join(new, ["a", "b"]).select(
        *[(changed if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns], F.size("new").alias(count))
    return replaced.unionByName(docs.where(~holds_some).withColumn(count, F.lit(0)))
