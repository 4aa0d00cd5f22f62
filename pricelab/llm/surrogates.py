"""Consistent surrogates for personal data, with DataFrame functions only.

Each entity gets a replacement derived from a secret key: the same entity always
gets the same one, different entities different ones. Replacements keep the
type, punctuation and digit groups, and for names the title's gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import bind, join_hot, stored

#: Kinds of personal data and secrets, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<!\w)(?:[0-9A-Fa-f]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_\w{36})(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w)",
    "card": r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "ssn": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)",
    "man": r"(?<!\p{L})(?:Mr\.?|Herr|Monsieur|Señor|Господин) \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?",
    "woman": r"(?<!\p{L})(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|Госпожа) \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?",
}
ANY = "|".join(PATTERNS.values())
#: Given names by gender and script, and syllables of invented family names.
GIVEN = {("man", True): "Adam Brian Carl David Edgar Frank George Henry", ("woman", True): "Alice Bella Clara Diana Emma Fiona Grace Helen",
         ("man", False): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл", ("woman", False): "Анна Вера Галина Дарья Елена Жанна Ирина Ксения"}
SYLLABLES = {True: "ba de fi go hu ka le mi no pu ra se ti vo wu za", False: "ба де фи го ху ка ле ми но пу ра се ти во жу за"}
MOST_TRIES = 50


def _kind(value: Column) -> Column:
    out = F.lit("phone")
    for name, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(out)
    return out


def _canonical(kind: Column, value: Column) -> Column:
    """What forms of one entity have in common: the digits, the lower-case text, or the name without its title."""
    return (F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(value, r"\D", ""))
            .when(kind.isin("man", "woman"), F.regexp_replace(value, r"^\S+ ", ""))
            .when(kind == "iban", F.regexp_replace(value, " ", ""))
            .when((kind == "email") | (kind == "secret") & value.rlike("^[0-9A-Fa-f]+$"), F.lower(value)).otherwise(value))


def _pick(words: str, at: Column) -> Column:
    return F.array(*map(F.lit, words.split()))[at]


def _surrogate(key: str, kind: Column, entity: Column, tries: Column) -> Column:
    """The replacement of a canonical form, from a keyed digest of it and the number of earlier tries."""
    digest = F.concat(*(F.sha2(F.concat_ws("\x00", F.lit(f"{key}{i}"), kind, entity, tries.cast("string")), 512) for i in range(2)))

    def of(d: Column) -> Column:
        number = lambda i, n: F.conv(F.substring(d, i, 4), 16, 10).cast("int") % n
        char = lambda i: F.conv(d.substr(i % 250 + 1, F.lit(2)), 16, 10).cast("int")
        same = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), (char(i) % 10).cast("string"))
                            .when(c.rlike("[a-f]") & (kind == "secret"), F.char(char(i) % 6 + 97))
                            .when(c.rlike("[a-z]"), F.char(char(i) % 26 + 97)).when(c.rlike("[A-Z]"), F.char(char(i) % 26 + 65)).otherwise(c)), "")
        name = None
        for (gender, latin), given in GIVEN.items():
            family = F.initcap(F.concat(*(_pick(SYLLABLES[latin], number(4 * i + 9, 16)) for i in range(5))))
            whole = F.when(entity.contains(" "), F.concat(_pick(given, number(1, 8)), F.lit(" "), family)).otherwise(family)
            test = (kind == gender) & (entity.rlike(r"^\p{IsLatin}") == F.lit(latin))
            name = F.when(test, whole) if name is None else name.when(test, whole)
        return (F.when(kind == "email", F.concat(F.lit("user."), F.substring(d, 1, 12), F.lit("@example.org")))
                .when(kind == "ip", F.concat_ws(".", F.lit("10"), *(number(5 * i + 1, 256).cast("string") for i in range(3))))
                .when(kind.isin("man", "woman"), name).otherwise(same))

    return bind(digest, of)


def _render(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the written form of ``value``: its separators, its title, or a secret's capitals."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    filled = F.aggregate(F.split(value, ""), start, lambda s, c: F.when(c.rlike("[A-Z0-9]"), F.struct(
        F.concat(s["text"], surrogate.substr(s["at"], F.lit(1))).alias("text"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))), lambda s: s["text"])
    cased = F.array_join(F.zip_with(F.split(value, ""), F.split(surrogate, ""), lambda v, s: F.when(v.rlike("[A-Z]"), F.upper(s)).otherwise(s)), "")
    return (F.when(kind.isin("phone", "card", "ssn", "iban"), filled).when(kind == "secret", cased)
            .when(kind.isin("man", "woman"), F.concat(F.regexp_extract(value, r"^\S+ ", 0), surrogate)).otherwise(surrogate))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct entities, no two of a kind alike and none equal to a real entity."""
    left = entities.select("kind", "entity").distinct().withColumn("tries", F.lit(0))
    while True:
        named = stored(left.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("entity"), F.col("tries"))), "surrogates")
        real = named.select("kind", F.col("entity").alias("surrogate"))
        first = named.groupBy("kind", "surrogate").agg(F.min("entity").alias("first")).join(real, ["kind", "surrogate"], "left_anti")
        judged = named.join(first, ["kind", "surrogate"], "left")
        clash = ~F.col("entity").eqNullSafe(F.col("first"))
        if not judged.where(clash).limit(1).count():
            return named.drop("tries")
        if named.agg(F.max("tries")).first()[0] >= MOST_TRIES:
            raise ValueError("no distinct surrogates are left for some kind of entity")
        left = judged.select("kind", "entity", (F.col("tries") + clash.cast("int")).alias("tries"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and their number as ``n_entities``.

    Other columns are kept; an ``n_entities`` column in ``docs`` is replaced. Null
    texts stay null with 0 entities. Equal texts get equal results.
    """
    docs = docs.drop("n_entities")
    found = F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1))
    texts = docs.where(F.col("text").rlike(ANY)).select(F.sha1(F.col("text").cast("binary")).alias("_text"), found.alias("found"))
    spots = stored(texts.dropDuplicates(["_text"]).select("_text", F.posexplode("found").alias("at", "value"))
                   .withColumn("kind", _kind(F.col("value"))).withColumn("entity", _canonical(F.col("kind"), F.col("value"))), "entities")
    named = assign_surrogates(spots, key)
    lists = (join_hot(spots.withColumn("pair", F.concat_ws("\x00", "kind", "entity")),
                      named.select(F.concat_ws("\x00", "kind", "entity").alias("pair"), "surrogate"), "pair", spread="_text", how="inner")
             .groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("at", _render(F.col("kind"), F.col("value"), F.col("surrogate")).alias("new")))).alias("_new")))
    joined = docs.withColumn("_text", F.sha1(F.col("text").cast("binary"))).join(lists, "_text", "left")
    parts = F.split("text", ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(parts, F.col("_new.new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return joined.select(*[F.when(F.col("_new").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c) for c in docs.columns],
                         F.coalesce(F.size("_new"), F.lit(0)).alias("n_entities"))
