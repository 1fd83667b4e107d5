"""Personal data replaced by keyed surrogates of the same kind, with DataFrame functions only.

Email addresses, phone, card and social security numbers, IPv4 addresses, names behind a title and
secrets are found by one pattern. A surrogate depends on the key and the entity alone, so an entity
gets the same one everywhere. A first name and a surname are drawn each on its own, so a person keeps
the surname when mentioned without the first name. A surrogate keeps the kind's format: separators,
number of digits, country code, trunk digit and card network, the title and with it the gender, and
the script of a name. Numbers are permuted
within their format, so two never become one; for the other kinds that is checked over all documents
and all surrogates are drawn anew if it ever fails.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import written

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н"
LABELS = "password|passwd|secret|token|api_?key"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"\p{Lu}[\p{L}'’-]+"
#: Phone numbers without a country code. Dates, versions and figures have other groups of digits.
_NATIONAL = "|".join([
    r"(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}",
    r"\(0[1-9]\d{0,3}\)[ /-]?\d(?:[ -]?\d){4,8}",
    r"0[1-9]\d{1,3}(?: ?[/-] ?| )(?!\d{4}-\d{2}-\d{2})\d(?:[ -]?\d){5,7}",
    r"0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})",
])
ENTITY = "|".join([
    rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? {_NAME}(?: {_NAME})?",
    r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    rf"(?i:\b(?:{LABELS})\s{{0,3}}[=:]\s{{0,3}}[\"']?)[^\s\"']{{7,}}[^\s\"'.,;:!?)]",
    rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d.]*\d)",
    r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    rf"(?<![\w+-])(?<!\d[.,/])(?:{_NATIONAL})(?![\w-]|[.,/]\d)",
])
#: North American phone numbers, and the country codes that a number may begin with where nothing separates them.
AMERICAN = r"^(?:\+?1[ .-]?)?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-]?)\d{3}[ .-]?\d{4}$"
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Every entity has one of these; most texts have none and are passed over quickly.
HINT = rf"[0-9@=:]|(?:{FEMALE}|{MALE})\.? \p{{Lu}}"

_LATIN = [c + v for c in "bcdfghjklmnprstvwxyz" for v in "aeiou"]
_CYRILLIC = [c + v for c in "бвгджзклмнпрстфхцчшщ" for v in "аеиоу"]


def _text(column: Column) -> Column:
    return column.cast("string")


def _number(seed: Column) -> Column:
    """A keyed number below 2**52."""
    return F.conv(F.substring(F.sha2(seed, 256), 1, 13), 16, 10).cast("long")


def _permuted(left: Column, right: Column, above: Column, below: Column, seed: Column) -> Column:
    """A keyed permutation of all pairs (left < above, right < below): a Feistel network of six rounds."""
    def turn(pair: Column, k: Column) -> Column:
        added = _number(F.concat_ws("/", seed, _text(k), _text(F.when(k % 2 == 0, pair.right).otherwise(pair.left))))
        return F.struct(F.when(k % 2 == 0, (pair.left + added) % above).otherwise(pair.left).alias("left"),
                        F.when(k % 2 == 1, (pair.right + added) % below).otherwise(pair.right).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(6))), F.struct(left.alias("left"), right.alias("right")), turn)


def _digits(entity: Column, seed: Column) -> Column:
    """Other digits at the same places; a country code and the first digit of a card or national phone number stay.

    A North American number has the same surrogate digits however it is written, with a country code or without.
    """
    american = entity.rlike(AMERICAN)
    kept = F.when(american, F.regexp_extract(entity, r"^(?:\+?1[ .-]?)?\(?\d", 0)).otherwise(F.regexp_extract(entity, rf"^(?:\+\d{{1,3}}(?=[ .(-])|\+{COUNTRY}|(?!\d{{3}}-\d{{2}}-\d{{4}}$)(?:1[ .-](?=\(?\d{{3}}[) .-]))?\(?\d)", 0))
    told = F.when(american, F.concat(F.lit("1/"), F.right(kept, F.lit(1)))).otherwise(kept)
    rest = F.substring(entity, F.length(kept) + 1, F.length(entity))
    old = F.regexp_replace(rest, r"\D", "")
    half = F.floor(F.length(old) / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    pair = _permuted(F.substring(old, F.lit(1), half).cast("long"), F.substring(old, half + 1, F.length(old)).cast("long"), power(half),
                     power(F.length(old) - half), F.concat_ws("/", seed, told, _text(F.length(old))))
    new = F.concat(F.lpad(_text(pair.left), half, F.lit("0")), F.lpad(_text(pair.right), F.length(old) - half, F.lit("0")))
    at = lambda i: F.length(F.regexp_replace(F.substring(rest, F.lit(1), i), r"\D", ""))
    put = F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.when(
        F.substring(rest, i, F.lit(1)).rlike("[0-9]"), F.substring(new, at(i), F.lit(1))).otherwise(F.substring(rest, i, F.lit(1))))
    return F.concat(kept, F.array_join(put, ""))


def _address(entity: Column, seed: Column) -> Column:
    octets = F.transform(F.split(entity, r"\."), lambda x: x.cast("long"))
    half = F.lit(65536).cast("long")
    pair = _permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], half, half, seed)
    return F.concat_ws(".", *(_text(x) for side in (pair.left, pair.right) for x in (F.floor(side / 256), side % 256)))


def _syllables(hashed: Column, first: int, count: int, script: list[str]) -> Column:
    """``count`` syllables by the hexadecimal digits from place ``first`` on."""
    table = F.array(*map(F.lit, script))
    pick = lambda k: F.conv(F.substring(hashed, first + 4 * k, 4), 16, 10).cast("int") % len(script)
    return F.concat(*(F.get(table, pick(k)) for k in range(count)))


def _name(entity: Column, seed: Column) -> Column:
    """The title, then a surrogate for each name; a single name is a surname, and a genitive ending stays."""
    title = F.regexp_extract(entity, rf"^(?:{FEMALE}|{MALE})\.? ", 0)
    female = title.rlike(f"^(?:{FEMALE})")
    names = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    ending = F.regexp_extract(entity, "['’]s?$", 0)

    def drawn(name: Column, part: str, latin: Column, cyrillic: Column) -> Column:
        hashed = F.sha2(F.concat_ws("/", seed, F.lit(part), name), 256)
        return F.initcap(F.when(name.rlike(r"^\p{IsCyrillic}"), F.concat(_syllables(hashed, 1, 5, _CYRILLIC), cyrillic)).otherwise(
            F.concat(_syllables(hashed, 1, 5, _LATIN), latin)))
    last = drawn(F.regexp_replace(F.element_at(names, -1), "['’]s?$", ""), "surname", F.lit(""), F.lit(""))
    first = drawn(names[0], "first name", F.when(female, "na").otherwise("n"), F.when(female, "на").otherwise("н"))
    return F.concat(title, F.when(F.size(names) > 1, F.concat(first, F.lit(" "))).otherwise(""), last, ending)


def surrogate(entity: Column, key: str, draws: dict[str, int] | None = None) -> Column:
    """The surrogate of an entity found by ``ENTITY``; ``draws`` has the entities that aren't drawn for the first time."""
    again = F.try_element_at(F.from_json(F.lit(json.dumps(draws)), "map<string,int>"), canonical(entity)) if draws else F.lit(0)
    seed = F.concat_ws("/", F.lit(key), _text(F.coalesce(again, F.lit(0))))
    hashed = F.sha2(F.concat_ws("/", seed, canonical(entity)), 256)
    labelled = F.regexp_extract(entity, rf"^(?i:(?:{LABELS})\s*[=:]\s*[\"']?)", 0)
    size = F.length(entity) - F.length(labelled)
    return (F.when(entity.contains("@"), F.concat(_syllables(hashed, 1, 5, _LATIN), F.lit("."), _syllables(hashed, 25, 5, _LATIN), F.lit("@mail.example")))
            .when(entity.rlike("^A[KS]IA[0-9A-Z]{16}$"), F.concat(F.substring(entity, 1, 4), F.upper(F.substring(hashed, 1, 16))))
            .when(labelled != "", F.concat(labelled, F.substring(F.repeat(hashed, F.ceil(size / 64).cast("int")), F.lit(1), size)))
            .when(entity.rlike(r"^\p{L}"), _name(entity, seed))
            .when(entity.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _address(entity, seed))
            .otherwise(_digits(entity, seed)))


def canonical(entity: Column) -> Column:
    """What makes two mentions the same entity: email addresses ignore case."""
    return F.when(entity.contains("@"), F.lower(entity)).otherwise(entity)


def entities(text: Column) -> Column:
    """All entities of a text in order; none for a null text."""
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    return F.when(text.rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def clashes(found: DataFrame, key: str, draws: dict[str, int]) -> DataFrame:
    """Entities (canonical) of ``found(entity)`` to be drawn again.

    Of several with the same surrogate, one keeps it; one whose surrogate is itself is drawn again.
    """
    drawn = found.select(canonical(F.col("entity")).alias("canonical"), surrogate(F.col("entity"), key, draws).alias("surrogate"))
    kept = drawn.groupBy("surrogate").agg(F.min("canonical").alias("low"), F.max("canonical").alias("high")).where("low <> high or low = surrogate")
    return drawn.join(kept, "surrogate").where("canonical <> low or canonical = surrogate").select("canonical").distinct()


def distinct_draws(found: DataFrame, key: str) -> dict[str, int]:
    """How often entities had to be drawn again until all surrogates differ; only clashing ones are, so that ends soon."""
    draws: dict[str, int] = {}
    while again := [r[0] for r in clashes(found, key, draws).collect()]:
        draws |= {entity: draws.get(entity, 0) + 1 for entity in again}
    return draws


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Replace the entities in column ``text`` and add their number as ``n_replaced``.

    All other columns stay, but for an existing ``n_replaced``. Null texts stay null and an empty
    table stays empty. Whoever has the key can find an entity's surrogate, so keep it secret.
    """
    found = written(documents.select(F.explode(entities(F.col("text"))).alias("entity")).distinct(), "entities")
    tasks = 4 * documents.sparkSession.sparkContext.defaultParallelism  # an entity is a few bytes but much work
    draws = distinct_draws(found.repartition(tasks, "entity"), key)
    named = documents.withColumn("n_replaced", entities(F.col("text")))
    between = F.split("text", ENTITY, -1)
    new = F.concat(F.transform("n_replaced", lambda e: surrogate(e, key, draws)), F.array(F.lit("")))
    text = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")
    return named.withColumn("text", F.when(F.size("n_replaced") > 0, text).otherwise(F.col("text"))).withColumn(
        "n_replaced", F.when(F.col("n_replaced").isNull(), 0).otherwise(F.size("n_replaced")))


def surrogate_key(spark: SparkSession) -> str:
    """The secret of setting ``spark.macrotide.surrogate.key``; a fixed one, fit for trials only, if unset."""
    return spark.conf.get("spark.macrotide.surrogate.key", "trial key")


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates for personal data: doc_id, text, n_replaced."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return replace_entities(documents, surrogate_key(spark))
