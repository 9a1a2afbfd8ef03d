"""Personal data: fixed patterns plus terms that give a protected value away.

Mail addresses, network addresses, card and phone numbers are the protected values. Removing
them is not enough where the words around them identify the same person: a name that appears
only beside one address reveals that address. Corpus co-occurrence measures this. A term
discloses a value to the degree that their pointwise mutual information reaches the value's
own information content; above one threshold a term is generalised, above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, saved
from tessera.operators.rows import with_columns_once

# Matching starts where the previous match ended or where no earlier start could match, and
# never gives characters back, so time grows with the length of the text only.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
IP_UP_TO_255 = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

# Characters beside a protected value whose words count as its context.
CONTEXT = 60
MIN_TERM_LENGTH = 3
# Documents in which a term must stand beside a value before the estimate is trusted.
MIN_SUPPORT = 3
GENERALISE_AT = 0.9
REMOVE_AT = 0.98
# Rows of a table that is sent to every task, at most.
MAX_SENT = 200_000

# Matches whose positions are worked out together.
BLOCK = 256

SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"


def spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` in order, with code-point positions (end exclusive)."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # What lies between the matches gives their positions.
    pairs = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda before, value: F.struct(before.alias("b"), value.alias("v"))
    )

    def end_after(at: Column, pair: Column) -> Column:
        return at + F.length(pair["b"]) + F.length(pair["v"])

    def add(acc: Column, pair: Column) -> Column:
        end = end_after(acc["at"], pair)
        span = F.struct(F.lit(kind).alias("kind"), (end - F.length(pair["v"])).alias("start"), end.alias("end"), pair["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    def positions(block: Column, begin: Column) -> Column:
        return F.aggregate(block, F.struct(begin.alias("at"), F.array().cast(f"array<{SPAN}>").alias("out")), add, lambda acc: acc["out"])

    def in_blocks(pairs: Column) -> Column:
        # Adding to an array copies it, so arrays grow by blocks of matches.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), lambda k: F.slice(pairs, k * BLOCK + 1, F.lit(BLOCK)))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("out"))
        begins = F.aggregate(
            blocks,
            start,
            lambda acc, block: F.struct(F.aggregate(block, acc["at"], end_after).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")),
            lambda acc: acc["out"],
        )
        return F.flatten(F.zip_with(blocks, begins, positions))

    # The one-element array holds the matches, so that they are searched for once.
    return F.get(
        F.transform(F.array(pairs), lambda p: F.when(F.size(p) > BLOCK, in_blocks(p)).otherwise(positions(p, F.lit(0).cast("long")))), F.lit(0)
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_UP_TO_255)
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _valid_spans(text: Column, kind: str) -> Column:
    return F.filter(spans(text, F.lit(KINDS[kind]), kind), lambda s: _valid(kind, s["value"]))


def _may_hold(text: Column) -> dict[str, Column]:
    """By kind, a quick test that every text with such a value passes."""
    return {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike("[0-9][ -]?[0-9]"),
        "phone": F.contains(text, F.lit("+")),
    }


def with_private(docs: DataFrame) -> DataFrame:
    """Add ``_private``: the spans of protected values, by kind and then by start; null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    may_hold = _may_hold(text)
    none = F.array().cast(f"array<{SPAN}>")
    found = {}
    for kind in KINDS:
        found[f"_{kind}"] = F.when(may_hold[kind], _valid_spans(text, kind)).otherwise(none)
    df = with_columns_once(docs, found)
    return with_columns_once(df, {"_private": F.concat(*found)}).drop(*found)


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda t: F.length(t) >= MIN_TERM_LENGTH)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """The terms that give a protected value of ``docs`` (text) away: ``term`` and whether to ``remove`` it."""
    span, text = F.col("_span"), F.col("text")
    before = F.substr(text, F.greatest(span["start"] - CONTEXT, F.lit(0)).cast("int") + 1, F.least(span["start"], F.lit(CONTEXT)).cast("int"))
    after = F.substr(text, span["end"].cast("int") + 1, F.lit(CONTEXT))
    # A word cut at the outer edge is no term.
    before = F.when(span["start"] > CONTEXT, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    after = F.when(F.length(after) == CONTEXT, F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after)
    value = F.concat_ws(":", span["kind"], F.lower(F.regexp_replace(span["value"], "[ ()-]", "")))
    private = with_private(docs.select("text")).withColumn("_row", F.monotonically_increasing_id())
    near = private.select("_row", "text", F.explode("_private").alias("_span")).select(
        "_row", value.alias("value"), F.explode(F.array_union(_terms(before), _terms(after))).alias("term")
    )
    near = saved(near.distinct())
    together = near.groupBy("value", "term").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= MIN_SUPPORT)
    with_value = near.select("_row", "value").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    with_term = (
        docs.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_term"))
    )
    measured = together.join(with_value, "value").join(with_term, "term").crossJoin(F.broadcast(docs.agg(F.count(F.lit(1)).alias("n"))))
    # Mutual information over the value's own information; 1 when the term occurs only with the value.
    information = F.log(F.col("n") / F.col("n_value"))
    disclosure = F.when(information > 0, 1 + F.log(F.col("n_both") / F.col("n_term")) / information).otherwise(0.0)
    telling = measured.groupBy("term").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_AT)
    return telling.select("term", (F.col("disclosure") >= REMOVE_AT).alias("remove"))


def _small_to_all(df: DataFrame) -> DataFrame:
    """``df``, saved, and sent to every task when it is joined, unless it has too many rows for that."""
    df = saved(df)
    return F.broadcast(df) if df.count() <= MAX_SENT else df


def with_disclosing_terms(docs: DataFrame) -> DataFrame:
    """Add ``_generalise`` and ``_remove``: the disclosing terms of each text, wherever they stand in it."""
    # Equal texts have equal terms, so a text's hash can stand for its rows.
    key = F.xxhash64("text")
    terms = docs.select(key.alias("_text"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    terms = terms.join(_small_to_all(disclosing_terms(docs)), "term").groupBy("_text").agg(
        F.array_sort(F.collect_set(F.when(~F.col("remove"), F.col("term")))).alias("_generalise"),
        F.array_sort(F.collect_set(F.when(F.col("remove"), F.col("term")))).alias("_remove"),
    )
    none = F.array().cast("array<string>")
    found = docs.withColumn("_text", key).join(_small_to_all(terms), "_text", "left").drop("_text")
    return found.withColumns({name: F.coalesce(name, none) for name in ("_generalise", "_remove")})


def _any_of(terms: Column) -> Column:
    """A pattern for the terms as whole words in any case; for no terms, one that never matches."""
    words = F.concat(F.lit(r"(?<!\p{L})(?iu:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(terms) > 0, words).otherwise(F.lit(r"(?!)"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: protected values, then disclosing terms.

    Spans are structs (kind, start, end, value). Empty and null texts have none; repeated rows
    each get their own result.
    """
    found = with_private(with_disclosing_terms(docs.select("doc_id", "text")))
    terms, none = F.concat("_generalise", "_remove"), F.array().cast(f"array<{SPAN}>")
    found = with_columns_once(found, {"_found": F.when(F.size(terms) > 0, spans(F.col("text"), _any_of(terms), "term")).otherwise(none)})
    outside = F.filter(
        "_found", lambda t: ~F.exists("_private", lambda p: (p["start"] < t["end"]) & (t["start"] < p["end"]))
    )
    return found.select("doc_id", F.concat("_private", outside).alias("spans"))


def _replaced(text: Column, kind: str) -> Column:
    """``text`` with the valid values of one kind replaced by the kind's name in brackets."""
    pattern = F.lit(KINDS[kind])

    def piece(before: Column, value: Column) -> Column:
        return F.concat(before, F.when(value.isNull(), "").when(_valid(kind, value), f"[{kind.upper()}]").otherwise(value))

    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), piece), "")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values and disclosing terms taken out of the text.

    Values become their kind in brackets, generalised terms ``[TERM]``; removed terms vanish.
    Where a card number and an address share digits the card number is replaced first. Texts
    without either, null ones included, stay as they are.
    """
    marked = with_disclosing_terms(docs)
    # Values go first, so that no term inside one breaks it.
    for kind in ("email", "phone", "card", "ip"):
        old = F.col("_old")
        marked = with_columns_once(marked.withColumnRenamed("text", "_old"), {"text": F.when(_may_hold(old)[kind], _replaced(old, kind)).otherwise(old)}).drop("_old")
    for terms, instead in (("_remove", ""), ("_generalise", "[TERM]")):
        replaced = F.regexp_replace(F.col("text"), _any_of(F.col(terms)), F.lit(instead))
        marked = marked.withColumn("text", F.when(F.size(terms) > 0, replaced).otherwise(F.col("text")))
    return marked.select(*docs.columns)


def _listed(spans_column: Column) -> Column:
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def privacy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = private_spans(documents(spark, folder))
    counts = [_number(kind).alias(f"n_{kind}") for kind in KINDS]
    values = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_listed(values), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
