"""Personal data and the terms that give it away, found with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Each pattern starts where a run of its first characters starts or where the
# last match ended, and repeats possessively: same matches, but linear time and
# constant stack on very long runs.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this has none of the pattern above.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_LETTER = r"[\p{L}\p{M}\p{N}]"
_NO_WORD = r"[^\p{L}\p{M}\p{N}]+"
_SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"


def occurrences(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, value), in code points, end exclusive.

    The lengths of the parts between the matches and of the matches themselves
    add up to the positions.
    """
    pattern = F.lit(pattern)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(values)).alias("gap"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.when(F.size(values) > 0, F.aggregate(pieces, start, step)["found"]).otherwise(start["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        doubled = F.transform(
            F.split(F.reverse(digits), "(?!^)(?!$)"),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
        )
        return F.length(digits).between(14, 19) & (F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers, by start, then kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind, order) for order, kind in enumerate(KINDS)]))


def _spans_of(text: Column, kind: str, order: int) -> Column:
    def named(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            F.lit(order).alias("kind_order"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
            span["value"].alias("value"),
        )

    spans = F.transform(F.filter(occurrences(text, _PATTERNS[kind]), lambda s: _valid(kind, s["value"])), named)
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_SPAN))


def _words(text: Column) -> Column:
    """The distinct words of a text, as they are written."""
    return F.array_distinct(F.filter(F.split(text, _NO_WORD), lambda w: w != ""))


def _terms(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(_words(text), F.lower))


def disclosing_terms(named: DataFrame, docs: DataFrame, threshold: float, min_texts: int) -> DataFrame:
    """(entity, terms): the words that tell most of what there is to know about an entity.

    ``named`` has the distinct texts with entities (text_md5, text, base).
    The pointwise mutual information of term and entity is taken as a share of
    the entity's own information content; terms at or above ``threshold``
    disclose.  All counts are of distinct whole texts in ``docs``, and a pair
    needs ``min_texts`` of them.
    """
    texts = docs.where("text is not null").groupBy(F.md5("text")).agg(F.first(_terms(F.col("text"))).alias("terms"))
    seen = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("term_n")).where(F.col("term_n") >= min_texts)
    total = docs.agg(F.greatest(F.count_distinct(F.md5("text")), F.lit(2)).alias("total"))
    mentions = _mentions(named)
    frequent = mentions.groupBy("entity").agg(F.count("*").alias("entity_n")).where(F.col("entity_n") >= min_texts)
    # one row for each text, so that its words are split once and a frequent entity's texts stay apart
    entities = mentions.join(frequent, "entity").groupBy("text_md5").agg(F.collect_list(F.struct("entity", "entity_n")).alias("entities"))
    pairs = (
        named.join(entities, "text_md5")
        .select("entities", F.explode(_terms(F.col("text"))).alias("term"))
        .select("term", F.inline("entities"))
        .groupBy("entity", "entity_n", "term")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= min_texts)
    )
    gain = F.log(F.col("total") * F.col("together") / (F.col("term_n") * F.col("entity_n")))
    return (
        pairs.join(seen, "term")
        .join(F.broadcast(total))
        .where(gain >= threshold * F.log(F.col("total") / F.least(F.col("entity_n"), F.col("total") - 1)))
        .groupBy("entity")
        .agg(F.collect_list("term").alias("terms"))
    )


def _mentions(named: DataFrame) -> DataFrame:
    return named.select("text_md5", F.explode(F.array_distinct(F.transform("base", lambda s: s["value"]))).alias("entity"))


def _term_spans(text: Column, base: Column, terms: Column) -> Column:
    """Every occurrence of ``terms`` as a whole word of the text, outside the spans of ``base``."""
    written = F.filter(_words(text), lambda w: F.array_contains(terms, F.lower(w)))
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join(written, "|"), F.lit(f")(?!{_LETTER})"))
    free = F.filter(occurrences(text, pattern), lambda w: ~F.exists(base, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return F.transform(
        free,
        lambda w: F.struct(
            w["start"].alias("start"),
            F.lit(len(KINDS)).alias("kind_order"),
            w["end"].alias("end"),
            F.lit(TERM).alias("kind"),
            F.lower(w["value"]).alias("value"),
        ),
    )


def _spans_by_text(docs: DataFrame, threshold: float = 0.8, min_texts: int = 3) -> DataFrame:
    """(text_md5, spans) of each distinct text that has any."""
    shared_dir(docs.sparkSession)
    found = docs.where("text is not null").select(F.md5("text").alias("text_md5"), "text", base_spans(F.col("text")).alias("base"))
    # texts without an entity are not carried along
    found = found.select("text_md5", F.when(F.size("base") > 0, F.col("text")).alias("text"), "base")
    named = stored(found.groupBy("text_md5").agg(F.first("text").alias("text"), F.first("base").alias("base")).where("text is not null"))
    telling = disclosing_terms(named, docs, threshold, min_texts).checkpoint()
    terms = _mentions(named).join(telling, "entity").groupBy("text_md5").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    spans = F.when(F.col("terms").isNotNull(), F.array_sort(F.concat("base", _term_spans(F.col("text"), F.col("base"), F.col("terms")))))
    return stored(named.join(terms, "text_md5", "left").select("text_md5", F.coalesce(spans, "base").alias("spans")))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, min_texts: int = 3) -> DataFrame:
    """Spans to sanitise in every text of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, text_md5 and spans, an array of
    (start, kind_order, end, kind, value) sorted by start, then kind.  Besides
    the four base kinds, kind ``term`` marks every occurrence of a word that
    discloses an entity by their co-occurrence in the corpus (see
    ``disclosing_terms``), in the texts that name that entity.  A null text has
    no spans and a null text_md5; repeated rows are repeated; other columns are
    ignored.  Near copies count as texts of their own.
    """
    spans = _spans_by_text(docs.select("text"), threshold, min_texts)
    rows = docs.select("doc_id", F.md5("text").alias("text_md5"))
    return rows.join(spans, "text_md5", "left").select("doc_id", "text_md5", F.coalesce("spans", F.array().cast(_SPAN)).alias("spans"))


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first names the place."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
        new = F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(kept, label)).alias("parts"))
        return F.when(span["start"] < state["at"], longer).otherwise(new)

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def sanitise(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with the spans of ``find_personal_data`` generalised in ``text``; all columns and rows are kept."""
    spans = _spans_by_text(docs.select("text"), **options).toDF("_md5", "_spans")
    joined = docs.withColumn("_key", F.md5("text")).join(spans, F.col("_key") == F.col("_md5"), "left")
    changed = F.when(F.col("_spans").isNotNull(), generalised(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return joined.select(*[changed.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
