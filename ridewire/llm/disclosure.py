"""Find personal data, and the words that give it away, and take both out of the text.

Addresses, card numbers and the like follow patterns. A word that keeps turning up beside
one of them, such as the name of an account's owner, reveals it even after it is removed.
How much a word reveals is estimated from the corpus: once the word is known, how many bits
of doubt are left whether the entity stands in the same text. This doesn't depend on how
large the corpus is. Words that leave little doubt are removed, those that leave a little
more are made general.

Only DataFrame functions are used, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.small_tables import broadcast_if_small
from ridewire.sources.tables import cut_lineage

# Each kind's pattern. Repetition is possessive, and a match starts where a run of its
# characters starts or the last match ended, so the time is in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"
# What stands in the clean text for an entity or a revealing word.
LABELS = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "generalise": "[word]", "remove": ""}
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    digits = F.reverse(_digits(value))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, place: sum_ + worth(place))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.rlike(OCTET)),
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _placed(text: Column, found: Column, pattern: Column, kind: str) -> Column:
    """Spans of all matches: what lies between them tells where each one starts."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    matches = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def append(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    placed = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), append, lambda done: done["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(none)


def find_entities(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``entities``, the spans that match a pattern and its check, by kind and start."""
    found = docs.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"_{kind}") for kind, p in PATTERNS.items()])
    spans = [
        F.filter(_placed(F.col("text"), F.col(f"_{kind}"), F.lit(pattern), kind), lambda span: VALID[kind](span["value"]))
        for kind, pattern in PATTERNS.items()
    ]
    return found.select(*docs.columns, F.concat(*spans).alias("entities"))


def _words(text: Column) -> Column:
    """Lower-case words of three letters or more."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: F.length(word) >= 3)


def revealing_words(found: DataFrame, remove_bits: float, generalise_bits: float, min_contexts: int) -> DataFrame:
    """(word, action) for the words that reveal an entity of ``found``; action is remove or generalise.

    Everything is counted in distinct texts, so copies of a document prove nothing. A word
    and an entity meet in a text that has both, wherever they stand in it, and have to meet
    in at least ``min_contexts`` texts. Words of an address's domain don't count, as it names no person.
    """
    values = F.array_distinct(F.transform("entities", lambda e: F.lower(e["value"])))
    with_entities = found.where(F.size("entities") > 0).select("text", values.alias("values")).dropDuplicates(["text"])
    # Stored, as two counts read it and finding the entities costs more than anything else here.
    texts = cut_lineage(with_entities.select("values", F.array_distinct(_words(F.col("text"))).alias("words")))
    each = texts.select(F.explode("values").alias("entity"), "words")
    entities = cut_lineage(each.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= min_contexts))
    most = entities.agg(F.max("n_entity")).first()[0]
    if most is None:
        return found.sparkSession.createDataFrame([], "word string, action string")
    in_text = found.where("text is not null").select("text").distinct().select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    counts = cut_lineage(in_text.groupBy("word").agg(F.count(F.lit(1)).alias("n_word")).where(F.col("n_word") >= min_contexts))
    # A word in many more texts than an entity leaves too much doubt, however often they meet.
    # The commonest words make up most of a text, so they go before any pair is counted.
    spread = 2.0**generalise_bits
    common = counts.where(F.col("n_word") > most * spread).select("word")
    pairs = each.join(broadcast_if_small(entities), "entity").select("entity", "n_entity", F.explode("words").alias("word"))
    pairs = pairs.where(~F.substring_index("entity", "@", -1).contains(F.col("word"))).join(broadcast_if_small(common), "word", "left_anti")
    met = pairs.groupBy("entity", "n_entity", "word").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_contexts)
    doubt = -F.log2(F.col("n_both") / F.col("n_word"))
    revealed = met.join(counts, "word").groupBy("word").agg(F.min(doubt).alias("bits"))
    action = F.when(F.col("bits") <= remove_bits, "remove").otherwise("generalise")
    return revealed.where(F.col("bits") <= generalise_bits).select("word", action.alias("action"))


def words_by_document(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(word_doc, remove, generalise): for each document with revealing words a pattern of each action's words."""

    def pattern(action: str) -> Column:
        own = F.array_sort(F.collect_set(F.when(F.col("action") == action, F.col("word"))))
        return F.when(F.size(own) > 0, F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(own, "|"), F.lit(r")(?!\p{L})"))).alias(action)

    in_text = docs.select(F.col("doc_id").alias("word_doc"), F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    return in_text.join(broadcast_if_small(words), "word").groupBy("word_doc").agg(pattern("remove"), pattern("generalise"))


def _clean(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by their labels.

    Spans that overlap are replaced as one, so no part of any stays. It gets the label of
    its first entity, or of its first word if it has none.
    """
    labels = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(done: Column, span: Column) -> Column:
        before = F.concat(done["out"], labels[done["kind"]], F.substring(text, done["at"] + 1, span["start"] - done["at"]))
        apart = F.struct(span["end"].alias("at"), span["kind"].alias("kind"), before.alias("out"))
        kind = F.when(done["kind"].isin(*PATTERNS), done["kind"]).when(span["kind"].isin(*PATTERNS), span["kind"]).otherwise(done["kind"])
        merged = F.struct(F.greatest(done["at"], span["end"]).alias("at"), kind.alias("kind"), done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], apart).otherwise(merged)

    def rest(done: Column) -> Column:
        return F.concat(done["out"], labels[done["kind"]], F.substring(text, done["at"] + 1, F.length(text)))

    # The label of a removed word is empty, so the fold starts as if after one.
    none = F.struct(F.lit(0).alias("at"), F.lit("remove").alias("kind"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, none, replace, rest)).otherwise(text)


def sanitise(
    docs: DataFrame,
    remove_bits: float = 1.0,
    generalise_bits: float = 2.0,
    min_contexts: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Personal data and revealing words of every row of ``docs``, and the text without them.

    Returns doc_id, entities and words (spans: kind, start, end in code points, value),
    clean_text, and the struct ``row`` of the columns that came. Entities are e-mail and IP addresses, card and phone numbers. A word is
    removed if it leaves at most ``remove_bits`` of doubt about an entity, which one bit does
    where every second text with the word has the entity, and replaced by a general label up
    to ``generalise_bits``. A null text has no spans and stays null; repeated
    rows are treated alike. An empty table gives an empty result.
    """
    plain_columns = [F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")]
    plain = docs.select(*plain_columns)
    found = find_entities(docs.select(*plain_columns, F.struct("*").alias("row")))
    words = cut_lineage(revealing_words(found, remove_bits, generalise_bits, min_contexts))
    pattern_bytes = F.octet_length(F.concat_ws("", "remove", "generalise"))
    by_document = broadcast_if_small(cut_lineage(words_by_document(plain, words)), pattern_bytes)
    joined = found.join(by_document, F.col("doc_id").eqNullSafe(F.col("word_doc")), "left")

    def spans_of(action: str) -> Column:
        matches = F.regexp_extract_all("text", F.col(action), F.lit(0))
        none = F.array().cast(f"array<{SPAN}>")
        return F.when(F.col(action).isNotNull(), _placed(F.col("text"), matches, F.col(action), action)).otherwise(none)

    entities = F.coalesce("entities", F.array().cast(f"array<{SPAN}>")).alias("entities")
    words_found = F.array_sort(F.concat(spans_of("generalise"), spans_of("remove"))).alias("words")
    spans = joined.select("doc_id", "text", "row", entities, words_found)
    clean = _clean(F.col("text"), F.concat("entities", "words")).alias("clean_text")
    return spans.select("doc_id", "entities", "words", clean, "row")
