"""Sanitising personal data, and the words that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone
numbers.  A word can reveal an entity without naming it.  How strongly it does
is estimated from the corpus: the pointwise mutual information of word and
entity, as a share of the information that the entity itself carries,

    disclosure = log(N * both / (word * entity)) / log(N / entity),

where the counts are of distinct texts.  It is 1 if the word occurs with that
entity only.  Words whose disclosure exceeds a threshold are found wherever they
occur, and generalised or removed.

Most values stand in one or two texts, which say little about a single value.
So all words of a text are also counted with the kinds of entity it has, and the
share of a word's texts with a kind is smoothed by one text more, which has the
kind as often as any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import spans
from fleetlens.llm.batches import documents
from fleetlens.llm.spans import GAP, Kind
from fleetlens.session import fresh_folder

#: Words on either side of an entity that may reveal it, and characters that are searched for them.
NEAR_WORDS, NEAR_CHARS = 5, 100
#: Least share of an entity's information that a disclosing word gives.
DISCLOSURE = 0.95
#: Least number of distinct texts that show a word beside the very same value; kinds have no such limit.
MIN_TEXTS = 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double."""
    def value(digit: Column, k: Column) -> Column:
        n = digit.cast("int") * (k % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)

    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: m.isNotNull(), "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"),
         r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(12, 19) & _passes_luhn(_digits(m)), r"[0-9](?:[\x20-]?[0-9]){11}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), r"\+[0-9]"),
)


def _is_name(word: Column) -> Column:
    """Whether a word is long enough to tell something, and no mere punctuation."""
    return (F.length(word) >= 3) & word.rlike(r"[\p{L}\p{N}]")


def _outside(text: Column, found: Column) -> Column:
    """The distinct whole words of a text that has entities, but for those that touch one."""
    words = F.split(spans.masked(text, found, lambda s: F.lit("\0")), GAP)
    return F.when(F.size(found) > 0, F.filter(F.array_distinct(words), lambda w: _is_name(w) & ~F.contains(w, F.lit("\0"))))


def _near(text: Column, span: Column) -> Column:
    """Whole words beside a span."""
    begin = F.greatest(span["start"] - NEAR_CHARS, F.lit(0))
    before = F.split(F.substring(text, begin + 1, span["start"] - begin), GAP)
    after = F.split(F.substring(text, span["end"] + 1, F.lit(NEAR_CHARS)), GAP)
    # the outermost word may be cut, and the innermost may touch the span: neither counts
    return F.filter(F.array_distinct(F.concat(
        F.slice(F.reverse(before), 2, NEAR_WORDS + 1), F.slice(after, 2, NEAR_WORDS + 1))),
        _is_name)


def _store(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _with_kinds(found: DataFrame, held: DataFrame, total: int, disclosure: float) -> DataFrame:
    """Words that disclose a kind of entity, wherever in a text they stand."""
    texts = found.where("outside IS NOT NULL").dropDuplicates(["text_hash"])
    names = [k.name for k in KINDS]
    has = [F.array_contains("base.kind", name).cast("int").alias(name) for name in names]
    shares = [(n or 0) / max(total, 1) for n in texts.select(*has).agg(*[F.sum(name) for name in names]).first()]
    both = (texts.select(*has, F.explode("outside").alias("word")).groupBy("word")
            .agg(*[F.sum(name).alias(name) for name in names]))
    strong = F.lit(False)
    for name, share in zip(names, shares):
        if 0 < share < 1:  # log(smoothed / share) / log(1 / share) >= disclosure
            strong |= (F.col(name) > 0) & ((F.col(name) + share) / (F.col("held") + 1) >= share ** (1 - disclosure))
    return both.join(held, "word").where(strong).select("word")


def disclosing_words(docs: DataFrame, found: DataFrame, folder: str, disclosure: float = DISCLOSURE,
                     min_texts: int = MIN_TEXTS) -> DataFrame:
    """Which texts hold which disclosing words: text_hash, words array<string>."""
    beside = found.select("text_hash", F.explode("near").alias("near")).select(
        "text_hash", F.col("near.entity").alias("entity"), F.explode("near.words").alias("word")).distinct()
    both = beside.groupBy("entity", "word").agg(F.count("*").alias("both")).where(F.col("both") >= min_texts)
    entities = (found.select("text_hash", F.explode("near.entity").alias("entity")).distinct()
                .groupBy("entity").agg(F.count("*").alias("texts")))
    pairs = _store(both.join(entities, "entity"), f"{folder}/pairs")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.array_distinct(F.split(text, GAP)).alias("words"))
    copies = _store(found.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1"),
                    f"{folder}/copies")
    # equal texts count once together: each of n adds 1 / n
    held = (texts.join(spans.lookup(copies, 16), "text_hash", "left")
            .select((1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode("words").alias("word"))
            .groupBy("word").agg(F.round(F.sum("part")).alias("held")))
    total = found.select("text_hash").distinct().count()
    share = (F.log(total * F.col("both") / (F.col("held") * F.col("texts")))
             / F.log((total + 1) / F.col("texts")))
    held = _store(held, f"{folder}/held")
    strong = _store(pairs.join(held, "word").where(share >= disclosure).select("word")
                    .union(_with_kinds(found, held, total, disclosure)).distinct(), f"{folder}/strong")
    return (texts.select("text_hash", F.explode("words").alias("word"))
            .join(spans.lookup(strong, 60), "word", "left_semi")
            .groupBy("text_hash").agg(F.collect_set("word").alias("words")))


def _word_spans(text: Column, words: Column) -> Column:
    """Where the words stand as whole words; ``words`` is null for most texts."""
    quoted = F.transform(words, lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                                   F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    return spans.matches(text, pattern, "term", len(KINDS), lambda m: m.isNotNull())


def _search(docs: DataFrame, disclosure: float, min_texts: int) -> DataFrame:
    """Each row's doc_id, text_hash, base and terms."""
    folder = fresh_folder(docs.sparkSession, "personal")
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        text.alias("text"), spans.find(text, KINDS).alias("base"))
    near = F.transform("base", lambda s: F.struct(F.concat_ws(":", s["kind"], s["found"]).alias("entity"),
                                                  _near(F.col("text"), s).alias("words")))
    found = _store(found.select("doc_id", "text_hash", "base", near.alias("near"),
                                _outside(F.col("text"), F.col("base")).alias("outside")), f"{folder}/found")
    words = _store(disclosing_words(docs, found, folder, disclosure, min_texts), f"{folder}/words")
    terms = (docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text"))
             .join(spans.lookup(words, 200), "text_hash")
             .select("text_hash", _word_spans(F.col("text"), F.col("words")).alias("terms")).distinct())
    return found.select("doc_id", "text_hash", "base").join(terms, "text_hash", "left").select(
        "doc_id", "text_hash", "base", F.coalesce("terms", F.array().cast(f"array<{spans.SPAN}>")).alias("terms"))


def find_personal(docs: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Find personal data, and words that disclose it, in every whole text.

    Returns one row per input row: doc_id, base (spans of the four kinds) and
    terms (spans of disclosing words).  A null or empty text has none; null ids
    and repeated rows are searched like others, and equal texts count once in
    the statistics; an empty table gives no rows.  Other columns are ignored.
    """
    return _search(docs, disclosure, min_texts).select("doc_id", "base", "terms")


def _general(span: Column) -> Column:
    """What takes a span's place: an entity's kind, ``[number]`` or ``[name]``; words in lower case are removed."""
    return (F.when(span["kind"] != "term", F.concat(F.lit("["), span["kind"], F.lit("]")))
            .when(span["found"].rlike("[0-9]"), "[number]").when(span["found"].rlike(r"^\p{Lu}"), "[name]").otherwise(""))


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with personal data and the words that disclose it generalised or removed.

    All rows and columns stay; a null text stays null.
    """
    found = _search(docs, disclosure, min_texts).select(
        "text_hash", F.array_sort(F.concat("base", "terms")).alias("spans")).where(F.size("spans") > 0)
    each = _store(found.dropDuplicates(["text_hash"]), fresh_folder(docs.sparkSession, "personal-spans"))
    return spans.replace_in_texts(docs, each, _general)


def personal_job(spark: SparkSession, root: str) -> DataFrame:
    """Search the whole ``documents`` table: counts and positions per document."""
    every = F.array_sort(F.concat("base", "terms"))
    return find_personal(documents(spark, root)).select(
        "doc_id", *[spans.count(F.col("base"), k.name).alias(f"n_{k.name}") for k in KINDS],
        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"), spans.written(every).alias("spans"),
        F.size("terms").cast("long").alias("n_term"))


def sanitised_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without personal data."""
    return sanitise(documents(spark, root))
