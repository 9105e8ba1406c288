"""Benchmark passages in texts, also where numbers, names or units were exchanged.

Texts and benchmark items are brought to templates: numbers, units and names
become typed placeholders. Windows of template words are joined by hash, and
windows that follow each other at one distance form a passage. Where a passage
has placeholders, the words behind them are compared: each word of the item must
stand for one and the same word of the text throughout, else the passage only
looks alike.

Windows with few ordinary words would match any row of numbers or names, so a
text's hash of them is that of the exact words in lower case. In a text in Title
Case nearly every word looks like a name, so that its windows are of this kind.
Items have both hashes, and a template in which names are ordinary words for
texts in lower case or capitals; copies are found in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import BLANKS, written

#: Template words in a window, how many of them must be ordinary words, and words that make a passage.
WINDOW, LEAST_PLAIN, PASSAGE = 8, 4, 13
#: Words that an item has at least; shorter ones can't be told from ordinary phrases.
SHORTEST_ITEM = 4
NUMBER, UNIT, NAME = "#", "~", "@"
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hours minutes seconds days weeks "
    "months years percent dollars euros cents usd eur gbp meters metres miles feet inches grams kilograms liters litres"
).split()
#: Item windows that are sent to every task; more are joined by a shuffle.
MOST_SENT = 1_000_000


#: Capital letters of the Latin, Greek, Cyrillic and Armenian scripts, and their small ones.
CAPITALS = "".join(c for c in map(chr, range(0x590)) if len(c.lower()) == 1 and c.lower() != c)
SMALL = "".join(c.lower() for c in CAPITALS)


def lowered(text: Column) -> Column:
    """``text`` with small letters; cheaper to start than ``lower``, which loads full case tables."""
    return F.translate(text, CAPITALS, SMALL)


def plain_words(text: Column) -> Column:
    """Words in lower case without punctuation, one for each template word."""
    kept = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{NAME}\x20\x09-\x0D]+", "")
    return F.array_remove(F.split(lowered(kept), BLANKS), "")


def template(text: Column) -> Column:
    """``text`` in lower case with placeholders for numbers, units after them, and names.

    A name is a capitalised word within a sentence; words all in capitals are none.
    """
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:] )\p{Lu}\p{Ll}\p{L}*", NAME)
    kept = F.regexp_replace(named, rf"[^\p{{L}}\p{{N}}{NAME}\x20\x09-\x0D]+", "")
    numbered = F.regexp_replace(lowered(kept), r"\p{N}+", NUMBER)
    return F.regexp_replace(numbered, rf"(?<={NUMBER} ?)(?:{'|'.join(UNITS)})(?!\p{{L}})", UNIT)


def template_words(text: Column) -> Column:
    return F.array_remove(F.split(template(text), BLANKS), "")


def is_slot(word: Column) -> Column:
    return word.rlike(f"[{NUMBER}{UNIT}{NAME}]")


def _starts(words: Column) -> Column:
    """Places of window starts, from 1; none if there are fewer words than a window has."""
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))


def _few_plain(window: Column) -> Column:
    """Whether a window has too few ordinary words to be matched by its template."""
    return F.array_join(window, " ").rlike(rf"^(?:[^{NUMBER}{UNIT}{NAME}]*+[{NUMBER}{UNIT}{NAME}][^ ]*+){{{WINDOW - LEAST_PLAIN + 1}}}")


def item_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(hash, item, item_at, needed, named): windows of all items, in each form that a text may give them.

    An item's first word is capitalised as any sentence's, but looks like a name
    where a text goes on with it after a comma or colon; its window has that
    form too, which is ``named``.
    """
    text = F.ltrim(F.coalesce(F.col(text_col), F.lit("")))
    within = F.concat(F.lit("a "), F.upper(F.substring(text, 1, 1)), F.substring(text, F.lit(2), F.length(text)))
    as_name = F.slice(template_words(within), F.lit(2), F.greatest(F.lit(0), F.size(template_words(within)) - 1))
    forms = [(False, template_words(text)), (False, template_words(lowered(text))), (True, as_name)]
    windows = (
        benchmark.select(
            F.col(item_col).alias("item"), plain_words(text).alias("exact"),
            F.explode(F.array(*[F.struct(F.lit(named).alias("named"), words.alias("words")) for named, words in forms])).alias("form"),
        )
        .select("item", "exact", "form.*")
        .select("*", F.explode(_starts(F.col("words"))).alias("item_at"))
        .filter(~F.col("named") | (F.col("item_at") == 1))
    )
    of_template, of_words = F.slice("words", F.col("item_at"), WINDOW), F.slice("exact", F.col("item_at"), WINDOW)
    exact = F.struct(F.xxhash64(of_words).alias("hash"), F.lit(False).alias("named"))
    hashes = F.when(_few_plain(of_template), F.array(exact)).otherwise(
        F.array(exact, F.struct(F.xxhash64(of_template).alias("hash"), F.col("named").alias("named")))
    )
    return (
        windows.select("item", "item_at", F.least(F.size("exact"), F.lit(PASSAGE)).alias("needed"), F.explode(hashes).alias("h"))
        .groupBy("h.hash", "item", "item_at", "needed")
        .agg(F.min("h.named").alias("named"))
    )


def text_hashes(texts: DataFrame) -> DataFrame:
    """(id, at, hash) of every window; windows with few ordinary words are hashed by their exact words."""
    words = F.col("words")
    by_template = F.transform(_starts(words), lambda at: F.xxhash64(F.slice(words, at, WINDOW)))

    def of_either(both: Column) -> Column:
        def of_window(at: Column) -> Column:
            window = F.slice(both["words"], at, WINDOW)
            return F.when(_few_plain(window), F.xxhash64(F.slice(both["exact"], at, WINDOW))).otherwise(F.xxhash64(window))

        return F.transform(_starts(both["words"]), of_window)

    # Most texts have no such window, which a look at the whole text tells. The array binds the words once per text.
    plain, slot = rf"(?: [^ {NUMBER}{UNIT}{NAME}]++(?= ))", rf" [^ {NUMBER}{UNIT}{NAME}]*+[{NUMBER}{UNIT}{NAME}][^ ]*+"
    some = F.concat(F.lit(" "), F.array_join(words, " ")).rlike(f"{slot}(?:{plain}{{0,{LEAST_PLAIN - 1}}}+{slot}){{{WINDOW - LEAST_PLAIN}}}")
    both = F.array(F.struct(words.alias("words"), plain_words(F.col("text")).alias("exact")))
    return texts.select("id", "text", template_words(F.col("text")).alias("words")).select(
        "id", F.posexplode(F.when(some, F.transform(both, of_either)[0]).otherwise(by_template)).alias("at", "hash")
    )


def short_copies(texts: DataFrame, benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(id, item, first_word, n_words, changed) of items too short for a window, found by all their exact words."""
    items = benchmark.select(F.col(item_col).alias("item"), plain_words(F.coalesce(F.col(text_col), F.lit(""))).alias("words")).select(
        "item", F.size("words").alias("n_words"), F.xxhash64("words").alias("hash")
    ).filter(F.col("n_words").between(SHORTEST_ITEM, WINDOW - 1))
    lengths = sorted(r.n_words for r in items.select("n_words").distinct().collect())
    words = F.col("words")

    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct((at - 1).alias("first_word"), F.lit(n).alias("n_words"), F.xxhash64(F.slice(words, at, n)).alias("hash")))

    every = F.concat(*map(runs, lengths)) if lengths else F.array().cast("array<struct<first_word: int, n_words: int, hash: bigint>>")
    found = texts.select("id", plain_words(F.col("text")).alias("words")).select("id", F.explode(every).alias("run")).select("id", "run.*")
    return found.join(items, ["hash", "n_words"]).select("id", "item", "first_word", "n_words", F.lit(False).alias("changed"))


def _consistent(pairs: Column) -> Column:
    """Whether no item word stands for two different words of the text."""
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"]))) == F.size(F.array_distinct(pairs))


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per text and benchmark item of which it holds a passage.

    Columns: the id column, the item column, first_word (in the text, from 0),
    n_words, and changed (whether a number, name or unit differs). A passage has
    13 words, or the whole item if that is shorter; items under 8 words match by
    all their exact words, in any letter case, and those under 4 words, which
    can't be told from ordinary phrases, never. Texts that are NULL,
    empty or clean give no row. Repeated rows and rows that share an id are
    reported once; other columns are ignored, and an empty table on either side
    gives an empty result.
    """
    windows = written(item_windows(benchmark, item_col, item_text_col), "benchmark-windows")
    sent = F.broadcast(windows) if windows.count() <= MOST_SENT else windows
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    passages = written(
        text_hashes(texts)
        .join(sent, "hash")
        .groupBy("id", "item", (F.col("at") + 1 - F.col("item_at")).alias("shift"))
        .agg(
            F.min("item_at").alias("first"), (F.max("item_at") + WINDOW - F.min("item_at")).alias("n_words"),
            F.max("needed").alias("needed"), F.max("named").alias("named"),
        )
        .filter(F.col("n_words") >= F.col("needed")),
        "benchmark-passages",
    )
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("item_text")).select(
        "item", plain_words(F.col("item_text")).alias("item_words"), template_words(F.col("item_text")).alias("item_template")
    )
    # Only passages with placeholders need the words of their texts again.
    slotted = passages.join(items, "item").withColumn("slots", F.transform(F.slice("item_template", F.col("first"), F.col("n_words")), is_slot))
    filled = F.col("named") | F.exists("slots", lambda s: s)
    plain = slotted.filter(~filled).withColumn("changed", F.lit(False))
    pairs = F.arrays_zip(
        F.col("slots").alias("slot"),
        F.slice("item_words", F.col("first"), F.col("n_words")).alias("item"),
        F.slice(plain_words(F.col("text")), F.col("first") + F.col("shift"), F.col("n_words")).alias("text"),
    )
    # A first word that only looks like a name must be the item's own, else the passage starts after it.
    other = (F.col("named") & (F.col("pairs")[0]["item"] != F.col("pairs")[0]["text"])).cast("int")
    checked = (
        texts.join(slotted.filter(filled), "id")
        .withColumn("pairs", pairs)
        .withColumn("other", other)
        .withColumn("first", F.col("first") + F.col("other"))
        .withColumn("n_words", F.col("n_words") - F.col("other"))
        .filter(F.col("n_words") >= F.col("needed"))
        .withColumn("pairs", F.filter("pairs", lambda p: p["slot"]))
        .filter(_consistent(F.col("pairs")))
        .withColumn("changed", F.exists("pairs", lambda p: p["item"] != p["text"]))
    )
    columns = ["id", "item", (F.col("first") + F.col("shift") - 1).alias("first_word"), "n_words", "changed"]
    found = plain.select(*columns).unionByName(checked.select(*columns)).unionByName(
        short_copies(texts, benchmark, item_col, item_text_col)
    )
    longest = F.max_by(F.struct("first_word", "n_words", "changed"), F.struct("n_words", -F.col("first_word"))).alias("best")
    return found.groupBy("id", "item").agg(longest).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*")
