"""Quality rules: fixed limits and robust outliers per language and source.

Each text becomes a vector of transformed statistics. For every language and
source a minimum-covariance-determinant estimate describes the bulk of the
texts: the mean and covariance of the share of texts nearest to them, found by
repeated concentration steps. These begin at the group's medians and at some of
its texts drawn at random, and go on from where the covariance has the smallest
determinant. Texts far from their group's bulk by Mahalanobis distance are
rejected. Everything is a DataFrame expression; the estimates are
small tables of one row per group.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import BLANKS, written

WINDOW = 5
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20

#: Statistics, each with the spread that any group is granted.
VECTOR = {"length": 0.08, "symbols": 0.06, "lines": 0.1, "repeats": 0.1, "others": 0.08}
#: Share of a group that forms its bulk, and rows from which a group is judged.
BULK, LEAST_GROUP = 0.75, 50
#: Texts drawn as starts beside the medians, steps from every start, and further steps from the best.
DRAWN, FIRST_STEPS, STEPS = 4, 2, 2
#: Number of the group of all texts, which is estimated from however few there are.
ALL_TEXTS = 0
#: Median of the chi-square distribution with five degrees of freedom, and the squared distance that
#: rejects a text: the quantile that a normal vector exceeds once in 100,000.
CHI2_MEDIAN, MOST_DISTANCE = 4.351, 30.856
#: Sampling variance of one observation: of the root of a share, and of a word's length beside its mean.
SHARE_NOISE, LENGTH_NOISE = 0.25, 0.3
#: Groups whose values (some 200 bytes each) are sent to every task; more are joined by a shuffle.
MOST_SENT = 100_000


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _long(count: Column) -> Column:
    return count.cast("long")


def repeated_words(words: Column, windows: Column) -> Column:
    """Words within windows that occur twice or more; ``windows`` has a hash per window start."""

    def covered(ordered: Column) -> Column:
        n = F.size(ordered)
        again = F.filter(
            ordered,
            lambda w, k: ((k > 0) & (F.get(ordered, k - 1)["hash"] == w["hash"]))
            | ((k + 1 < n) & (F.get(ordered, k + 1)["hash"] == w["hash"])),
        )
        return F.aggregate(
            F.array_sort(F.transform(again, lambda w: w["at"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
            lambda s, at: F.struct(at.alias("last"), (s["total"] + F.least(F.lit(WINDOW), at - s["last"])).alias("total")),
            lambda s: s["total"],
        )

    ordered = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, _let(ordered, covered)).otherwise(0)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``stats`` of counts over each whole text (NULL: no words)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = F.transform(
        F.sequence(F.lit(1), F.size("__words") - WINDOW + 1), lambda at: F.xxhash64(F.slice("__words", at, WINDOW))
    )
    none = F.array().cast("array<bigint>")
    return (
        docs.withColumn("__words", F.array_remove(F.split(text, BLANKS), ""))
        .withColumn("__windows", F.when(F.size("__words") >= WINDOW, hashes).otherwise(none))
        .withColumn("__lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""))
        .withColumn(
            "stats",
            F.struct(
                _long(F.size("__words")).alias("n_words"),
                _long(F.length(F.array_join("__words", ""))).alias("word_chars"),
                _long(F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))).alias("n_symbols"),
                _long(F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
                _long(repeated_words(F.col("__words"), F.col("__windows"))).alias("n_repeat_words"),
                _long(F.size("__lines")).alias("n_lines"),
                _long(F.length(F.regexp_replace(text, r"\P{L}+", ""))).alias("n_letters"),
            ),
        )
        .drop("__words", "__windows", "__lines")
    )


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (stats["n_words"] < LEAST_WORDS) | (100 * stats["n_repeat_words"] > MOST_REPEATED_PERCENT * stats["n_words"])


def group_keys(lang_col: str, source_col: str) -> Column:
    """Numbers of a text's language and source, of its language, and of all texts; NULL is a value of its own."""
    lang, source = ([F.col(c).isNull(), F.col(c)] for c in (lang_col, source_col))
    return F.array(F.xxhash64(*lang, *source), F.xxhash64(*lang), F.lit(ALL_TEXTS).cast("long"))


def vector(stats: Column) -> list[Column]:
    """Transformed statistics in the order of ``VECTOR``; only for texts with a word."""
    words, chars = stats["n_words"], stats["word_chars"]
    return [
        F.log(chars / words),
        F.sqrt(stats["n_symbols"] / chars),
        F.sqrt(stats["n_dup_lines"] / stats["n_lines"]),
        F.sqrt(stats["n_repeat_words"] / words),
        F.sqrt(F.greatest(F.lit(0.0), 1 - stats["n_letters"] / chars)),
    ]


def reliability(stats: Column) -> list[Column]:
    """How far each of a text's transformed statistics can be trusted, from 0 to 1.

    It is the spread granted to any group as a share of itself and the sampling
    noise, which falls with the characters, lines, words or windows counted.
    """
    words, chars = stats["n_words"], stats["word_chars"]
    noise = [LENGTH_NOISE / words, SHARE_NOISE / chars, SHARE_NOISE / stats["n_lines"], SHARE_NOISE * WINDOW / words, SHARE_NOISE / chars]
    return [spread**2 / (spread**2 + n) for spread, n in zip(VECTOR.values(), noise)]


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance from the estimate's ``mean_i`` and covariance factor ``l_i_j``."""
    solved: list[Column] = []
    for i, value in enumerate(x):
        rest = reduce(lambda r, j: r - F.col(f"l_{i}_{j}") * solved[j], range(i), value - F.col(f"mean_{i}"))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(add, (z * z for z in solved))


def _factored(moments: DataFrame, keep: list[str]) -> DataFrame:
    """The Cholesky factor of the covariances ``c_i_j``, each variance raised by the spread granted."""
    for i, spread in enumerate(VECTOR.values()):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (spread**2 if i == j else 0.0)
            rest = reduce(lambda r, k: r - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), rest)
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments.select(*keep, *(f"l_{i}_{j}" for i in range(len(VECTOR)) for j in range(i + 1)))


def _sent(groups: DataFrame) -> DataFrame:
    """Written values per group, to be sent to the rows, so that a large group's rows stay spread."""
    return F.broadcast(groups) if groups.count() <= MOST_SENT else groups


def _starts(rows: DataFrame) -> DataFrame:
    """Centres per ``family`` and ``start``, with the spread granted to any group: medians and drawn texts."""
    size = range(len(VECTOR))
    x = F.array(*(f"x_{i}" for i in size))
    centres = rows.groupBy("family").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.percentile_approx(f"x_{i}", 0.5) for i in size)).alias("centre_0"),
        *(F.min_by(x, F.xxhash64(x, F.lit(k))).alias(f"centre_{k}") for k in range(1, DRAWN + 1)),
    )
    judged_alone = (F.col("n") >= LEAST_GROUP) | (F.col("family") == ALL_TEXTS)
    return centres.filter(judged_alone).select(
        "family", F.posexplode(F.array(*(f"centre_{k}" for k in range(DRAWN + 1)))).alias("start", "centre")
    ).select(
        "family", "start", *(F.col("centre")[i].alias(f"mean_{i}") for i in size),
        *(F.lit(spread if i == j else 0.0).alias(f"l_{i}_{j}") for i, spread in enumerate(VECTOR.values()) for j in range(i + 1)),
    )


def _concentrated(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Estimates from the share of each family's rows that is nearest to the ones given."""
    size, key = range(len(VECTOR)), ["family", "start"]
    x = [F.col(f"x_{i}") for i in size]
    near = rows.join(_sent(estimate), "family").select(*key, *x, _distance(x).alias("distance"))
    cut = written(near.groupBy(key).agg(F.percentile_approx("distance", BULK).alias("cut")), "quality-cut")
    moments = near.join(_sent(cut), key).filter(F.col("distance") <= F.col("cut")).groupBy(key).agg(
        *(F.avg(x[i]).alias(f"mean_{i}") for i in size),
        *(F.covar_pop(x[i], x[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)),
    )
    return written(_factored(moments, [*key, *(f"mean_{i}" for i in size)]), "quality-estimate")


def smallest_determinant(estimates: DataFrame) -> DataFrame:
    """The one of each family's ``estimates`` whose covariance has the smallest determinant."""
    root = reduce(add, (F.log(f"l_{i}_{i}") for i in range(len(VECTOR))))
    best = estimates.groupBy("family").agg(F.min_by(F.struct(*estimates.columns), F.struct(root, "start")).alias("best"))
    return best.select("best.*")


def fit(stats: DataFrame) -> DataFrame:
    """Estimates per ``family`` from rows of ``families`` and ``stats``: mean, covariance factor, scale."""
    values = (v.alias(f"x_{i}") for i, v in enumerate(vector(F.col("stats"))))
    rows = written(
        stats.filter(~base_failed(F.col("stats"))).select(F.explode("families").alias("family"), *values), "quality-vectors"
    )
    estimate = written(_starts(rows), "quality-estimate")
    for _ in range(FIRST_STEPS):
        estimate = _concentrated(rows, estimate)
    estimate = written(smallest_determinant(estimate), "quality-estimate")
    for _ in range(STEPS):
        estimate = _concentrated(rows, estimate)
    # The bulk's covariance is too small for the whole group; medians tell by how much.
    distance = _distance([F.col(f"x_{i}") for i in range(len(VECTOR))])
    scale = rows.join(_sent(estimate), "family").groupBy("family").agg(
        F.greatest(F.lit(1.0), F.percentile_approx(distance, 0.5) / CHI2_MEDIAN).alias("scale")
    )
    return written(estimate.drop("start").join(scale, "family"), "quality-estimate")


def judged(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` (with ``families`` and ``stats``) and their ``base_failed``, ``distance`` and ``kept``.

    A text is held against its language and source, against its language if the
    two together have too few texts for an estimate, or else against all texts.
    """
    sent = _sent(estimates)
    levels, joined = range(3), rows
    for k in levels:
        level = sent.select(*(F.col(c).alias(f"{c}_of_{k}") for c in estimates.columns))
        joined = joined.join(level, F.col("families")[k] == F.col(f"family_of_{k}"), "left")
    found = joined.select(*rows.columns, *(F.coalesce(*(f"{c}_of_{k}" for k in levels)).alias(c) for c in estimates.columns))
    failed, values = base_failed(F.col("stats")), zip(vector(F.col("stats")), reliability(F.col("stats")))
    # Short texts have noisy statistics, so each deviation counts as far as it can be trusted.
    trusted = [F.col(f"mean_{i}") + (x - F.col(f"mean_{i}")) * F.sqrt(share) for i, (x, share) in enumerate(values)]
    weighed = _distance(trusted) / F.col("scale")
    return (
        found.withColumn("base_failed", failed)
        .withColumn("distance", F.when(~failed, weighed))
        .withColumn("kept", ~failed & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE))
        .select(*rows.columns, "base_failed", "distance", "kept")
    )


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per text: id column, its counts, base_failed, distance and kept.

    A text fails the base rules with fewer than 10 words (NULL and empty texts
    do) or more than 20 % of them in repeated five-word windows. Others are kept
    unless they are outliers of their language and source; NULL is a language or
    source like any other. Sources with under 50 texts in a language are held
    against the whole language, and languages with under 50 against all texts.
    Repeated rows and NULL ids are kept, other columns ignored, and an empty
    table gives an empty result.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), group_keys(lang_col, source_col).alias("families"))
    rows = written(with_statistics(named).select("id", "families", "stats"), "quality-statistics")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(rows, fit(rows)).select(F.col("id").alias(id_col), *(f"stats.{c}" for c in counts), "base_failed", "kept", "distance")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` would keep, with their columns."""
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), group_keys(lang_col, source_col).alias("families"))
    rows = written(with_statistics(named).select("row", "families", "stats"), "quality-statistics")
    return judged(rows, fit(rows)).filter("kept").select("row.*")
