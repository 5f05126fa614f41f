"""Quality rules with robust multivariate outliers.

Each text becomes a vector of transformed statistics.  For every language and source the
minimum-covariance-determinant estimate finds the centre and scatter of the most compact
three quarters of the texts, which junk can't distort, and texts too far from it
(Mahalanobis distance) are rejected.  All steps are aggregations and built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import saved, small

# Share of a group's texts that the estimate rests on, and the factor that makes their
# covariance that of all texts (chi-square distributions with 4 and 6 degrees of freedom).
CORE_SHARE, CORE_FACTOR = 0.75, 1.487
# Squared distance from which a text is rejected: a normal text exceeds it once in 1,000
# (chi-square distribution with 4 degrees of freedom).
MAX_DISTANCE = 18.467
CONCENTRATION_STEPS = 3
# Texts of smaller groups are judged by the estimate of their whole language, or else of the table.
MIN_GROUP_ROWS = 100
# Variation that is always allowed for, per statistic.
STATISTICS = {"s0": 0.4, "s1": 0.3, "s2": 0.15, "s3": 0.1}
_SPACE = r"[\x20\x09-\x0D]+"


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with counts over each whole text (a null text counts as empty).

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
    windows of three words that the text holds more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    docs = docs.withColumns({"__words": F.array_remove(F.split(text, _SPACE), ""), "__lines": lines,
                             "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
    docs = docs.withColumns({
        "n_words": F.size("__words").cast("long"), "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.when(F.size("__words") >= 3, F.expr(
            "transform(sequence(0, size(__words) - 3), i -> xxhash64(__words[i], __words[i + 1], __words[i + 2]))"))})
    # Windows in order of their hash: equal ones are neighbours.
    docs = docs.withColumn("__order", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(
        F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    docs = docs.withColumn("__at", F.expr(
        "array_sort(transform(filter(__order, (x, k) -> x.h <=> get(__order, k - 1).h or x.h <=> get(__order, k + 1).h), x -> x.i))"))
    repeated = F.expr("aggregate(__at, (0 as n, -3 as last), (s, i) -> (s.n + least(3, i - s.last) as n, i as last), s -> s.n)")
    return docs.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")) \
        .drop("__words", "__lines", "__windows", "__order", "__at")


def _distance(statistics: list[str]) -> Column:
    """Squared Mahalanobis distance, by solving with the triangular factor ``l_ij``."""
    solved: list[Column] = []
    for i, s in enumerate(statistics):
        rest = F.col(s) - F.col(f"m_{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}{j}") * y
        solved.append(rest / F.col(f"l_{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factored(groups: DataFrame, p: int) -> DataFrame:
    """Triangular (Cholesky) factor of the covariances ``c_ij`` of each group."""
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            groups = groups.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}{j}"))
    return groups.drop(*[f"c_{i}{j}" for i in range(p) for j in range(i + 1)])


def robust_scatter(vectors: DataFrame) -> DataFrame:
    """Centre ``m_i`` and triangular factor ``l_ij`` of each ``g`` in ``vectors(g, s0, s1, ...)``.

    Starts from medians and quartile ranges; each concentration step then estimates anew
    from the ``CORE_SHARE`` of texts that lie nearest, which never enlarges the determinant.
    """
    names, p = list(STATISTICS), len(STATISTICS)
    quartiles = vectors.groupBy("g").agg(*[F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in names])
    groups = quartiles.select("g", *[F.col(s)[1].alias(f"m_{i}") for i, s in enumerate(names)], *[
        (((F.col(s)[2] - F.col(s)[0]) / 1.349) ** 2 + STATISTICS[s] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}{j}")
        for i, s in enumerate(names) for j in range(i + 1)])
    groups = saved(_factored(groups, p), "scatter")
    for _ in range(CONCENTRATION_STEPS):
        near = vectors.join(small(groups), "g").select("g", *names, _distance(names).alias("d"))
        core = saved(near.groupBy("g").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit")), "core")
        moments = near.join(small(core), "g").filter("d <= limit").groupBy("g").agg(
            *[F.avg(s).alias(f"m_{i}") for i, s in enumerate(names)],
            *[(F.covar_pop(s, names[j]) * CORE_FACTOR + (STATISTICS[s] ** 2 if i == j else 0.0)).alias(f"c_{i}{j}")
              for i, s in enumerate(names) for j in range(i + 1)])
        groups = saved(_factored(moments, p), "scatter")
    return groups


def judge_quality(docs: DataFrame) -> DataFrame:
    """``(doc_id, counts of with_statistics, base_failed, distance, kept)`` per row of
    ``docs(doc_id, text, lang, source)``.

    ``base_failed`` marks texts of under 50 words or with over half of the words in repeated
    windows.  Others are kept unless their squared ``distance`` exceeds ``MAX_DISTANCE``.
    Null languages and sources form groups like any value.  Texts of a group with fewer than
    ``MIN_GROUP_ROWS`` sound ones are judged by the estimate of their whole language, and those of
    a language with fewer by that of the whole table, so every text gets a distance.
    """
    counted = with_statistics(docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))) \
        .drop("text").withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    counted = saved(counted.withColumns({
        "s0": F.log1p("n_words"), "s1": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "s2": F.sqrt(F.col("n_symbols") / F.greatest("n_words", F.lit(1))),
        "s3": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))}), "statistics")
    sound = counted.filter("not base_failed")
    cells = saved(sound.groupBy("lang", "source").count(), "cells")
    # The estimate that each group is judged by: its own, its language's or the table's.
    language, own = F.to_json(F.struct("lang")), F.to_json(F.struct("lang", "source"))
    speakers = cells.groupBy("lang").agg(F.sum("count").alias("speakers")).withColumnRenamed("lang", "l")
    named = saved(counted.select("lang", "source").distinct().join(cells.toDF("cl", "cs", "count"), F.col("lang").eqNullSafe(F.col("cl")) & F.col("source").eqNullSafe(F.col("cs")), "left")
                  .join(speakers, F.col("lang").eqNullSafe(F.col("l")), "left").select(
        F.col("lang").alias("l"), F.col("source").alias("s"),
        F.when(F.col("count") >= MIN_GROUP_ROWS, own).when(F.col("speakers") >= MIN_GROUP_ROWS, language).otherwise("all").alias("g")), "groups")
    placed = counted.join(small(named), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    # A text adds to each estimate that some group needs; most often that is its own group's only.
    wanted = saved(named.select("g").distinct(), "wanted")
    vectors = sound.select(F.explode(F.array(own, language, F.lit("all"))).alias("g"), *STATISTICS).join(small(wanted), "g")
    scatter = robust_scatter(vectors)
    return placed.join(small(scatter), "g", "left").withColumn("distance", _distance(list(STATISTICS))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))).alias("kept"))
