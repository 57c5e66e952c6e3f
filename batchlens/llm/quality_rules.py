"""Quality rules: fixed limits on repeats and length, then outliers among documents of a kind.

For each language and source, the centre and covariance of the documents' statistics are those of
the most concentrated three quarters of its documents (minimum covariance determinant), so that junk
doesn't hide itself by widening them. Documents far from the centre in Mahalanobis distance are
rejected. All of it is Spark SQL: statistics come from array functions on each text, estimates from
aggregates by group, and distances from a Cholesky factor in plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.working import row_key
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables

SPACES, SYMBOLS, CAPITALS = " \t\n\x0b\x0c\r", "#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
CORE = 0.75       # share of a group that its estimates rest on
STEPS = 3         # concentration steps
MOST_KINDS = 100_000  # whose estimates, under 1 KB each, are sent to all tasks; more kinds are joined by shuffle
CUTOFF = 38.0     # squared distance; normal data pass it about once in 10**6 documents
# Statistics and the least standard deviation that they are taken to have. Clean texts of a group
# often share one value exactly, and then a single odd character must not count as far away. Among
# texts that repeat no lines, one with over 55 % repeated lines is rejected for them alone.
STATISTICS = {"symbols": 0.04, "capitals": 0.06, "dup_lines": 0.12, "repeats": 0.12, "echoes": 0.1,
              "word_length": 0.12}


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of ``WINDOW`` words that the array holds twice or more."""
    def count(runs: Column) -> Column:
        pairs = let(F.sort_array(runs), lambda s: F.flatten(F.zip_with(
            s, F.slice(s, F.lit(2), F.greatest(F.size(s) - 1, F.lit(0))),
            lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))))
        return F.aggregate(
            F.sort_array(F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
            lambda seen, at: F.struct((seen["n"] + at + WINDOW - F.greatest(at, seen["to"])).alias("n"),
                                      (at + WINDOW).alias("to")), lambda seen: seen["n"])

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        count(F.transform(h, lambda x, i: F.struct(x.alias("run"), i.alias("at")))))))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``key`` and counts over each whole text; null has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    bare = F.translate(text, SPACES, "")
    return documents.select(
        "doc_id", "lang", "source", row_key().alias("key"),
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                      F.size(F.filter(F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: a == b),
                                                      lambda same: same)).cast("long").alias("n_echoes"),
                                      repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        let(bare, lambda b: F.struct(
            F.length(b).cast("long").alias("word_chars"),
            (F.length(b) - F.length(F.translate(b, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.length(b) - F.length(F.translate(b, CAPITALS, ""))).cast("long").alias("n_capitals"))).alias("c"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l")) \
        .select("doc_id", "lang", "source", "key", "w.*", "c.*", "l.*")


def distances(rows: DataFrame, statistics: dict[str, float], tables: WorkingTables) -> DataFrame:
    """``rows`` with ``distance``, squared, of their statistics from their ``kind``'s robust centre."""
    names = list(statistics)
    few = rows.select("kind").distinct().count() <= MOST_KINDS

    def by_kind(left: DataFrame, right: DataFrame) -> DataFrame:
        """A join with one row per kind, which a kind with most of all rows must not bring to one task."""
        return left.join(F.broadcast(right) if few else right, "kind")

    centre = rows.groupBy("kind").agg(*[F.percentile_approx(c, 0.5).alias(f"m_{c}") for c in names])
    spread = by_kind(rows, centre).groupBy("kind").agg(
        *[F.first(f"m_{c}").alias(f"m_{c}") for c in names],
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{c}")), 0.5).alias(f"s_{c}") for c in names])
    near = by_kind(rows, spread).withColumn("distance", sum(
        F.pow((F.col(c) - F.col(f"m_{c}")) / F.greatest(F.col(f"s_{c}") * 1.4826, F.lit(least)), F.lit(2))
        for c, least in statistics.items())).select(*rows.columns, "distance")
    for step in range(STEPS):
        near = tables.save(f"distances-{step}", near)
        core = near.groupBy("kind").agg(F.percentile_approx("distance", CORE).alias("most"))
        pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
        means = tables.save(f"means-{step}", by_kind(near, core).filter("distance <= most").groupBy("kind").agg(
            *[F.avg(c).alias(f"m_{c}") for c in names],
            *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs]))
        # Row by row of the Cholesky factor: later entries use the columns made before.
        for i, a in enumerate(names):
            for j, b in enumerate(names[:i + 1]):
                rest = F.col(f"c_{a}_{b}") - sum((F.col(f"f_{a}_{k}") * F.col(f"f_{b}_{k}") for k in names[:j]), F.lit(0.0))
                means = means.withColumn(f"f_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(0.0)) + statistics[a] ** 2)
                                         if a == b else rest / F.col(f"f_{b}_{b}"))
        factor = tables.save(f"factor-{step}", means.select("kind", *[c for c in means.columns if c[:2] in ("m_", "f_")]))
        near = by_kind(near.drop("distance"), factor)
        for i, a in enumerate(names):
            near = near.withColumn(f"z_{a}", (F.col(a) - F.col(f"m_{a}") - sum(
                (F.col(f"f_{a}_{b}") * F.col(f"z_{b}") for b in names[:i]), F.lit(0.0))) / F.col(f"f_{a}_{a}"))
        near = near.withColumn("distance", sum(F.col(f"z_{c}") * F.col(f"z_{c}") for c in names)) \
            .select(*rows.columns, "distance")
    # The core is narrower than the whole: bring the median distance to that of normal data.
    typical = near.groupBy("kind").agg(F.greatest(
        F.percentile_approx("distance", 0.5) / (len(names) - 0.66), F.lit(1.0)).alias("typical"))
    return by_kind(near, typical).withColumn("distance", F.col("distance") / F.col("typical")).drop("typical")


def quality_rules(documents: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``documents`` (doc_id, text, lang, source).

    ``base_failed`` marks texts under 20 words, or with over 30 % of their words in repeated runs.
    ``kept`` needs a text to pass that, and to be no outlier among the passing ones of its language
    and source. Null texts are empty; a null language or source is a kind of its own; a kind with
    few documents has no outliers unless they are far beyond ``STATISTICS``. Repeated rows each get
    a row.
    """
    tables = WorkingTables(documents.sparkSession, "quality-rules")
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    counts = tables.save("counts", text_statistics(documents).withColumn("base_failed", failed))
    rows = counts.filter("NOT base_failed").select(
        "key", F.struct("lang", "source").alias("kind"),
        F.sqrt(F.col("n_symbols") / F.col("word_chars")).alias("symbols"),
        F.sqrt(F.col("n_capitals") / F.col("word_chars")).alias("capitals"),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 3)).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeats"),
        F.sqrt(F.col("n_echoes") / F.col("n_words")).alias("echoes"),
        F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"))
    outliers = distances(rows, STATISTICS, tables).filter(F.col("distance") > CUTOFF).select("key").distinct()
    return counts.join(outliers.withColumn("outlier", F.lit(True)), "key", "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("outlier").isNull()).drop("outlier")


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, and whether it passes the fixed limits and all rules."""
    return quality_rules(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
