"""Text quality by the perplexity of an n-gram model of trusted text, in Spark SQL.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing,
fitted to documents that labels call good.  Counts, contexts and lower orders
are joined shard by shard, as Spark partitions them.  A document is kept when
its perplexity is no higher than nearly all trusted documents of its language
have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import saved

#: Longest n-gram of the model.
ORDER = 3

#: Trusted documents to which the model is fitted at most; the rest set the thresholds.
TRUSTED_DOCUMENTS = 1000

#: Share of each language's trusted documents that may go into the model.
FITTED_SHARE = 0.5

#: Standard deviations that one document's perplexity may lie above a threshold set by one other document.
FEW_DOCUMENTS_MARGIN = 4.0

#: Share of a language's trusted documents that the threshold keeps.
KEPT_SHARE = 0.995

#: Words at the model's average that are added to every text, so that a short one is not judged by a few words.
PRIOR_WORDS = 30

#: A model with more n-grams is joined by shuffling instead of being sent to every task.
BROADCAST_NGRAMS = 2_000_000


def words(text: Column) -> Column:
    """Words between ASCII white space, in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def padded(of: Column) -> Column:
    """Words with an empty start mark for each word of context."""
    return F.concat(F.array_repeat(F.lit(""), ORDER - 1), of)


def ngram_hash(of: Column, first: Column | int, size: int) -> Column:
    """Hash of ``size`` words of an array from the 0-based place ``first`` on."""
    return F.xxhash64(*[F.get(of, first + F.lit(i)) for i in range(size)])


def discounts(counts: DataFrame) -> Column:
    """Modified Kneser-Ney discount of the column ``count``, from how many n-grams occur 1 to 4 times."""
    seen = counts.agg(*[F.count_if(F.col("count") == i) for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(n, 1) for n in seen)
    base = n1 / (n1 + 2 * n2)
    cut = [min(max(i - (i + 1) * base * more / fewer, 0.1), i) for i, fewer, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("count") == 1, cut[0]).when(F.col("count") == 2, cut[1]).otherwise(cut[2])


def fit(texts: DataFrame, text_col: str = "text") -> tuple[list[tuple[DataFrame, DataFrame | None]], float]:
    """The model of ``texts``: for each order its tables, and the probability of an unknown word.

    The tables of an order are ``(ngram, p)`` and, above order 1, ``(context,
    backoff)``, all keyed by hash.
    """
    words_of = texts.select(padded(words(F.col(text_col))).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - (ORDER - 1)))
    grams = words_of.where(F.size("words") >= ORDER).select("words", starts.alias("at"))
    counts = [saved(grams.groupBy(F.slice("words", F.col("at"), F.lit(ORDER)).alias("gram")).count())]
    for size in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts an n-gram occurs
        counts.insert(0, saved(counts[0].groupBy(F.slice("gram", 2, size).alias("gram")).count()))

    single = counts[0].withColumn("cut", discounts(counts[0]))
    total, mass, distinct = single.agg(F.sum("count"), F.sum("cut"), F.count("*")).first()
    unknown = (mass or 1.0) / (total or 1) / ((distinct or 0) + 1)
    lower = single.select("gram", ((F.col("count") - F.col("cut")) / F.lit(total or 1) + unknown).alias("p"))
    levels = [(saved(lower.select(ngram_hash(F.col("gram"), 0, 1).alias("ngram"), "p")), None)]
    for size in range(2, ORDER + 1):
        cut = counts[size - 1].withColumn("cut", discounts(counts[size - 1]))
        cut = cut.withColumn("context", F.slice("gram", 1, size - 1)).withColumn("shorter", F.slice("gram", 2, size - 1))
        contexts = cut.groupBy("context").agg(F.sum("count").alias("total"), F.sum("cut").alias("mass"))
        contexts = contexts.select("context", "total", (F.col("mass") / F.col("total")).alias("backoff"))
        joined = cut.join(contexts, "context").join(lower.select(F.col("gram").alias("shorter"), "p"), "shorter")
        p = (F.col("count") - F.col("cut")) / F.col("total") + F.col("backoff") * F.col("p")
        lower = saved(joined.select("gram", p.alias("p")))
        hashed = contexts.select(ngram_hash(F.col("context"), 0, size - 1).alias("context"), "backoff")
        levels.append((saved(lower.select(ngram_hash(F.col("gram"), 0, size).alias("ngram"), "p")), saved(hashed)))
    return levels, unknown


def perplexities(docs: DataFrame, model: tuple, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_words`` and the sum ``log_p`` of its words' log probabilities."""
    levels, unknown = model
    small = sum(level.count() for level, _ in levels) <= BROADCAST_NGRAMS
    sized = F.broadcast if small else (lambda table: table)
    kept = [name for name in docs.columns if name != text_col]
    # The padded words are made before the rows multiply, once per text.
    docs = docs.select(*kept, padded(words(F.col(text_col))).alias("__padded"))
    docs = docs.withColumn("__row", F.monotonically_increasing_id())
    places = F.posexplode_outer(F.slice("__padded", F.lit(ORDER), F.size("__padded"))).alias("__at", "__word")
    tokens = docs.select("__row", *kept, "__padded", places)
    keys = [ngram_hash(F.col("__padded"), F.col("__at") + (ORDER - size), size).alias(f"__n{size}") for size in range(1, ORDER + 1)]
    keys += [ngram_hash(F.col("__padded"), F.col("__at") + (ORDER - size), size - 1).alias(f"__c{size}") for size in range(2, ORDER + 1)]
    tokens = tokens.select("__row", *kept, "__at", *keys)
    p = F.lit(unknown)
    for size, (grams, contexts) in enumerate(levels, 1):
        tokens = tokens.join(sized(grams.toDF(f"__n{size}", f"__p{size}")), f"__n{size}", "left")
        if contexts is not None:
            tokens = tokens.join(sized(contexts.toDF(f"__c{size}", f"__b{size}")), f"__c{size}", "left")
            p = p * F.coalesce(f"__b{size}", F.lit(1.0))
        p = F.coalesce(f"__p{size}", p)
    sums = F.count("__at").alias("n_words"), F.coalesce(F.sum(F.when(F.col("__at").isNotNull(), F.log(p))), F.lit(0.0)).alias("log_p")
    return tokens.groupBy("__row", *kept).agg(*sums).drop("__row")


def fitted_documents(trusted: DataFrame) -> DataFrame:
    """The documents ``doc`` of ``(doc, lang)`` to which the model is fitted.

    They are a share of every language's documents, drawn by hash.  A
    language with two documents or more has one on either side: its lowest
    hash never goes into the model, and its highest does first.
    """
    drawn = trusted.withColumn("draw", F.struct(F.xxhash64("doc"), "doc"))
    ends = drawn.groupBy(F.col("lang").alias("of")).agg(F.min("draw").alias("low"), F.max("draw").alias("high"))
    drawn = drawn.join(F.broadcast(ends), F.col("lang").eqNullSafe(F.col("of")))
    is_high = F.col("draw") == F.col("high")
    in_share = F.pmod(F.xxhash64("doc", F.lit("fitted")), F.lit(1000)) < 1000 * FITTED_SHARE
    drawn = drawn.where((F.col("draw") != F.col("low")) & (is_high | in_share))
    return drawn.orderBy(is_high.desc(), "draw").limit(TRUSTED_DOCUMENTS).select("doc")


def language_thresholds(rest: DataFrame) -> DataFrame:
    """``(lang, threshold)`` from the ``(lang, perplexity)`` of trusted documents outside the model.

    The threshold is the language's quantile.  A quantile of few documents
    is uncertain, so a margin is added that shrinks with their number.
    """
    of_log = F.log("perplexity")
    limits = rest.groupBy("lang").agg(
        F.percentile_approx("perplexity", KEPT_SHARE, 10_000).alias("quantile"),
        F.count("*").alias("n"), F.var_pop(of_log).alias("variance"))
    spread = F.sqrt(limits.agg(F.sum(F.col("n") * F.col("variance")) / F.sum("n")).scalar())
    margin = F.exp(FEW_DOCUMENTS_MARGIN * spread / F.col("n"))
    return limits.select("lang", (F.col("quantile") * margin).alias("threshold"))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """One row per document: ``id, lang, n_words, perplexity, threshold, kept``.

    ``labels`` has the id and ``quality``, 1 for trusted text.  A language
    without trusted documents has no threshold and keeps all its documents; one
    with a single trusted document has a threshold that the model knows nothing of.  A text without words has the average perplexity.
    Repeated rows are judged alike, and an empty table gives an empty one.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    trusted = labels.where("quality = 1").select(F.col(id_col).alias("doc")).distinct()
    trusted = saved(docs.select("doc", "lang").join(trusted, "doc", "left_semi").distinct())
    sample = saved(fitted_documents(trusted))
    model = fit(docs.join(F.broadcast(sample), "doc", "left_semi"))

    scored = saved(perplexities(docs, model))
    rest = scored.join(trusted.join(sample, "doc", "left_anti"), "doc", "left_semi")
    average = rest.agg(F.sum("log_p") / F.sum("n_words")).first()[0] or 0.0
    smoothed = F.exp(-(F.col("log_p") + PRIOR_WORDS * average) / (F.col("n_words") + PRIOR_WORDS))
    limits = language_thresholds(rest.select("lang", smoothed.alias("perplexity")))
    judged = scored.withColumn("perplexity", smoothed).join(F.broadcast(limits), "lang", "left")
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select(F.col("doc").alias(id_col), F.col("lang").alias(lang_col), "n_words", "perplexity",
                         "threshold", kept.alias("kept"))
