"""Benchmark decontamination as a prefix-filtered containment join, in Spark SQL.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words, and
a document is contaminated where it contains a whole window.  A document that
contains a window contains each of its shingles, so one shingle per window is
enough to find it: the prefix of the window in order of rarity, which is the
shingle that fewest places of the corpus share.  A place where it occurs
fixes where the window must begin, and the window has to fit between the
document's bounds; then the words are compared one by one.

Places of a document that cannot start any benchmark shingle are passed over
with a sieve, a bit map of fixed size that every task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import saved

#: Words of a benchmark item that count as a leak when they occur together.
WINDOW = 10

#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3

#: The sieve has 64 bits for each of so many slots.
SIEVE_SLOTS = 1 << 14

#: Digits, letters and everything beyond ASCII make up words.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"

PLACES = "array<struct<at: int, shingle: bigint, before: int, near: array<string>>>"


def words(text: Column) -> Column:
    """Words of a text in order, with A-Z in lower case; a null text has none."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(folded, F.lit(WORD), F.lit(1)), F.array().cast("array<string>"))


def shingle_hash(of: Column, start: Column, size: int) -> Column:
    """Hash of ``size`` words of an array from the 1-based place ``start`` on."""
    return F.xxhash64(*[F.get(of, start + (i - 1)) for i in range(size)])


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(item, window_words)`` per distinct window of each item that has words."""
    items = items.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    items = items.select("item", "words", starts.alias("start"))
    return items.select("item", F.slice("words", F.col("start"), F.lit(window)).alias("window_words")).distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """``(window_words, size, offset, shingle)`` for each distinct window and shingle in it."""
    sizes = F.least(F.size("window_words"), F.lit(SHINGLE))
    windows = windows.select("window_words", sizes.alias("size")).distinct()
    offsets = F.explode(F.sequence(F.lit(0), F.size("window_words") - F.col("size")))
    windows = windows.select("window_words", "size", offsets.alias("offset"))
    hashes = [shingle_hash(F.col("window_words"), F.col("offset") + 1, n) for n in range(1, SHINGLE + 1)]
    return windows.withColumn("shingle", F.element_at(F.array(*hashes), F.col("size")))


def sieve_of(shingles: DataFrame) -> Column:
    """Bit map of shingle hashes: ``SIEVE_SLOTS`` longs, however many shingles there are."""
    slot = F.pmod("shingle", F.lit(SIEVE_SLOTS)).alias("slot")
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(shingle, 32), 64) as int))")
    bits = ["0"] * SIEVE_SLOTS
    for row in shingles.groupBy(slot).agg(F.bit_or(bit).alias("bits")).collect():
        bits[row.slot] = str(row.bits)
    return F.split(F.lit(",".join(bits)), ",").cast("array<bigint>")


def passes(sieve: Column, shingle: Column) -> Column:
    """Whether a shingle's bit is set; true for every benchmark shingle and few others."""
    bits = F.get(sieve, F.pmod(shingle, F.lit(SIEVE_SLOTS)).cast("int"))
    return F.getbit(bits, F.pmod(F.shiftright(shingle, 32), F.lit(64)).cast("int")) == 1


def likely_places(sieve: Column, size: int, window: int) -> Column:
    """Places of ``words`` that may start a benchmark shingle, each with the words near it.

    ``before`` of the words in ``near`` stand before the place, enough for any
    window that holds the shingle.
    """
    hashed = lambda at: shingle_hash(F.col("words"), at, size)
    every = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    likely = F.filter(every, lambda at: passes(sieve, hashed(at)))
    before = lambda at: F.least(at, F.lit(window)) - 1
    return F.transform(likely, lambda at: F.struct(
        at.alias("at"),
        hashed(at).alias("shingle"),
        before(at).alias("before"),
        F.slice("words", at - before(at), before(at) + window).alias("near"),
    ))


def rarest_shingles(shingles: DataFrame, places: DataFrame) -> DataFrame:
    """The shingle of each window that fewest places share; a window that lacks one cannot occur."""
    found = places.join(shingles.select("shingle").distinct(), "shingle").groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = shingles.join(found, "shingle", "left").fillna(0, "n")
    prefix = ranked.groupBy("window_words").agg(F.min(F.struct("n", "shingle", "offset")).alias("prefix"))
    return prefix.where("prefix.n > 0").select("window_words", "prefix.shingle", "prefix.offset")


def occurrences(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``(row, start, stop, window_words)`` for each place where a document contains a window."""
    length = F.size("window_words")
    fits = (F.col("before") >= F.col("offset")) & (F.col("at") - F.col("offset") + length - 1 <= F.col("n_words"))
    same = F.slice("near", F.col("before") - F.col("offset") + 1, length) == F.col("window_words")
    start = F.col("at") - F.col("offset")
    found = places.join(prefixes, "shingle").where(fits).where(same)
    return found.select("row", start.alias("start"), (start + length).alias("stop"), "window_words")


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``id, n_words, n_hit, items``.

    ``n_hit`` counts the document's words inside any occurrence of a window
    of ``window`` consecutive item words; an item with fewer words is one
    window.  ``items`` holds the sorted ids, as strings, of the items whose
    windows occur.  Null texts have no words, a null item id is not listed,
    and repeated rows are judged each for itself.
    """
    windows = saved(item_windows(items, item_id_col, item_text_col, window))
    shingles = saved(window_shingles(windows))
    sizes = [row["size"] for row in shingles.select("size").distinct().collect()]
    sieve = sieve_of(shingles)

    docs = docs.select(F.col(id_col).alias("doc"), words(F.col(text_col)).alias("words"))
    likely = [F.array().cast(PLACES), *(likely_places(sieve, size, window).cast(PLACES) for size in sizes)]
    docs = docs.select("doc", F.size("words").alias("n_words"), F.concat(*likely).alias("places"))
    docs = saved(docs.withColumn("row", F.monotonically_increasing_id()))

    places = docs.select("row", "n_words", F.inline("places"))
    found = saved(occurrences(places, rarest_shingles(shingles, places)))

    earlier = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    fresh = found.select("row", F.greatest(F.col("stop") - covered, F.lit(0)).alias("fresh"))
    hits = fresh.groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    listed = found.select("row", "window_words").distinct().join(windows, "window_words")
    listed = listed.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))

    judged = docs.drop("places").join(hits, "row", "left").join(listed, "row", "left")
    return judged.select(
        F.col("doc").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a window of a benchmark item.

    Texts are told apart by their hash, so null and repeated ids do no harm.
    """
    text = F.xxhash64(F.col(f"`{text_col}`"))
    hashed = docs.select(text.alias("hash"), F.col(f"`{text_col}`").alias("text"))
    gone = leaks(hashed, items, id_col="hash").where("n_hit > 0").select(F.col("hash").alias("__gone"))
    return docs.join(gone, text == F.col("__gone"), "left_anti")
