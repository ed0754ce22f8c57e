"""Find benchmark passages inside documents: a prefix-filtered containment join.

Every run of ten consecutive item words is a window, and a document is
contaminated where it contains one. All ten words are necessary, so one of them
is enough to look a window up by: the word that is rarest across the documents.
Document words meet only those few rare words, and most are turned away by a filter
before that. Those that pass take along the few words around them, never the text: position
bounds discard a window that would not fit there, and the words themselves are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.llm.ascii import lower_ascii, split_words
from cairnflow.llm.batches import broadcast_up_to
from cairnflow.llm.bloom import keep_possible
from cairnflow.session import written

WINDOW = 10
# Item words and windows, rows of a few hundred bytes, are sent to every task up to this many; beyond it both sides meet by key.
BROADCAST_ROWS = 200_000
# Words are runs of ASCII letters and digits and of everything beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _rare_words(docs: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word, counted over all documents, and that word's place in it."""
    words = windows.select(F.explode("words").alias("key")).distinct()
    counts = (docs.select(F.explode(split_words(F.col(text), GAP)).alias("word"))
              .select(F.lower("word").alias("key"))
              .join(broadcast_up_to(written(words, "item-words"), BROADCAST_ROWS), "key").groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    places = windows.select("window", F.posexplode("words").alias("place", "key"))
    return (places.join(counts, "key", "left").groupBy("window")
            .agg(F.min_by(F.struct("key", "place"), F.struct(F.coalesce("n", F.lit(0)), "key", "place")).alias("rare"))
            .select("window", "rare.key", "rare.place"))


def item_windows(items: DataFrame, item: str, text: str, size: int = WINDOW) -> DataFrame:
    """(window text, its lower-cased words, the items that hold it); a shorter item is one window."""
    # Words are looked up by full lower-casing and compared by A-Z alone.
    words = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                         split_words(lower_ascii(F.col(text)), GAP).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    runs = words.select("item", "all", F.explode(starts).alias("start")).select(
        "item", F.slice("all", F.col("start"), size).alias("run"))
    return (runs.groupBy(F.array_join("run", " ").alias("window"))
            .agg(F.collect_set("item").alias("items"), F.transform(F.first("run"), F.lower).alias("words")))


def covered(hits: Column) -> Column:
    """How many positions the sorted (start, length) spans cover together."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    def add(done: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        return F.struct((done["n"] + F.greatest(end - F.greatest(hit["start"], done["end"]), F.lit(0))).alias("n"),
                        F.greatest(end, done["end"]).alias("end"))
    return F.aggregate(hits, zero, add, lambda done: done["n"])


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items`` (their ids, sorted as strings).

    NULL and empty texts have no words and no hits; an item without words is
    never found, one without an id counts as ''. Repeated documents and items
    give repeated and single results. Other columns pass through, but for the text
    itself (it need not travel) and those with the new names.
    """
    windows = written(item_windows(items, item, item_text, size), "item-windows")
    index = written(windows.join(_rare_words(docs, text, windows), "window")
                    .select("key", "place", "window", "items", F.size("words").alias("length")), "item-index")
    kept = [c for c in docs.columns if c not in (text, "n_words", "n_hit", "items")]
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_doc"),
                       split_words(docs[text], GAP).alias("_words"))
    # Position 0 stands for the document itself, with a key that no word has; words count from 1.
    places = rows.select("_row", "_doc", "_words", F.posexplode(F.concat(F.array(F.concat(F.lit(" "), "_row")), "_words")).alias("_at", "_word"))
    itself = F.col("_at") == 0
    possible = keep_possible(places.withColumn("_word", F.lower("_word")), F.col("_word"), index, "key", always=itself)
    first = F.greatest(F.col("_at") - size + 1, F.lit(1))
    near = possible.select(
        "_row", "_at", "_word", F.when(itself, F.col("_doc")).alias("_doc"), F.when(itself, F.size("_words")).alias("_n"),
        first.alias("_first"), F.when(~itself, F.slice("_words", first, F.col("_at") + size - first)).alias("_near"))
    start = F.col("_at") - F.col("place")
    skipped = start - F.col("_first")
    same = F.when((start >= 1) & (skipped + F.col("length") <= F.size("_near")),
                  lower_ascii(F.array_join(F.slice("_near", skipped + 1, F.col("length")), " ")) == F.col("window"))
    found = (near.join(broadcast_up_to(index, BROADCAST_ROWS), F.col("_word") == F.col("key"), "left").where(itself | same)
             .select("_row", "_doc", "_n", F.when(~itself, F.struct(start.alias("start"), "length", "items")).alias("_hit")))
    grouped = found.groupBy("_row").agg(F.first("_doc", ignorenulls=True).alias("_doc"),
                                        F.max("_n").cast("bigint").alias("n_words"), F.sort_array(F.collect_list("_hit")).alias("_hits"))
    return grouped.select("_doc.*", "n_words", covered(F.col("_hits")).cast("bigint").alias("n_hit"),
                          F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda h: h["items"])))).alias("items"))


def document_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: how much of it benchmark items cover, and which items."""
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
