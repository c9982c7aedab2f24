"""Finds benchmark questions in documents, re-parameterised ones included.

Numbers, names and units are replaced by typed placeholders, so a question and
its copies with other values share one template. Windows of template words are
joined by hash to locate the places where an item may start; there the whole
item is compared word by word, and its slots must be filled consistently: one
value of the item always stands for the same value in the document. Places a few
words apart are joined, so words put in or left out do not hide an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import row_key

NAME, UNIT = "\x01", "\x02"
UNITS = ("kg|g|mg|km|m|cm|mm|l|ml|miles?|feet|foot|inch(?:es)?|pounds?|ounces?|hours?|minutes?|seconds?|days?|weeks?|months?"
         "|years?|dollars?|euros?|cents?|percent|degrees?|metres?|meters?|litres?|liters?|grams?|kilograms?|kilometres?|kilometers?")
# Words that often begin a sentence and are no names there.
COMMON = ("A|An|The|This|That|These|Those|It|Its|He|She|They|We|You|His|Her|Their|Our|Your|My|If|In|On|At|By|For|From|To|Of|With|After|Before"
          "|During|Then|There|When|While|Where|What|Which|Who|Whose|Why|How|And|But|Or|So|As|Each|Every|Both|All|Some|One|Two|Is|Are|Was|Were"
          "|Do|Does|Did|Has|Have|Had|Can|Will|Find|Let|Given|Suppose|Calculate|Der|Die|Das|Ein|Eine|Er|Sie|Es|Wenn|Wie|Was|Im|Am|El|La|Los|Las"
          "|Un|Una|Si|En|Le|Les|Une|Il|Elle|Des|Du")
# A capitalised word inside a sentence, or one that begins a sentence or line and is not common; a unit right after a number.
NAMES = rf"(?<![\p{{L}}\p{{N}}])(?:(?<=[\p{{L}}\p{{N}},;:] )|(?!(?:{COMMON})(?!\p{{L}})))(\p{{Lu}}\p{{Ll}}+)"
MEASURES = rf"(?<=[0-9] )({UNITS})\b"

# Index windows up to this many rows are sent to every task; beyond, both sides are shuffled by hash.
BROADCAST_WINDOWS = 2_000_000


def _words(text: Column) -> Column:
    """Lower-cased words; names and units carry their mark in front."""
    marked = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), NAMES, f"{NAME}$1"), MEASURES, f"{UNIT}$1")
    return F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{N}\x01\x02]+"), "")


def _template(words: Column) -> Column:
    """The words with every slot's value replaced by its type; ':' is the first character after the digits."""
    return F.transform(words, lambda w: F.when(w < "\x03", F.substring(w, 1, 1)).when(w < ":", "0").otherwise(w))


def _windows(template: Column, width: int) -> Column:
    """Hashes of all windows of the template, in order."""
    starts = F.sequence(F.lit(1), F.size(template) - width + 1)
    return F.when(F.size(template) >= width, F.transform(starts, lambda i: F.xxhash64(F.slice(template, i, width))))


def find_benchmark_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", width: int = 8, least_share: float = 0.7, long_run: int = 20) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns doc_id, item_id, ``word_at`` (where the item starts best, counted in words from 0; negative if
    its first words are cut off), ``share`` (of the item's words that stand there in the same
    template) and ``reworded`` (true if some slot holds another value). An item counts as found if at least
    ``width`` words in a row fit, ``least_share`` of it stands there, and each slot value of the item
    always meets the same value in the document. Runs of ``width`` words that lie up to ``width`` words nearer or
    farther apart than in the item count together. ``long_run`` equal words in a row are enough whatever their share. Items of fewer than ``width`` words are never found; null and
    empty texts hold nothing. Rows that repeat a document give one row together.
    """
    pool = (items.select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("item_words")).distinct()
            .withColumn("item_key", F.xxhash64("item_id", "item_words")))
    index = pool.select("item_key", F.posexplode(_windows(_template(F.col("item_words")), width)).alias("item_at", "window"))
    if index.count() <= BROADCAST_WINDOWS:
        index = F.broadcast(index)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    template = named.select(*row_key("doc_id", "text"), _template(_words(F.col("text"))).alias("template"))
    seen = template.select("key_a", "key_b", F.posexplode(_windows(F.col("template"), width)).alias("at", "window"))
    places = (seen.join(index, "window").select("key_a", "key_b", "item_key", (F.col("at") - F.col("item_at")).alias("word_at"))
              .distinct())
    found = (named.select(*row_key("doc_id", "text"), "doc_id", "text").join(places, ["key_a", "key_b"])
             .withColumn("words", _words(F.col("text"))).drop("text")
             .join(pool, "item_key"))
    return _compare(found, width, least_share, long_run)


def _compare(found: DataFrame, width: int, least_share: float, long_run: int) -> DataFrame:
    """Lays each item over its places in the document; keeps the best place, or row of places, per document and item."""
    there = lambda i: F.coalesce(F.get("words", F.col("word_at") + i), F.lit(""))
    pairs = F.transform("item_words", lambda w, i: F.struct(w.alias("item"), there(i).alias("doc"), i.alias("i")))
    kind = lambda w: F.when(w < "\x03", F.substring(w, 1, 1)).when(w < ":", "0").otherwise(w)
    fits = lambda p: (p["doc"] != "") & (kind(p["item"]) == kind(p["doc"]))
    flags = lambda test: F.array_join(F.transform("pairs", lambda p: F.when(test(p), "1").otherwise("0")), "")
    starts = F.filter(F.sequence(F.lit(0), F.size("item_words") - width), lambda j: F.substr("fitting", j + 1, F.lit(width)) == "1" * width)
    in_runs = F.array_distinct(F.flatten(F.transform(starts, lambda j: F.sequence(j, j + width - 1))))
    slots = lambda fit: F.array_distinct(F.transform(F.filter(fit, lambda p: p["item"] < ":"), lambda p: F.struct(p["item"], p["doc"])))
    consistent = lambda s: F.size(s) == F.size(F.array_distinct(F.transform(s, lambda p: p["item"])))
    reworded = lambda s: F.exists(s, lambda p: p["item"] != p["doc"])
    n = F.size("item_words")
    laid = (found.withColumn("pairs", pairs).withColumn("fitting", flags(fits)).withColumn("slots", slots(F.filter("pairs", fits)))
            .withColumn("solid", in_runs)
            .select("key_a", "key_b", "item_key", "doc_id", "item_id", "word_at", n.alias("n"), "solid",
                    (F.length(F.replace("fitting", F.lit("0"), F.lit(""))) / n).alias("share"), "slots",
                    slots(F.filter("pairs", lambda p: F.array_contains("solid", p["i"]))).alias("solid_slots"),
                    flags(lambda p: p["item"] == p["doc"]).contains("1" * long_run).alias("long")))
    order = Window.partitionBy("key_a", "key_b", "item_key").orderBy("word_at")
    far = F.coalesce(F.col("word_at") - F.lag("word_at").over(order) > width, F.lit(False)).cast("int")
    enough = F.col("long") | (consistent("slots") & (F.col("share") >= least_share))
    alone = F.when(enough, F.struct("share", (-F.col("word_at")).alias("before"), reworded("slots").alias("reworded")))
    rows = (laid.withColumn("far", far).withColumn("row", F.sum("far").over(order)).withColumn("alone", alone)
            .groupBy("doc_id", "item_id", "key_a", "key_b", "item_key", "row", "n")
            .agg(F.max("alone").alias("alone"), F.max(F.struct("share", -F.col("word_at"))).alias("top"),
                 F.array_distinct(F.flatten(F.collect_set("solid"))).alias("solid"),
                 F.array_distinct(F.flatten(F.collect_set("solid_slots"))).alias("slots")))
    share = F.size("solid") / F.col("n")
    joined = F.when(consistent("slots") & (share >= least_share),
                    F.struct(share.alias("share"), F.col("top.col2").alias("before"), reworded("slots").alias("reworded")))
    return (rows.withColumn("best", F.coalesce("alone", joined)).filter("best IS NOT NULL")
            .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("word_at"), "best.share", "best.reworded"))
