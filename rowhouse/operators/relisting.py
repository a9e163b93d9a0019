"""Listing codes that advertise the same property.

Two codes are linked when records of them have the same address and area, and their descriptions
share at least 80 % of their distinct words. Linked codes form groups, across runs and retouched
texts.

The join is exact and works on distinct texts. At one address, descriptions that are similar
enough share one of their rarest words (the first 20 %, by a common order), so only texts that
meet in such a block are compared. A popular address can put many retouched copies of one text
into a block; to avoid comparing them pair by pair, every text is first compared with the
block's smallest one, and after that only texts not connected yet are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.keys import fingerprint
from rowhouse.functions.text import WS_CLASS
from rowhouse.operators.components import components
from rowhouse.session import staged

PLACE = ["street", "district", "city", "area_text"]
#: Least share of common words, in percent.
PERCENT = 80
#: A word is frequent if more than one in so many texts has it. This bounds the number of frequent words.
FREQUENT = 100


def word_set(text: Column) -> Column:
    """Sorted 64-bit hashes of the distinct words."""
    words = F.filter(F.split(text, WS_CLASS + "+"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))


def rare_words(texts: DataFrame) -> DataFrame:
    """``place`` and ``word`` of the blocks in which a text (node, place, words) can meet similar ones."""
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    frequent = counts.where(F.col("count") * FREQUENT > texts.count()).orderBy("count", "word").select("word").collect()
    common = F.lit([row.word for row in frequent]).cast("array<bigint>")
    ordered = F.concat(F.array_except("words", common), F.array_intersect(common, "words"))
    size = F.size("words")
    prefix = size - F.ceil(size * PERCENT / 100).cast("int") + 1
    return texts.select("node", "place", F.explode(F.slice(ordered, F.lit(1), prefix)).alias("word"))


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts share enough words."""
    a, b = (texts.select(F.col("node").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    union = F.size("words_a") + F.size("words_b") - shared
    return pairs.distinct().join(a, "a").join(b, "b").where(shared * 100 >= union * PERCENT).select("a", "b")


def text_links(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar ``texts``, given ``known`` links."""
    blocks = staged(rare_words(texts), "text-blocks")
    shared = blocks.groupBy("place", "word").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = blocks.join(shared, ["place", "word"])
    links = staged(similar(met.where("node <> b").select(F.col("node").alias("a"), "b"), texts).unionByName(known), "text-links")

    # Members of a block by what they are connected to; only different parts are compared.
    parts = components(links).withColumnRenamed("component", "part")
    members = met.join(parts, "node", "left").select("place", "word", "node", F.coalesce("part", "node").alias("part"))
    members = staged(members, "block-members")
    part = members.select("place", "word", "part").distinct()
    other = part.withColumnRenamed("part", "other")
    apart = part.join(other, ["place", "word"]).where("part < other")
    pairs = (
        apart.join(members.withColumnRenamed("node", "a"), ["place", "word", "part"])
        .join(members.withColumnsRenamed({"node": "b", "part": "other"}), ["place", "word", "other"])
        .select("a", "b")
    )
    return links.unionByName(similar(pairs, texts))


def relisted(records: DataFrame) -> DataFrame:
    """One row per code in a group of two or more codes of one property.

    ``records`` has run_id, listing_code, the address columns, area_text and description; rows with a
    null in any of these don't count. Gives ``listing_code``, the group's smallest code as
    ``group_code``, its size ``n_codes``, and the code's first and last run.
    """
    needed = ["listing_code", "run_id", *PLACE, "description"]
    words = word_set(F.col("description"))
    place = fingerprint(*[F.col(c) for c in PLACE])
    found = records.dropna(subset=needed).select("listing_code", "run_id", place.alias("place"), words.alias("words"))
    node = F.when(F.size("words") > 0, F.unhex(F.sha2(F.concat_ws(",", "place", F.col("words").cast("array<string>")), 256)))
    coded = found.groupBy("listing_code", node.alias("node")).agg(
        F.min("run_id").alias("first"),
        F.max("run_id").alias("last"),
        F.any_value("place").alias("place"),
        F.any_value("words").alias("words"),
    )
    coded = staged(coded, "coded-texts")
    texts = coded.where("node IS NOT NULL").groupBy("node").agg(
        F.any_value("place").alias("place"), F.any_value("words").alias("words")
    )
    codes = coded.groupBy("listing_code").agg(
        F.min("first").alias("first_run_id"), F.max("last").alias("last_run_id"), F.min("node").alias("node")
    )
    same_code = coded.join(codes.select("listing_code", F.col("node").alias("b")), "listing_code")
    same_code = same_code.where("node <> b").select(F.col("node").alias("a"), "b")
    groups = components(text_links(staged(texts, "distinct-texts"), same_code))

    grouped = codes.where("node IS NOT NULL").join(groups, "node", "left")
    grouped = staged(grouped.withColumn("group", F.coalesce("component", "node")), "code-groups")
    sizes = grouped.groupBy("group").agg(F.min("listing_code").alias("group_code"), F.count("*").alias("n_codes"))
    return grouped.join(sizes.where("n_codes > 1"), "group").select(
        "listing_code", "group_code", "n_codes", "first_run_id", "last_run_id"
    )
