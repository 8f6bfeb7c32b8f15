"""Document fingerprints from mid-frequency terms (I-Match).

The lexicon holds the terms within a band of document frequency: common words
say nothing, rare ones are often typing errors.  A document's distinct lexicon
terms are sorted and hashed once for each of several random subsets of the
lexicon.  Subsets come in four sizes, so that short and long documents both
have some that a change of a few passages leaves alone.

A text with few lexicon terms is filled up with its other terms, those held by
the fewest texts first.  So a large group of near copies, whose words are all
common because of the group itself, still has fingerprints that survive a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of the distinct texts that a lexicon term occurs in.  As a document has a
#: limited number of distinct terms, the lower end bounds the lexicon whatever
#: the size of the corpus: at most that number divided by the share.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
#: Each subset size is a quarter of the one before; 16 subsets of each.
SIZES, SUBSETS = 4, 16
#: Texts with fewer lexicon terms than this are filled up with others.
LEAST_TERMS = 16
#: A subset's hash has this many bits of its own, below the subset's number.
HASH_BITS = 56
#: Hashes of repeated texts are sent to every task up to this number, and joined beyond it.
MOST_SENT = 1 << 20


def distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))


def lexicon(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Hashes of all but the rare terms, over all distinct texts.

    ``place`` is 0 for lexicon terms, and for more common ones the number of texts
    that hold them.
    """
    text = F.col(text_col)
    rows = docs.select(text.alias("text"), F.xxhash64(text).alias("same"))
    copies = rows.groupBy("same").count()
    total, several = copies.agg(F.count("*"), F.count_if(F.col("count") > 1)).first()
    repeated = copies.where("count > 1").select("same")
    if several <= MOST_SENT:
        repeated = F.broadcast(repeated)
    # Only texts that occur several times have to travel to be counted once.
    once = rows.join(repeated, "same", "left_anti").select("text")
    texts = once.unionByName(rows.join(repeated, "same", "left_semi").select("text").distinct())
    terms = texts.select(F.explode(distinct_terms(F.col("text"))).alias("term")).where("term <> ''")
    seen = terms.groupBy(F.xxhash64("term").alias("term")).count().where(F.col("count") >= max(2, LEAST_SHARE * total))
    common = F.col("count") > max(2, MOST_SHARE * total)
    return seen.select("term", F.when(common, F.col("count")).otherwise(0).alias("place"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that either document has terms of."""
    subsets = [F.transform(hashes, lambda x: F.shiftright(x, HASH_BITS)) for hashes in (one, other)]
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(*subsets))


def as_text(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def numbered(number: Column, value: Column) -> Column:
    """A subset's number and its hash in one."""
    return F.shiftleft(number.cast("long"), HASH_BITS).bitwiseOR(value.bitwiseAND((1 << HASH_BITS) - 1))


def subset_hashes(terms: Column, part: Column) -> Column:
    """Hashes of sorted terms that end in ``part``, once for every subset size.

    Subset n takes the terms whose hash ends in n % 16, of a lexicon thinned to a
    quarter n // 16 times.  Empty subsets have no hash.
    """
    def hashed(size: int) -> Column:
        own = F.filter(terms, lambda t: t.bitwiseAND((4**size - 1) << 8) == 0) if size else terms
        return F.when(F.size(own) > 0, numbered(part + size * SUBSETS, F.xxhash64(own)))

    return F.array_compact(F.array(*[hashed(size) for size in range(SIZES)]))


def fingerprint(rows: DataFrame, terms: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """Signatures of the text columns: the sorted hashes of all subsets with terms.

    ``keys`` tell rows apart; all other columns are kept.  A text without any
    term has a hash of its own.  ``rows`` should be partitioned by some of
    the keys: then only the small table of terms travels.
    """
    others = [c for c in rows.columns if c not in keys + texts]
    rest = F.struct(*others, *[F.xxhash64(text).alias(f"_hash_{text}") for text in texts])
    # The other columns travel once, with the empty word, and not with every word.
    bodies = [F.struct(F.lit(n).alias("_text"), F.col(text).alias("_body"), F.when(F.lit(False), rest).alias("_rest"))
              for n, text in enumerate(texts)]
    bodies.append(F.struct(F.lit(-1).alias("_text"), F.lit("").alias("_body"), rest.alias("_rest")))
    hashes = F.sort_array(F.transform(distinct_terms(F.col("_body")), lambda word: F.xxhash64(word)))
    words = rows.select(*keys, F.inline(F.array(*bodies))).select(
        *keys, "_text", "_rest", F.posexplode(hashes).alias("_nth", "term")
    ).where((F.col("term") != F.xxhash64(F.lit(""))) | (F.col("_text") < 0))
    found = words.join(F.broadcast(terms), "term", "left")
    # Terms that are not listed are held by fewer texts than any listed one.  They fill a
    # text up by ascending hash, so only those among its first hashes can be needed (the
    # empty word may be one of these).
    found = found.where(F.col("place").isNotNull() | (F.col("_nth") <= LEAST_TERMS))
    spare = F.struct(F.coalesce("place", F.lit(2**62)).alias("place"), "term")
    held = found.groupBy(*keys, "_text").agg(
        F.collect_list(F.when(F.col("place") == 0, F.col("term"))).alias("_terms"),
        F.collect_list(F.when(F.coalesce("place", F.lit(1)) > 0, spare)).alias("_spare"),
        F.first("_rest", ignorenulls=True).alias("_rest"),
    )
    missing = LEAST_TERMS - F.size("_terms")
    filled = F.when(missing <= 0, F.col("_terms")).otherwise(
        F.concat("_terms", F.slice(F.sort_array("_spare"), F.lit(1), F.greatest(missing, F.lit(0))).getField("term"))
    )
    parts = held.select(*keys, "_text", "_rest", F.explode(filled).alias("term")).groupBy(
        *keys, "_text", F.col("term").bitwiseAND(SUBSETS - 1).alias("_part")
    ).agg(F.sort_array(F.collect_list("term")).alias("_terms"), F.first("_rest", ignorenulls=True).alias("_rest"))
    hashed = parts.select(*keys, "_text", "_rest", subset_hashes(F.col("_terms"), F.col("_part")).alias("_hashes"))
    grouped = hashed.groupBy(*keys).agg(
        F.first("_rest", ignorenulls=True).alias("_rest"),
        *[F.sort_array(F.flatten(F.collect_list(F.when(F.col("_text") == n, F.col("_hashes"))))).alias(f"_own_{text}")
          for n, text in enumerate(texts)],
    )

    def signature(text: str) -> Column:
        alone = numbered(F.lit(SIZES * SUBSETS), F.col(f"_rest._hash_{text}"))
        return F.when(F.size(f"_own_{text}") > 0, F.col(f"_own_{text}")).otherwise(F.array(alone))

    return grouped.select(
        *keys, *[F.col(f"_rest.{c}") for c in others], *[signature(text).alias(f"{text}_signature") for text in texts]
    )


class Ranges:
    """Consecutive ranges of ids, to find every row's successor without a global sort."""

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        shares = F.lit([n / count for n in range(1, count)])
        found = rows.agg(F.percentile_approx(key, shares, F.lit(10 * count))).first()[0]
        self.key, self.bounds = key, sorted(set(found or []))
        # The first id of every range closes the range before; the first of all, the last.
        first = sorted(rows.select(self.number().alias("range"), key).groupBy("range").agg(F.min(key)).collect())
        closes = [(head, first[n - 1][0]) for n, (_, head) in enumerate(first)]
        self.heads = spark.createDataFrame(closes, "_head long, _closes int")

    def number(self) -> Column:
        """Range of an id, by binary search in the bounds."""
        if not self.bounds:
            return F.lit(0)
        bounds = F.lit(self.bounds).cast("array<long>")
        steps = F.lit([1 << n for n in reversed(range(len(self.bounds).bit_length()))])

        def inside(at: Column) -> Column:
            return (at <= len(self.bounds)) & (F.get(bounds, at - 1) <= F.col(self.key))

        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(inside(at + step), at + step).otherwise(at))

    def with_next(self, rows: DataFrame, column: str, tie: Column) -> DataFrame:
        """Add ``_next``: ``column`` of the row with the next id, after the last the first.

        ``_range`` and ``_place`` tell the rows apart.
        """
        places = F.array_compact(F.array(
            F.struct(self.number().alias("_range"), F.lit(False).alias("_copy")),
            F.when(F.col("_closes").isNotNull(), F.struct(F.col("_closes").alias("_range"), F.lit(True).alias("_copy"))),
        ))
        placed = rows.join(F.broadcast(self.heads), F.col(self.key) == F.col("_head"), "left")
        placed = placed.select(*rows.columns, F.explode(places).alias("_at"))
        placed = placed.select("*", "_at.*").drop("_at")
        # Texts are cut into words where they then lie: keep these partitions small.
        placed = placed.repartition(len(self.bounds) + 1, "_range")
        order = Window.partitionBy("_range").orderBy("_copy", self.key, tie)
        following = placed.withColumns({"_next": F.lead(column).over(order), "_place": F.row_number().over(order)})
        return following.where("not _copy").drop("_copy")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each.

    The edited text has its last quarter replaced by as much of the start of the
    next document by id (after the last: the first).  Returns the id, n_chars,
    edited_sha256, both fingerprints, near_edited and near_next: the likeness to
    the edited text and to the next document.  Null texts count as empty and
    null ids as smallest; rows that repeat an id follow each other.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    ).withColumn("_key", F.coalesce("doc_id", F.lit(-(2**63))))
    terms = lexicon(rows)
    ranges = Ranges(rows, "_key")
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("_next", F.lit(1), cut))
    both = ranges.with_next(rows, "text", F.xxhash64("text")).select(
        "_range", "_place", "_key", "doc_id", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited"),
        F.xxhash64("text").alias("_tie"),
    ).withColumn("edited_sha256", F.sha2("edited", 256))
    found = fingerprint(both, terms, ["_range", "_place"], ["text", "edited"]).drop("_range", "_place")
    compared = found.withColumn("near_edited", likeness(F.col("text_signature"), F.col("edited_signature")))
    compared = compared.withColumn("edited_fingerprint", as_text(F.col("edited_signature"))).drop("edited_signature")
    following = ranges.with_next(compared, "text_signature", F.col("_tie"))
    return following.select(
        F.col("doc_id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("text_signature")).alias("fingerprint"),
        "edited_fingerprint", "near_edited", likeness(F.col("text_signature"), F.col("_next")).alias("near_next"),
    )
