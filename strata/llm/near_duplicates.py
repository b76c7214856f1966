"""Near-duplicate documents from bottom-k sketches.

One hash function orders the word shingles of a document; its ``K`` smallest values are its
sketch. Inverted lists of the retained values bring overlapping documents together, the sketch
of a pair's union estimates its similarity, and the full shingle sets confirm every link.

Documents with equal shingle sets are handled as one. In a list, each document is first paired
with the most typical one only: the one whose values most others share, such as the original
that the rest were edited from. That joins large groups of copies with one pair per document.
Sets that still share a list with another group are compared by how they differ from its most
typical document: similar ones share most of their edits. Copies with edits of their own have none in
common and meet nobody, however large the group that they were copied from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from strata.llm import text_arrays as ta
from strata.operators.graph import connected_components
from strata.session import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
K = 48
#: Two documents at the lowest similarity share 36 retained values on average; under 20 is a matter of 1 in a million.
MIN_SHARED = 20
#: Pairs whose sketches estimate less than this are dropped: over five deviations below the lowest similarity.
MIN_ESTIMATE = 0.42


def _shingles(column: pa.Array):
    """Yield blocks of texts with their distinct shingles, sorted by text and hash."""
    for texts in ta.blocks(column):
        lower = ta.Texts(texts.first, ta.LOWER[texts.data], texts.offsets)
        words = ta.find_words(lower, ta.SPACED_WORDS)
        hashes = ta.hash_words(lower, words)
        first, shingles = ta.window_hashes(words.text, hashes, SHINGLE_WORDS)
        owner = words.text[first]
        n_words = np.bincount(words.text, minlength=len(texts))
        begin = np.cumsum(n_words) - n_words
        short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
        whole = ta.mix(n_words[short].astype(np.uint64))
        for i in range(SHINGLE_WORDS - 1):
            more = n_words[short] > i
            whole[more] = ta.mix(whole[more] * np.uint64(31) + hashes[begin[short[more]] + i])
        # Without the top bit, values sort alike here and as Spark's signed numbers.
        owner, shingles = np.concatenate([owner, short]), np.concatenate([shingles, whole]) >> np.uint64(1)
        order = np.lexsort((shingles, owner))
        owner, shingles = owner[order], shingles[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
        yield len(texts), owner[new], shingles[new]


_SET = [StructField("n_shingles", LongType()), StructField("set_id", LongType())]


def _describe(column: pa.Array, with_sketch: bool) -> pa.Array:
    """Each text's number of shingles, an id shared by equal sets, and the ``K`` smallest values."""
    counts, ids, sketches, sizes = [], [], [], []
    for n, owner, shingles in _shingles(column):
        count = np.bincount(owner, minlength=n)
        begin = np.cumsum(count) - count
        sums = np.zeros(n, np.uint64)
        np.add.at(sums, owner, ta.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
        counts.append(count)
        ids.append(ta.mix(sums + count.astype(np.uint64)).view(np.int64))
        if with_sketch:
            kept = np.arange(len(owner)) - begin[owner] < K
            sketches.append(shingles[kept].view(np.int64))
            sizes.append(np.minimum(count, K))
    empty = [np.zeros(0, np.int64)]
    columns = [pa.array(np.concatenate(empty + counts)), pa.array(np.concatenate(empty + ids))]
    if with_sketch:
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(empty + sizes))])
        columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(empty + sketches))))
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_id", "sketch"][:len(columns)])


@F.arrow_udf(StructType([*_SET, StructField("sketch", ArrayType(LongType()))]))
def _sketch(texts: pa.Array) -> pa.Array:
    return _describe(texts, with_sketch=True)


@F.arrow_udf(StructType(_SET))
def _identify(texts: pa.Array) -> pa.Array:
    return _describe(texts, with_sketch=False)


@F.arrow_udf(ArrayType(LongType()))
def _shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text."""
    parts = [pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()),
                                      pa.array(shingles.view(np.int64))) for n, owner, shingles in _shingles(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(BooleanType())
def _are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts reach the similarity."""
    found = []
    for i in range(0, len(left), 64):
        a, b = left[i:i + 64], right[i:i + 64]
        (owner_a, a), (owner_b, b) = (
            tuple(np.concatenate(parts) for parts in zip(*_shifted(column))) for column in (a, b))
        n = min(64, len(left) - i)
        owner, both = np.concatenate([owner_a, owner_b]), np.concatenate([a, b])
        order = np.lexsort((both, owner))
        owner, both = owner[order], both[order]
        shared = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (both[1:] == both[:-1])], minlength=n)
        union = np.bincount(owner, minlength=n) - shared
        found.append((100 * shared >= MIN_SIMILARITY_PERCENT * union) & (union > 0))
    return pa.array(np.concatenate(found) if found else [], pa.bool_())


def _shifted(column: pa.Array):
    first = 0
    for n, owner, shingles in _shingles(column):
        yield owner + first, shingles
        first += n


def _estimate(left: Column, right: Column) -> Column:
    """Similarity from the ``K`` smallest values of the union: the share that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(left, right)), 1, K)
    return F.size(F.array_intersect(F.array_intersect(union, left), right)) / F.size(union)


def _rare_first(values: DataFrame) -> DataFrame:
    """Per set, the values that other sets hold too: ``lists`` of ``n, value`` from the rarest on, and their sum."""
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    return values.join(shared, "value").groupBy(*(c for c in values.columns if c != "value")).agg(
        F.array_sort(F.collect_set(F.struct("n", "value"))).alias("lists"), F.sum("n").alias("score"))


def _inverted_lists(sets: DataFrame) -> DataFrame:
    """``set_id, value, score``: the rarest retained values of each set, as far as other sets hold them.

    The score tells how typical the set is: how often its retained values occur altogether.

    Similar sets share at least ``MIN_SHARED`` retained values (or their share of a smaller
    sketch), so leaving out one value less than that, the most frequent ones, still leaves every
    similar pair a common list. Values of passages that countless documents quote go this way.
    """
    values = sets.select("set_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    found = _rare_first(values)
    skipped = F.least(F.lit(MIN_SHARED), F.ceil(F.col("size") * MIN_SIMILARITY_PERCENT / 100)) - 1
    kept = F.slice("lists", 1, F.greatest(F.size("lists") - skipped, F.lit(0)).cast("int"))
    return found.select("set_id", "score", F.explode(kept).alias("l")).select("set_id", "l.value", "score")


def _compared(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """``set_id, leader, own, lead, edits``: how the members of each list differ from its most typical one, by all shingles.

    The leader is the set whose shingles most others have. Of copies with edits, that is the original if it is there.
    """
    values = shingles.select("set_id", F.explode("shingles").alias("value"))
    scores = values.join(values.groupBy("value").agg(F.count("*").alias("n")), "value").groupBy("set_id").agg(F.sum("n").alias("score"))
    leaders = members.join(scores, "set_id").groupBy("value").agg(F.max(F.struct("score", "set_id"))["set_id"].alias("leader"))
    pairs = members.join(leaders, "value").where("set_id != leader").select("set_id", "leader").distinct()
    named = lambda side: shingles.select(F.col("set_id").alias(side), F.col("shingles").alias(f"{side}_shingles"))
    own, lead = F.col("set_id_shingles"), F.col("leader_shingles")
    edits = F.array_union(F.array_except(own, lead), F.array_except(lead, own))
    return pairs.join(named("set_id"), "set_id").join(named("leader"), "leader").select(
        "set_id", "leader", F.size(own).alias("own"), F.size(lead).alias("lead"), edits.alias("edits"))


def _clues(compared: DataFrame, shingles: DataFrame) -> DataFrame:
    """``value, set_id, root, need, least``: what a set has in common with any similar set of another group.

    Two members of different groups aren't both similar to their leader, so if they are similar to each other, they have
    edits of it in common: shingles that both lack or both added. For a set near its leader the values are these edits, else
    its own shingles. By the triangle inequality of Jaccard distances, a set with half of its leader
    (by similarity) is only similar to sets with a quarter; so every similar pair can meet in one of the two ways.

    A similar pair has at least ``(need + need) / 14`` values in common, and each of its sets at least ``least``.
    """
    near = compared.where("3 * (own + lead) >= 5 * size(edits)").select(
        "set_id", "root", "leader", F.expr("7 * size(edits) - own").alias("need"),
        # The first case is a set that isn't similar to its leader. The other one can only meet such sets.
        F.expr("if(7 * size(edits) > own + lead, (7 * size(edits) - own - lead) / 8, (7 * size(edits) - own + lead) / 14)").alias("least"),
        F.explode("edits").alias("edit")).withColumn("value", F.xxhash64("leader", "edit")).drop("edit")
    far = compared.where("own + lead < 3 * size(edits)").select("set_id", "root").distinct().join(shingles, "set_id").select(
        "set_id", "root", F.lit(0).cast("long").alias("leader"), F.expr("6 * size(shingles)").alias("need"),
        F.expr("size(shingles) * 0.75D").alias("least"), F.explode("shingles").alias("value"))
    return near.unionByName(far)


def _rare_clues(clues: DataFrame) -> DataFrame:
    """``value, set_id, root, need, rest``: the rarest clues of each set, as far as other sets have them.

    ``rest`` counts the set's shared clues from this one on. A pair whose first common clue this is has at most that many
    in common, so a set needs no clue with too small a rest.
    """
    ranked = _rare_first(clues).select("set_id", "root", "need", "least", F.size("lists").alias("shared"),
                                       F.posexplode("lists").alias("at", "l"))
    return ranked.select("l.value", "set_id", "root", "need", (F.col("shared") - F.col("at")).alias("rest"), "least").where(
        "rest >= least").drop("least")


def _across_groups(rare: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets from different groups that may have enough clues in common.

    One of the two is outside the largest group of their list, so members of that group are
    never paired with each other.
    """
    by_root = rare.groupBy("value", "root").agg(F.count("*").alias("n"))
    largest = by_root.groupBy("value").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("roots"))
    rare = rare.join(largest.where("roots > 1").drop("roots"), "value")
    left, right = (rare.select("value", *(F.col(c).alias(f"{c}_{x}") for c in ("set_id", "root", "need", "rest", "main")))
                   for x in "ab")
    pairs = left.where("root_a != main_a").join(right, "value").where(
        "root_a != root_b AND (root_b = main_b OR set_id_a < set_id_b) AND 14 * least(rest_a, rest_b) >= need_a + need_b")
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def _texts_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One text for each key, also where rows repeat."""
    return texts.join(keys, "key", "left_semi").dropDuplicates(["key"])


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a, b`` of set ids that pass the estimate and then the exact comparison."""
    named = lambda table, side: table.select(*(F.col(c).alias(f"{c}_{side}") for c in table.columns))
    pairs = pairs.select(F.col("a").alias("set_id_a"), F.col("b").alias("set_id_b"))
    for side in ("a", "b"):
        pairs = pairs.join(named(sets, side), f"set_id_{side}")
    likely = _save(pairs.where(_estimate(F.col("sketch_a"), F.col("sketch_b")) >= MIN_ESTIMATE).select(
        "set_id_a", "set_id_b", "key_a", "key_b"), f"{folder}/likely")
    compared = likely
    for side in ("a", "b"):
        chosen = _texts_of(texts, likely.select(F.col(f"key_{side}").alias("key")))
        compared = compared.join(named(chosen, side), f"key_{side}")
    similar = compared.where(_are_similar("text_a", "text_b")).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))
    return _save(similar, f"{folder}/links")


def _save(table: DataFrame, folder: str) -> DataFrame:
    """Write to the shared folder and read back, so that losing an executor costs no finished step."""
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _roots(links: DataFrame) -> DataFrame:
    """``set_id, root`` of every linked set; the root is the smallest set id of its group."""
    return connected_components(links, "a", "b").toDF("set_id", "root")


def _distinct_sets(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``set_id, id, key, sketch`` of every distinct shingle set; one text stands for it, that of the row with the smallest key.

    Texts without shingles are one set here, left out once the rows are grouped: Spark would sketch every text
    a second time, in a second Python worker, to filter the rows before.
    """
    described = docs.select(F.col(id_col).alias("id"), _key(text_col, id_col), _sketch(text_col).alias("s"))
    return described.groupBy("s.set_id").agg(
        F.min("id").alias("id"), F.min("key").alias("key"), F.first("s.sketch").alias("sketch")).where("size(sketch) > 0")


def _key(text_col: str, id_col: str) -> Column:
    return F.xxhash64(id_col, text_col).alias("key")


def find_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``set_id, group, component_id`` of every distinct shingle set; see ``with_groups``."""
    ta.use_small_batches(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "near_duplicates")
    sets = _save(_distinct_sets(docs, text_col, id_col), f"{folder}/sets")
    texts = docs.select(_key(text_col, id_col), F.col(text_col).alias("text"))
    lists = _save(_inverted_lists(sets), f"{folder}/lists")

    leaders = lists.groupBy("value").agg(F.max(F.struct("score", "set_id")).alias("leader"))
    first = lists.join(leaders, "value").where("set_id != leader.set_id").select(
        F.least("set_id", "leader.set_id").alias("a"), F.greatest("set_id", "leader.set_id").alias("b")).distinct()
    links = _confirmed(first, sets, texts, f"{folder}/first")
    placed = lists.join(_roots(links), "set_id", "left").select("value", "set_id", F.coalesce("root", "set_id").alias("root"))
    mixed = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    members = _save(placed.join(mixed, "value").select("value", "set_id"), f"{folder}/members")
    unsettled = members.select("set_id").distinct().join(sets.select("set_id", "key"), "set_id")
    shingles = _save(_texts_of(texts, unsettled).join(unsettled, "key").select("set_id", _shingle_set("text").alias("shingles")),
                     f"{folder}/shingles")
    compared = _save(_compared(members, shingles), f"{folder}/compared")
    links = links.union(compared.where("7 * size(edits) <= own + lead").select("set_id", "leader"))
    rooted = compared.join(_roots(links), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    clues = _clues(rooted, shingles)
    across = _across_groups(_save(_rare_clues(clues), f"{folder}/clues"))
    more = _confirmed(across.join(first, ["a", "b"], "left_anti"), sets, texts, f"{folder}/across")

    groups = sets.join(_roots(links.union(more)), "set_id", "left").select(
        "set_id", "id", F.coalesce("root", "set_id").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    return groups.join(smallest, "group").select("set_id", "group", "component_id")


def with_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", out_col: str = "duplicates") -> DataFrame:
    """Add ``n_shingles, component_id, kept, group`` of every row as a struct.

    ``component_id`` is the smallest id that links lead to, ``kept`` marks the rows with that id.
    A text of fewer than five words is one shingle; a null or empty text has none and is linked
    with nothing. Rows that repeat an id are compared by their own texts. A null id never
    becomes a ``component_id`` beside other ids. All other columns stay; a column called
    ``out_col`` is replaced.
    """
    groups = find_groups(docs, text_col, id_col).withColumnRenamed("set_id", "_set_id")
    own = docs.withColumn("_own", _identify(text_col)).withColumn("_set_id", F.when(F.col("_own.n_shingles") > 0,
                                                                                  F.col("_own.set_id")))
    found = own.join(groups.select("_set_id", F.struct("component_id", "group").alias("_found")), "_set_id", "left")
    component = F.when(F.col("_found").isNull(), F.col(id_col)).otherwise(F.col("_found.component_id"))
    result = F.struct(F.col("_own.n_shingles").alias("n_shingles"), component.alias("component_id"),
                      F.col(id_col).eqNullSafe(component).alias("kept"), F.col("_found.group").alias("group"))
    return found.withColumn("_result", result).select(
        *(c for c in docs.columns if c != out_col), F.col("_result").alias(out_col))


def without_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of each group: that with the smallest id. Of rows that repeat an id and text, one stays."""
    kept = with_groups(docs, text_col, id_col, "_duplicates").where("_duplicates.kept")
    key = F.coalesce(F.col("_duplicates.group"), F.xxhash64(id_col))
    return kept.withColumn("_key", key).dropDuplicates(["_key"]).select(*docs.columns)
