"""Near-duplicate groups: a Jaccard self-join on word n-grams with several global token orders.

Texts with equal n-gram sets are one node.  Two sets that are similar enough
must share some of their first tokens under *every* total order of all tokens,
so each order is a filter and a pair has to pass all of them:

1. by token hash: a node lives on only if enough of its first tokens occur
   among the first tokens of others;
2. rarest first, among the nodes left: nodes meet where they share one of
   their rarest tokens; tokens in many documents come last and never gather a
   crowd.

Where two nodes first meet under order 2, the tokens that follow must suffice
for both.  Pairs that pass are tested under order 1 again and then verified on
their whole sets.  To find the groups not every pair inside a crowd is compared:
members are compared with a few leaders of the crowd, whoever joins their group
is done, and only crowds that still hold several groups get more comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import Words, broadcast_if_small, documents, mix64, rows_in_pieces, stored, text_key
from orderlake.llm.components import connected_components


SINGLE_PASSES = 3


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram."""
    h = mix64(words.hashes)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)

    def joined(count: int, a: int, b: int) -> np.ndarray:
        total = np.full(b - a - count + 1, count, np.uint64)
        for k in range(count):
            total = mix64(total + h[a + k:b - count + 1 + k])
        return total

    for a, b in zip(words.starts[:-1], words.starts[1:]):
        yield np.unique(joined(min(length, b - a), a, b)) if b > a else np.zeros(0, np.uint64)


def _div(a, b: int):
    return F.floor(a / b) if isinstance(a, Column) else a // b


class Overlap:
    """Prefix lengths for a Jaccard similarity of at least ``percent`` / 100; take whole numbers or columns."""

    def __init__(self, percent: int):
        self.percent = percent

    def needed(self, n):
        """Tokens that a set of ``n`` must share with any similar set."""
        return _div(n * self.percent + 99, 100)

    def least(self, n):
        """How many of its first tokens, by hash, a similar set of ``n`` or fewer puts forward too."""
        return _div(n - self.needed(n), 2) + 1

    def shown(self, n):
        """First tokens, by hash, that a set of ``n`` puts forward: those it may have alone, and ``least`` more."""
        return n - self.needed(n) + self.least(n)

    def enough(self, common, n, m):
        """Whether ``common`` shared tokens make sets of ``n`` and ``m`` similar."""
        return common * (100 + self.percent) >= (n + m) * self.percent

    def meet(self, lead: str) -> Column:
        """Whether a member and the leader in the columns ``lead``... have enough tokens left where they meet."""
        return self.enough(F.least("rest", f"{lead}rest"), F.col("n"), F.col(f"{lead}n"))


def _sets(docs: DataFrame, length: int, rule: Overlap | None) -> DataFrame:
    """Per row: id, text key, set size, a 128-bit name of the set, and its first tokens (all without a rule)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows_in_pieces(batch):
                sets = list(shingle_sets(Words(part["text"]), length))
                names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                ends = [rule.shown(len(s)) if rule else len(s) for s in sets]
                tokens = pa.array([s[:k].view(np.int64) for s, k in zip(sets, ends)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(names, pa.binary()), tokens], ["doc_id", "text_key", "n", "set_name", "tokens"])
            # Workers outlive the step; what they hold counts beside the memory that later joins need.
            pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", text_key(docs).alias("text_key")).mapInArrow(
        run, f"doc_id {kind}, text_key long, n long, set_name binary, tokens array<long>")


def _shared(tokens: DataFrame) -> DataFrame:
    """The rows of ``tokens`` (``token``, ``node``) whose token other nodes have too, with the number of nodes."""
    often = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("nodes")).filter("nodes > 1")
    return tokens.join(often.hint("shuffle_hash"), "token")


def _crowds(sets: DataFrame, rule: Overlap) -> DataFrame:
    """Nodes meeting at a token that is among the rarest of each of them (order 2).

    ``rest`` is the number of tokens a node can still share from this one on.
    """
    shared = _shared(sets.select("node", "n", F.explode("tokens").alias("token")))
    ranked = shared.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("nodes", "token"))).alias("common"))
    # Tokens of one node alone stand first and use up places without meeting anyone.
    places = F.size("common") - rule.needed(F.col("n")) + 1
    ranked = ranked.withColumn("places", places.cast("int")).filter("places > 0")
    first = F.slice("common", F.lit(1), F.col("places"))["token"]
    return ranked.select("node", "n", F.size("common").alias("s"), F.posexplode(first).alias("place", "token")).select(
        "token", "node", "n", (F.col("s") - F.col("place")).alias("rest"))


def _similar(pairs: DataFrame, sets: DataFrame, rule: Overlap) -> DataFrame:
    """The pairs (``a``, ``b``) that pass order 1 and whose whole sets are similar."""
    a, b = (sets.select(F.col("node").alias(s), F.col("n").alias(f"n{s}"), F.col("tokens").alias(f"t{s}")) for s in "ab")
    both = pairs.join(a, "a").join(b, "b")
    small, large = F.least("na", "nb"), F.greatest("na", "nb")
    sized = small * 100 >= large * rule.percent
    first = F.size(F.array_intersect(*(F.slice(f"t{s}", F.lit(1), rule.shown(F.col(f"n{s}")).cast("int")) for s in "ab")))
    common = F.size(F.array_intersect("ta", "tb"))
    return both.filter(sized).filter(first >= rule.least(small)).filter(
        rule.enough(common, F.col("na"), F.col("nb"))).select("a", "b")


def _draw(seed: int) -> Column:
    """A random place in [0, 1) per node, the same in all its crowds, so crowds that overlap repeat few pairs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "node"), 11) / F.lit(float(1 << 53))


def _open(members: DataFrame, groups: DataFrame, rule: Overlap, seed: int) -> DataFrame:
    """Members of the crowds that hold several groups and were not compared in full, with their crowd's first node.

    Members that could not share enough with even the smallest set of their crowd leave it.
    """
    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")) \
        .withColumn("draw", _draw(seed))
    crowd = grouped.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"),
        F.min("n").alias("least_n"), F.min(F.struct("draw", "node", "n", "rest", "component")).alias("lead"))
    return (grouped.join(crowd.filter("low != high").drop("low", "high"), "token")
            .filter((F.col("led") < 1) & rule.enough(F.col("rest"), F.col("n"), F.col("least_n"))).drop("least_n"))


def _groups(crowds: DataFrame, sets: DataFrame, rule: Overlap) -> DataFrame:
    """``node`` and ``component`` for every node similar to another that it meets in a crowd.

    Two similar nodes also meet at the first token they share, and from there
    on both have enough tokens left; other meetings are passed over.  In the
    first passes every node is compared with one node only, the first among
    the leaders of its crowds, which joins most of a large group at little
    cost.  Later passes compare the members of crowds still open with about
    4, 32, 256, ... leaders each, until all members of an open crowd have led.
    ``led`` is the share of a crowd that has, so no pair comes twice in a crowd.
    """
    links, turn = None, 0
    groups = sets.sparkSession.createDataFrame([], "node long, component long")
    members = stored(crowds.withColumn("led", F.lit(0.0)), "jaccard-crowds")
    while True:
        thin = turn < SINGLE_PASSES
        members = stored(_open(members, groups, rule, turn if thin else -1), "jaccard-open")
        if members.isEmpty():
            return groups
        if thin:
            met = members.filter("component != lead.component").filter(rule.meet("lead."))
            pairs = met.groupBy("node").agg(F.min("lead").alias("lead")).select("node", F.col("lead.node").alias("other"))
        else:
            members = members.withColumn("upto", F.least(F.lit(1.0), 4.0 * 8 ** (turn - SINGLE_PASSES) / F.col("size")))
            leads = members.filter("draw >= led and draw < upto").select(
                "token", *[F.col(c).alias(f"lead_{c}") for c in ("draw", "node", "n", "rest", "component")])
            later = F.struct("draw", "node") > F.struct("lead_draw", "lead_node")
            pairs = members.join(leads, "token").filter(
                later & (F.col("component") != F.col("lead_component")) & rule.meet("lead_")
            ).select("node", F.col("lead_node").alias("other"))
            members = members.withColumn("led", F.col("upto"))
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        found = stored(_similar(pairs, sets, rule), "jaccard-links")
        links = found if links is None else links.unionByName(found)
        if not found.isEmpty():
            groups = connected_components(links)
        members, turn = members.select("token", "node", "n", "rest", "led"), turn + 1


def jaccard_groups(docs: DataFrame, percent: int = 85, length: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) linked by Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable by links), ``group``
    (NULL without words) and ``text_key``.  Texts with fewer than ``length`` words have one n-gram; NULL
    texts and texts without words have none and stand alone.  Repeated rows
    are linked.  NULL ids are passed over when the smallest id is chosen.
    Other columns are ignored.
    """
    rule = Overlap(percent)
    rows = stored(_sets(docs, length, rule).withColumn("row", F.monotonically_increasing_id()), "jaccard-rows")
    # A node is a distinct set, named after one of its rows.
    nodes = stored(rows.filter("n > 0").groupBy("set_name").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("min_id"), F.first("n").alias("n")), "jaccard-nodes")
    tokens = rows.join(nodes.select("node"), F.col("row") == F.col("node"), "left_semi") \
        .select(F.col("row").alias("node"), F.explode("tokens").alias("token"))
    met = _shared(tokens).groupBy("node").count().join(nodes.select("node", "n", "set_name"), "node")
    alive = met.filter(F.col("count") >= rule.least(rule.needed(F.col("n")))).join(
        rows.select(F.col("row").alias("node"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")), "node")
    alive = broadcast_if_small(stored(alive.select("node", "set_name", "_id", "_key"), "jaccard-alive"))
    keyed = docs.select("doc_id", "text", text_key(docs).alias("text_key"))
    again = keyed.join(alive, keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["text_key"] == F.col("_key")), "left_semi")
    whole = _sets(again, length, None).join(alive.select("node", "set_name"), "set_name")
    sets = stored(whole.select("node", "n", "tokens").dropDuplicates(["node"]), "jaccard-sets")
    groups = _groups(_crowds(sets, rule), sets, rule)
    nodes = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")) \
        .select("set_name", "group", "min_id")
    ids = nodes.groupBy("group").agg(F.min("min_id").alias("component_id"))
    named = nodes.select("set_name", "group").join(ids, "group")
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), "set_name", "text_key").join(named, "set_name", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group", "text_key"))


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without words belong to no group and all stay.
    """
    rows = stored(jaccard_groups(docs, **options).filter("group is not null").groupBy("group", "doc_id", "text_key")
                  .agg(F.count(F.lit(1)).alias("rows")), "jaccard-members")
    lead = rows.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("lead"))
    judged = rows.join(lead, "group").withColumn("stays", F.struct("doc_id", "text_key").eqNullSafe(F.col("lead")))
    # Only rows that go, or that repeat exactly, have to be looked up.
    special = broadcast_if_small(stored(judged.filter("not stays or rows > 1").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "stays"), "jaccard-dropped"))
    # The row travels as one column, so that its columns may have any names.
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), text_key(docs).alias("row_key"))
    found = keyed.join(special, F.col("row_id").eqNullSafe(F.col("_id")) & (F.col("row_key") == F.col("_key")), "left")
    once = found.filter("stays").dropDuplicates(["row_id", "row_key"])
    return found.filter("stays is null").unionByName(once).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table."""
    return jaccard_groups(documents(spark, tables_dir)).drop("group", "text_key")
