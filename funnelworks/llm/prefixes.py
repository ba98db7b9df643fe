"""Which beginnings conversations share, as a trie of whole turns.

A shared beginning has to be tokenised, or run through a model, only once. Each turn is
reduced to a digest of everything up to it, so that two conversations share a beginning
if they share one digest.

Tasks insert conversations in batches into a z-fast trie: a compacted trie whose nodes are
hashed by one prefix of their edge, the one whose length is divisible by the largest power
of two. A binary search over these lengths finds the place where a conversation leaves the
trie in a logarithmic number of lookups. Each batch then gives its edges' turns with their
counts, and Spark merges the batches. Copies of a conversation add nothing to a batch's
rows, so a beginning that most conversations have stays cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.components import checkpointed
from funnelworks.llm.textarrays import small_batches

BATCH_TURNS = 200_000
LIST_BYTES = 1 << 18  # Of joined keys that a row holds on the way to a digest.
NO_TURNS = bytes(16)


@dataclass(eq=False)
class Node:
    """An edge of the compacted trie and the node at its lower end."""

    path: list[bytes]  # Digests of a conversation that passes here, by depth.
    words: list[int]
    above: int  # Depth of the parent.
    depth: int
    parent: Node | None
    least: int
    ends: int = 0
    passing: int = 0

    @property
    def handle(self) -> bytes:
        return self.path[fattest(self.above, self.depth)]


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass
class Trie:
    """A z-fast trie over paths of digests that all begin with the same one."""

    nodes: list[Node] = field(default_factory=list)
    by_handle: dict[bytes, Node] = field(default_factory=dict)
    by_first: dict[bytes, Node] = field(default_factory=dict)  # By the first digest of their edge.

    def insert(self, key: int, path: list[bytes], words: list[int]) -> None:
        """Add a conversation; ``path[d]`` is the digest of its first ``d`` turns."""
        if not self.nodes:
            self.nodes.append(Node(path[:1], words[:1], -1, 0, None, key))
        node, last = self._deepest_within(path), len(path) - 1
        if node.depth < last:
            below = self.by_first.get(path[node.depth + 1])
            if below is not None:
                node = self._split(below, self._shared_depth(below, path))
            if node.depth < last:
                node = self._add(Node(path, words, node.depth, last, node, key))
        node.ends += 1
        node.least = min(node.least, key)

    def _deepest_within(self, path: list[bytes]) -> Node:
        """The deepest node whose whole prefix is one of ``path``."""
        found, high = self.nodes[0], len(path) - 1
        while found.depth < high:
            middle = fattest(found.depth, high)
            node = self.by_handle.get(path[middle])
            if node is not None and node.depth < len(path) and node.path[node.depth] == path[node.depth]:
                found = node
            else:
                high = middle - 1
        return found

    def _shared_depth(self, node: Node, path: list[bytes]) -> int:
        low, high = node.above + 1, min(node.depth, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        return low

    def _split(self, node: Node, depth: int) -> Node:
        """Cut the edge of ``node`` at ``depth``; returns the new upper node."""
        del self.by_handle[node.handle]
        upper = self._add(Node(node.path, node.words, node.above, depth, node.parent, node.least))
        node.above, node.parent = depth, upper
        self.by_handle[node.handle] = self.by_first[node.path[depth + 1]] = node
        return upper

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self.by_handle[node.handle] = self.by_first[node.path[node.above + 1]] = node
        return node

    def turns(self) -> Iterator[tuple]:
        """Every prefix: digest, depth, digest without the last turn, its words, smallest key, conversations."""
        for node in sorted(self.nodes, key=lambda n: -n.depth):
            node.passing += node.ends
            if node.parent is not None:
                node.parent.passing += node.passing
                node.parent.least = min(node.parent.least, node.least)
            for d in range(node.above + 1, node.depth + 1):
                yield node.path[d], d, node.path[d - 1] if d else None, node.words[d], node.least, node.passing


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's prefixes in order, the empty one first; ``last`` marks the whole conversation."""
    names = ["conv_id", "depth", "prefix", "words", "last"]
    current, row = None, None
    for batch in batches:
        rows = []
        for key, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
            if key != current:
                if row is not None:
                    rows.append((*row, True))
                current, row = key, (key, 0, NO_TURNS, 0)
            if is_turn:
                rows.append((*row, False))
                state = hashlib.blake2b(row[2], digest_size=16)
                state.update(b"%d " % len(role) + role + text)
                row = (key, row[1] + 1, state.digest(), len(text.split()))
        yield _batch(rows, names, _PATH_TYPES)
    if row is not None:
        yield _batch([(*row, True)], names, _PATH_TYPES)


_PATH_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_()]
_NODE_TYPES = [pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of each batch of conversations, with their counts there."""
    names = ["prefix", "depth", "parent", "words", "conv_id", "n_convs"]
    trie, path, words, held = Trie(), [], [], 0

    def emptied() -> Iterator[pa.RecordBatch]:
        rows = list(trie.turns())
        for at in range(0, len(rows), 10_000):
            yield _batch(rows[at : at + 10_000], names, _NODE_TYPES)

    for batch in batches:
        for key, prefix, count, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "prefix", "words", "last"))):
            path.append(prefix)
            words.append(count)
            if last:
                trie.insert(key, path, words)
                held += len(path)
                path, words = [], []
                if held >= BATCH_TURNS:
                    yield from emptied()
                    trie, held = Trie(), 0
    yield from emptied()


def _joined_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of keys of one prefix as text, joined by commas; long runs take several rows."""
    names, types = ["prefix", "first", "keys"], [pa.binary(), pa.int64(), pa.string()]
    prefix, keys, size = None, [], 0
    for batch in batches:
        rows = []
        for new, key in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist()):
            if keys and (new != prefix or size > LIST_BYTES):
                rows.append((prefix, keys[0], ",".join(map(str, keys))))
                keys, size = [], 0
            prefix, size = new, size + 20
            keys.append(key)
        yield _batch(rows, names, types)
    if keys:
        yield _batch([(prefix, keys[0], ",".join(map(str, keys)))], names, types)


def _digested_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["prefix", "digest"], [pa.binary(), pa.string()]
    prefix, state = None, None
    for batch in batches:
        rows = []
        for new, keys in zip(batch.column("prefix").to_pylist(), batch.column("keys").to_pylist()):
            if new != prefix:
                if state is not None:
                    rows.append((prefix, state.hexdigest()))
                prefix, state = new, hashlib.sha256()
            else:
                state.update(b",")
            state.update(keys.encode())
        yield _batch(rows, names, types)
    if state is not None:
        yield _batch([(prefix, state.hexdigest())], names, types)


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, ``prefix``, ``words`` of its last turn, ``last``.

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text is
    an empty one. Rows without a ``conv_id`` belong to no conversation and are left out.
    ``ids`` may name conversations that have no turns.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", *said, F.lit(True).alias("is_turn"))
    if ids is not None:
        named = ids.select(F.col("conv_id").cast("bigint"), F.lit(False).alias("is_turn")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = rows.filter("conv_id is not null").repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id bigint, depth bigint, prefix binary, words bigint, last boolean"
    return small_batches(ordered.drop("turn")).mapInArrow(_digests, schema)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of checkpointed :func:`conversation_paths`.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their number,
    ``n_children`` the number of different next turns, ``n_leaves`` the prefixes below (or the
    prefix itself) that nothing continues, and ``saved_tokens`` the words that need not be
    read again there: for each prefix the words of its last turn, once per further conversation.
    """
    schema = "prefix binary, depth bigint, parent binary, words bigint, conv_id bigint, n_convs bigint"
    merged = paths.mapInArrow(_tries, schema).groupBy("prefix").agg(
        *[F.min(c).alias(c) for c in ("depth", "conv_id", "words")],
        F.sum("n_convs").alias("n_convs"),
        F.first("parent").alias("parent"),
    )
    merged = checkpointed(merged)
    children = merged.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = checkpointed(nodes)
    # The smallest conversation of a prefix stays the smallest further down its own path, so each prefix
    # is counted on one path only, and every conversation hands its sums to all prefixes above.
    own = nodes.select(
        "conv_id",
        "depth",
        F.lit(None).cast("binary").alias("prefix"),
        (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    places = paths.select("conv_id", "depth", "prefix", F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = own.unionByName(places).select(
        "prefix", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved")
    )
    sums = sums.filter("prefix is not null and (leaves > 0 or saved > 0)").groupBy("prefix")
    sums = sums.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "prefix").join(parents, "parent", "left").select(
        "prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


def ends_digests(paths: DataFrame) -> DataFrame:
    """For each prefix that is a whole conversation, the SHA-256 of those conversations' keys.

    The keys stand in ascending order, joined by commas. They are joined where they lie after
    sorting, so that a prefix with very many conversations is spread over tasks, and only the
    digest, which has to be taken in order, reads one short list after the other.
    """
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = paths.filter("last").select("prefix", "conv_id")
    ends = ends.repartitionByRange(parts, "prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
    lists = ends.mapInArrow(_joined_keys, "prefix binary, first bigint, keys string")
    lists = lists.repartition("prefix").sortWithinPartitions("prefix", "first").select("prefix", "keys")
    return lists.mapInArrow(_digested_keys, "prefix binary, digest string")


def prefix_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`prefix_nodes` with a digest of the conversations that end there."""
    paths = checkpointed(conversation_paths(turns, ids))
    found = prefix_nodes(paths).join(ends_digests(paths), "prefix", "left")
    none = hashlib.sha256().hexdigest()
    return found.withColumn("ends_sha256", F.coalesce("digest", F.lit(none))).drop("prefix", "digest")
