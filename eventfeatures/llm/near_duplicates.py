"""Documents whose word shingles are nearly the same: an exact Jaccard self-join.

1.  Each text becomes a set of hashed shingles.  Equal sets are one node from here on.
2.  Similar sets also agree in most of their smallest hashes.  Those few, a set's head, are
    counted over all sets, each task counting a range of them.  A set that shares too little of
    its head with others links to nothing and is left out from here on.
3.  All shingles of the other sets are counted in the same way, and every set learns which of its
    shingles others have.  Again a set with too few of those links to nothing.
4.  Two similar sets share one of their rarest shingles, so sets meet by those.  Where they
    meet, signature trees find the pairs that may be similar enough.
5.  Pairs are compared in full, first only as many as connect each meeting, then all
    between the components that came out.  No link between components is missed.

Members of sets lie in flat files on shared storage, from which tasks read those they compare.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.components import components
from eventfeatures.llm.files import new_folder, open_folder, stored, write_file
from eventfeatures.llm.signature_tree import WORDS, SignatureTree, bitmap, spanning
from eventfeatures.llm.words import WHITE_SPACE, mix, shingle_sets, text_slices, word_hashes

BATCH_SHINGLES = 1_000_000
MEETING = 1_024
HALF = np.uint64(32)
COMPARED = 256
#: Members that a task counts, or gathers by set, at a time.
PART_MEMBERS = 1_500_000
#: A head holds this many times the members that a set may lack in its partner.
HEAD = 3
#: Bytes that stand for a member of a head.  Different members with the same ones count as
#: shared, which can only keep more sets.
HEAD_BYTES = 5


def _sets(batches, width: int):
    """For slices of the input: the rows, their sets one after another, and by row the size and
    the id of its set (a 64-bit hash of the members; 0 for an empty set)."""
    for rows, data, offsets in text_slices(batches):
        words, _, first = word_hashes(data, offsets, WHITE_SPACE)
        sets = shingle_sets(words, first, width)
        sizes = np.array([len(s) for s in sets])
        members = np.concatenate(sets)
        ids = np.zeros(len(sets), np.uint64)
        if len(members):
            at = (np.cumsum(sizes) - sizes)[sizes > 0]
            ids[sizes > 0] = mix(np.bitwise_xor.reduceat(mix(members), at) + np.add.reduceat(members, at))
        yield rows, members, sizes, ids


def _scaled(values: np.ndarray, parts: int) -> np.ndarray:
    """The part, out of ``parts`` equal ranges, of each 64-bit hash."""
    return ((values >> HALF) * np.uint64(parts)) >> HALF


def _head(size: int, percent: int) -> int:
    """How many of a set's smallest members make its head."""
    return min(size, HEAD * (size * (100 - percent) // 100 + 1))


def _agreeing(size: int, percent: int) -> int:
    """How many members the heads of a set and of any partner have in common at least.

    Of two heads, the one that ends at the smaller hash lies in the other set, and so in the other
    head, but for ``size * (100 - percent) // 100`` members.  The smallest partner gives the bound.
    """
    least = -(-percent * size // 100)
    return _head(least, percent) - least * (100 - percent) // 100


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return start, np.diff(start, append=len(values))


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, node``: the size and the id of each document's set."""
    def read(batches):
        for rows, _, sizes, ids in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), pa.array(
                ids.view(np.int64))], ["doc_id", "n_shingles", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n_shingles long, node long")


def _postings(width: int, parts: int, heads: int | None = None):
    """Sends the members of each set to the task that counts their range; with a percentage
    ``heads``, only those of its head for it.  Equal sets that one task meets together are sent once."""
    def send(held: dict):
        sizes = np.array([len(m) for m in held.values()], np.uint32)
        if heads is not None:
            held = {node: m[:_head(len(m), heads)] for node, m in held.items()}
        members = np.concatenate(list(held.values()))
        nodes = np.fromiter(held, np.uint64)
        if heads is not None:
            # Heads hold small hashes only; mixed again, they spread over all ranges.
            members = mix(members)
        part = _scaled(members, parts).astype(np.uint16 if parts < 1 << 16 else np.uint32)
        order = np.argsort(part, kind="stable")
        owner, members, part = np.repeat(np.arange(len(nodes)), [*map(len, held.values())])[order], members[order], part[order]
        if heads is not None:
            members >>= np.uint64(64 - 8 * HEAD_BYTES)
        rows = []
        for a, n in zip(*_runs(part)):
            start, length = _runs(owner[a:a + n])
            own = owner[a:a + n][start]
            rows.append({"part": int(part[a]), "nodes": nodes[own].tobytes(), "sizes": _planes(sizes[own]),
                         "runs": _planes(length),
                         "members": members[a:a + n].tobytes() if heads is None
                         else _planes(members[a:a + n], HEAD_BYTES)})
        return pa.RecordBatch.from_pylist(rows, pa.schema(
            [("part", pa.int32()), *((c, pa.binary()) for c in ("nodes", "sizes", "runs", "members"))]))

    def read(batches):
        held, total = {}, 0
        for _, members, sizes, ids in _sets(batches, width):
            ends = np.cumsum(sizes)
            for node, a, b in zip(ids.tolist(), (ends - sizes).tolist(), ends.tolist()):
                if b > a and node not in held:
                    held[node] = members[a:b]
                    total += b - a
            if total > BATCH_SHINGLES:
                yield send(held)
                held, total = {}, 0
        if held:
            yield send(held)
    return read


def _column(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def _planes(numbers: np.ndarray, width: int = 4) -> bytes:
    """Numbers of ``width`` bytes as all their first bytes, then all second ones, and so on: upper
    bytes that are zero or alike take next to no room once compressed."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _numbers(table: pa.Table, name: str, width: int = 4) -> np.ndarray:
    """The numbers of all rows of a column written with ``_planes``."""
    rows = [np.frombuffer(v, np.uint8).reshape(width, -1).T for v in table[name].to_pylist()]
    out = np.zeros((sum(map(len, rows)), 8), np.uint8)
    np.concatenate(rows, out=out[:, :width])
    return out.view("<i8").ravel()


def _count_heads(parts: int):
    """Tells each set how many members of its head, in one range, other sets' heads have too."""
    def count(table: pa.Table) -> pa.Table:
        nodes, first, which = np.unique(_column(table, "nodes", np.uint64), return_index=True, return_inverse=True)
        # Several tasks may have sent the same set; it counts once.
        runs = _numbers(table, "runs")
        owner = np.repeat(which, runs)
        once = np.repeat(first[which] == np.arange(len(which)), runs)
        owner, members = owner[once], _numbers(table, "members", HEAD_BYTES)[once]
        order = np.argsort(members)
        _, often = _runs(members[order])
        shared = np.bincount(owner[order][np.repeat(often, often) > 1], minlength=len(nodes))
        sizes, some = _numbers(table, "sizes")[first], shared > 0
        nodes, sizes, shared = nodes[some], sizes[some], shared[some]
        # Nodes are in order, so those of a group are together.
        group, rows = _scaled(nodes, parts), []
        for a, n in zip(*_runs(group)) if len(group) else ():
            rows.append({"group": int(group[a]), "nodes": nodes[a:a + n].tobytes(),
                         "sizes": _planes(sizes[a:a + n]), "shared": _planes(shared[a:a + n])})
        return pa.Table.from_pylist(rows, pa.schema(
            [("group", pa.int32()), *((c, pa.binary()) for c in ("nodes", "sizes", "shared"))]))
    return count


def _enough(percent: int):
    """Sets that share enough of their heads."""
    def choose(table: pa.Table) -> pa.Table:
        nodes, first, which = np.unique(_column(table, "nodes", np.uint64), return_index=True, return_inverse=True)
        sizes = _numbers(table, "sizes")[first]
        shared = np.zeros(len(nodes), np.int64)
        np.add.at(shared, which, _numbers(table, "shared"))
        keep = shared >= np.array([_agreeing(size, percent) for size in sizes.tolist()])
        return pa.table({"node": nodes[keep].view(np.int64), "size": sizes[keep]})
    return choose


def promising_sets(docs: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """``node, size`` of the sets whose heads leave room for a partner: all that have one, and few
    others.  Heads are counted in ``parts`` ranges."""
    return (docs.select("text").mapInArrow(_postings(width, parts, heads=percent),
                                           "part int, nodes binary, sizes binary, runs binary, members binary")
            .groupBy("part").applyInArrow(_count_heads(parts), "group int, nodes binary, sizes binary, shared binary")
            .groupBy("group").applyInArrow(_enough(percent), "node long, size long"))


def texts_of(docs: DataFrame, width: int, sets: DataFrame) -> DataFrame:
    """A ``text`` for each of the ``sets``; equal sets may come once from every task."""
    def read(batches):
        seen = set()
        for rows, _, _, ids in _sets(batches, width):
            new = [node not in seen and not seen.add(node) for node in ids.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), rows.column("text")],
                                             ["node", "text"]).filter(pa.array(new, pa.bool_()))

    return (docs.select("text").mapInArrow(read, "node long, text string")
            .join(sets.select("node"), "node", "left_semi").select("text"))


def _count(parts: int):
    """Counts the sets that have each member, and sends members of several sets back to those."""
    def count(table: pa.Table) -> pa.Table:
        nodes, first, which = np.unique(_column(table, "nodes", np.uint64), return_index=True, return_inverse=True)
        sizes = _numbers(table, "sizes")[first]
        # Several tasks may have sent the same set; it counts once.
        runs = _numbers(table, "runs")
        once = np.repeat(first[which] == np.arange(len(which)), runs)
        owner = np.repeat(which, runs)[once]
        members = _column(table, "members", np.uint64)[once]
        order = np.argsort(members)
        owner, members = owner[order], members[order]
        _, often = _runs(members)
        often = np.repeat(often, often)
        shared = np.flatnonzero(often > 1)
        shared = shared[np.argsort(owner[shared], kind="stable")]
        owner, members, often = owner[shared], members[shared], often[shared]
        group = _scaled(nodes[owner], parts)
        rows = []
        for a, n in zip(*_runs(group)) if len(group) else ():
            start, length = _runs(owner[a:a + n])
            own = owner[a:a + n][start]
            rows.append({"group": int(group[a]), "nodes": nodes[own].tobytes(),
                         "sizes": _planes(sizes[own]), "runs": _planes(length),
                         "members": members[a:a + n].tobytes(), "often": _planes(often[a:a + n])})
        return pa.Table.from_pylist(rows, pa.schema(
            [("group", pa.int32()),
             *((c, pa.binary()) for c in ("nodes", "sizes", "runs", "members", "often"))]))
    return count


def _gather(percent: int, folder: str):
    """Sets that share enough members with others to have a partner.  Their shared members go to
    a file for the group, in ascending order."""
    def gather(table: pa.Table) -> pa.Table:
        nodes, which = np.unique(_column(table, "nodes", np.uint64), return_inverse=True)
        sizes = np.zeros(len(nodes), np.int64)
        sizes[which] = _numbers(table, "sizes")
        owner = np.repeat(which, _numbers(table, "runs"))
        members = _column(table, "members", np.uint64)
        order = np.lexsort((members, _numbers(table, "often"), owner))
        owner, members = owner[order], members[order]
        group, rows, kept, at = table["group"][0].as_py(), [], [], 0
        for a, n in zip(*_runs(owner)) if len(owner) else ():
            size = int(sizes[owner[a]])
            if n * 100 >= percent * size:
                own = members[a:a + n]
                spare = size + percent * -size // 100 + 1 - (size - int(n))
                rows.append({"node": int(nodes[owner[a]].view(np.int64)), "size": size, "shared": int(n),
                             "file": group, "at": at, "bits": bitmap(own).tobytes(), "keys": own[:spare].view(np.int64)})
                kept.append(np.sort(own))
                at += int(n)
        if kept:
            write_file(folder, str(group), [own.tobytes() for own in kept])
        return pa.Table.from_pylist(rows, pa.schema(
            [("node", pa.int64()), ("size", pa.int64()), ("shared", pa.int64()), ("file", pa.int32()),
             ("at", pa.int64()), ("bits", pa.binary()), ("keys", pa.list_(pa.int64()))]))
    return gather


def linkable_sets(docs: DataFrame, width: int, percent: int, folder: str, parts: int) -> DataFrame:
    """Sets that may have a partner: ``node, size, shared, file, at, bits, keys``.

    The ``shared`` members that other sets have too stand in ``folder/file`` from place ``at``,
    and any two sets that are similar enough have one of their ``keys`` in common.  Members are
    counted in ``parts`` ranges, and sets gathered in as many groups.
    """
    arrays = "nodes binary, sizes binary, runs binary, members binary"
    return (docs.select("text").mapInArrow(_postings(width, parts), f"part int, {arrays}")
            .groupBy("part").applyInArrow(_count(parts), f"group int, {arrays}, often binary")
            .groupBy("group").applyInArrow(_gather(percent, folder), "node long, size long, shared long, "
                                           "file int, at long, bits binary, keys array<long>"))


@lru_cache(maxsize=64)
def _open(folder: str, file: int):
    store, path = open_folder(folder)
    return store.open_input_file(f"{path}/{file}")


def _overlaps(folder: str, sets: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many members ``sets`` number ``i[k]`` and ``j[k]`` have in common, for every k."""
    used, pair = np.unique(np.concatenate((i, j)), return_inverse=True)
    i, j = pair[:len(i)], pair[len(i):]
    own = [np.frombuffer(_open(folder, file).read_at(8 * n, 8 * at), np.uint64) for file, at, n in
           zip(*(sets[c][used].tolist() for c in ("file", "at", "shared")))]
    ends = np.cumsum([0, *map(len, own)])
    _, number = np.unique(np.concatenate(own), return_inverse=True)
    own = [number[a:b] for a, b in zip(ends[:-1], ends[1:])]
    has, out = np.zeros(number.max() + 1, bool), np.zeros(len(i), np.int64)
    order = np.argsort(i, kind="stable")
    for a, n in zip(*_runs(i[order])):
        rows = order[a:a + n]
        others = [own[k] for k in j[rows]]
        has[own[i[rows[0]]]] = True
        out[rows] = np.add.reduceat(has[np.concatenate(others)], np.cumsum([0, *map(len, others)])[:-1], dtype=np.int64)
        has[own[i[rows[0]]]] = False
    return out


def _similar(folder: str, sets: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the Jaccard similarity of each pair is at least ``percent``, by all members."""
    out = [np.zeros(0, bool)]
    for at in range(0, len(i), COMPARED):
        a, b = i[at:at + COMPARED], j[at:at + COMPARED]
        same = _overlaps(folder, sets, a, b)
        out.append(100 * same >= percent * (sets["size"][a] + sets["size"][b] - same))
    return np.concatenate(out)


def _meet(percent: int, folder: str | None, every: bool):
    """Pairs that connect each meeting, or ``every`` pair; with ``folder``, only those that are
    similar enough."""
    def pairs(rows: pa.Table):
        node, (_, label) = rows["node"].to_numpy(), np.unique(rows["label"].to_numpy(), return_inverse=True)
        sets = {c: rows[c].to_numpy() for c in ("size", "shared", "file", "at")}
        if len(node) == 2:
            found = iter([(np.array([0]), np.array([1]))])
        else:
            found = SignatureTree(sets["size"], sets["shared"], _column(rows, "bits", np.uint64).reshape(-1, WORDS),
                                  percent).pairs()
        found = ((i[k], j[k]) for i, j in found for k in [label[i] != label[j]])
        if folder:
            found = ((i[k], j[k]) for i, j in found for k in [_similar(folder, sets, i, j, percent)])
        found = [(node[i], node[j]) for i, j in (found if every else spanning(found, label))]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (node[:0], node[:0])

    def meet(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            place = np.stack([rest[c].to_numpy() for c in ("key", "low", "high")])
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield from out(rest, np.concatenate(([0], cuts)))
                rest = rest.slice(cuts[-1])
        if rest is not None and len(rest):
            yield from out(rest, np.array([0, len(rest)]))

    def out(rows, cuts):
        rows = rows.combine_chunks()
        found = [pairs(rows.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return meet


def candidates(sets: DataFrame, percent: int, folder: str | None = None, every: bool = False) -> DataFrame:
    """Distinct pairs ``a, b`` of nodes with different labels that meet by a key and may be similar
    enough, as many as connect each meeting or ``every`` one; with the ``folder`` of the sets'
    members, pairs that surely are.

    Of meetings with the same sets only one is held.  Large ones are split into blocks, and
    each pair of blocks meets in a task of its own.
    """
    n = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sets.select(F.explode("keys").alias("key"), "node", "label", "size", "shared", "file", "at", "bits")
    meetings = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
        F.min("label").alias("first"), F.max("label").alias("last")).where("n > 1 and first != last")
    meetings = meetings.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key", "n")
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    rows = (rows.join(meetings, "key").withColumn("blocks", F.expr(f"1 + (n - 1) div {MEETING}"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least(block, other)).withColumn("high", F.greatest(block, other))
            .select("key", "low", "high", "node", "label", "size", "shared", "file", "at", "bits"))
    return (rows.repartition(n, "key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(_meet(percent, folder, every), "a long, b long").distinct())


def similar(pairs: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """The ``pairs`` whose Jaccard similarity is at least ``percent``, by their whole sets."""
    places = ("size", "shared", "file", "at")

    def compare(batches):
        for batch in batches:
            n = batch.num_rows
            both = {c: np.concatenate([batch[f"{x}_{c}"].to_numpy() for x in "ab"]) for c in places}
            keep = _similar(folder, both, np.arange(n), np.arange(n, 2 * n), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: sets.select(F.col("node").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in places))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links connect; one row per row of ``docs(doc_id, text)``.

    A document's set holds its distinct shingles of ``width`` words (A-Z in lower case, split at
    white space), or all its words as one shingle if there are fewer.  Two documents are
    linked when their sets' Jaccard similarity is at least ``percent`` per cent.  Null or
    wordless texts have empty sets and no links; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id``, the smallest id of its group (null ids count
    only where a group has no other).
    """
    folder = new_folder(docs.sparkSession, "near-duplicates")
    own = stored(document_sets(docs, width), f"{folder}/documents")
    members = f"{folder}/members"
    # The parts follow the data: more of them only cut what tasks exchange into smaller pieces.
    parts = lambda total: 1 + (total or 0) // PART_MEMBERS
    total = own.agg(F.sum("n_shingles")).first()[0] or 0
    some = stored(promising_sets(docs, width, percent, parts(_head(total, percent))), f"{folder}/promising")
    sets = stored(linkable_sets(texts_of(docs, width, some), width, percent, members,
                                parts(some.agg(F.sum("size")).first()[0])), f"{folder}/sets")

    pairs = candidates(sets.withColumn("label", F.col("node")), percent)
    links = stored(similar(pairs, sets, percent, members), f"{folder}/links")
    labels = components(links, f"{folder}/first")
    labelled = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    # Two sets may meet many times, so pairs are made distinct before they are compared.
    more = stored(similar(candidates(labelled, percent, every=True), sets, percent, members), f"{folder}/more")
    if not more.isEmpty():
        labels = components(links.union(more), f"{folder}/all")

    group = F.coalesce("label", "node")
    nodes = own.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    nodes = nodes.join(labels, "node", "left").select("node", "least", group.alias("label"))
    least = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "label").select("node", "component_id")
    return own.join(nodes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates.

    All columns stay.  Rows that share that id all stay, as do rows without an id and texts
    that are null or without words.
    """
    other = (near_duplicates(docs, width, percent).where("doc_id != component_id")
             .select(F.col("doc_id").alias("other_id")))
    return docs.join(other, docs["doc_id"] == other["other_id"], "left_anti")
