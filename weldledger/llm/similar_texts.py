"""Link texts whose word shingles overlap, by partition-and-enumeration signatures.

Two sets that differ in few members agree on many parts of any partition of
their domain.  Sets are put into bands by size.  For every band the domain of
shingles is dealt into parts of a few members each, in as many ways as it
takes to enumerate ``signatures`` parts, and a set's members in one part are
one signature, if there are at least three; fewer may come from a passage that
many texts quote.  Sets at the threshold agree on each part with a chance of
0.12 or more, so a pair that shares none of 112 is one in three million at worst.
Pairs that share one are compared exactly.

Copies share many signatures, so of each signature only its first set is kept:
all that share one also share its first set.  Sets are compared in chunks of
bounded size, all sets of a chunk at once.  First every set meets those of its
family, which are the sets with the same first set, or one chunk of it and a few
hubs; that settles large groups of copies.  Then the sets that share a first set
meet, unless they are linked by now or have met.  Comparisons use 32 bits of each
shingle's hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.llm import blocks as b
from weldledger.llm.arrays import WHITE_SPACE, lower_ascii, mix, text_bytes, window_hashes, word_hashes, word_spans
from weldledger.llm.components import connected_components
from weldledger.session import run_dir

#: Members of a set in one part of the domain, on average.
_PART = 4.5
#: Members that make a signature, but for the smallest sets.
_LEAST = 3
_ROWS = 1 << 22
#: Chunks hold about 2 ** 20 members, a set counting for 128 more than it has.
_CHUNK_BITS, _SET = 20, 128


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``words`` words, and where each text's begin and end."""
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    first, last, at = word_spans(data, bounds, WHITE_SPACE)
    hashes = word_hashes(data, first, last)
    runs = window_hashes(hashes, words)
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= words:
            found = np.sort(runs[start : end - words + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            sets.append(window_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return np.concatenate(sets) if sets else hashes[:0], np.r_[0, np.cumsum([len(s) for s in sets], dtype=np.int64)]


def signatures(members: np.ndarray, bounds: np.ndarray, percent: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) pairs; a set takes part in its own size band and in the one below."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_band = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(percent / 100) + 1e-9).astype(np.int64)
    rows, found = [], []
    for band in (own_band, own_band - 1):
        # The union of two similar sets in this band and the next has about this many members.
        union = (100 / percent) ** band * 1.14
        parts = np.maximum(2, np.ceil(union / _PART)).astype(np.int64)
        ways = -(-n // parts)
        each = ways[owner]
        which = np.repeat(np.arange(len(members)), each)
        way = np.arange(len(which)) - np.repeat(np.cumsum(each) - each, each)
        value = mix(members[which] + mix(way.astype(np.uint64) + np.uint64(7)))
        slot = way * parts[owner[which]] + (value % parts[owner[which]].astype(np.uint64)).astype(np.int64)
        use = slot < n
        place = owner[which[use]] * n + slot[use]
        sums = np.zeros(len(sizes) * n, np.uint64)
        np.add.at(sums, place, mix(value[use]))
        least = np.repeat(np.where(parts > 3, _LEAST, 1), n)
        filled = np.flatnonzero(np.bincount(place, minlength=len(sums)) >= least)
        rows.append(filled // n)
        place = (filled % n).astype(np.uint64) + (band[filled // n] + 2).astype(np.uint64) * np.uint64(n)
        found.append(mix(sums[filled] + mix(place)))
    return np.concatenate(rows), np.concatenate(found)


def _groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, who shares signatures with which first set; facts about texts pass through."""
    facts = rows["bucket"] < 0
    out = []
    if facts.any():
        data = np.concatenate([np.frombuffer(x, np.int64).reshape(6, -1) for x in rows["data"][facts]], 1)
        columns = {"node": data[0], "key": pd.array(data[1], "Int64"), "size": data[2], "twin": data[3], "whole": data[5]}
        out.append(pd.DataFrame(columns))
        out[0].loc[data[4] == 0, "key"] = pd.NA
    else:
        sent = [np.frombuffer(pa.decompress(x[8:], int(np.frombuffer(x, np.int64, 1)[0]), "zstd", asbytes=True), np.uint32) for x in rows["data"]]
        values = np.concatenate([x[: len(x) // 2] for x in sent])
        nodes = np.concatenate([np.cumsum(x[len(x) // 2 :], dtype=np.int64) + block * _ROWS for x, block in zip(sent, rows["block"])])
        order = np.lexsort((nodes, values))
        values, nodes = values[order], nodes[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else order
        sizes = np.diff(np.append(first, len(values)))
        leaders = np.repeat(nodes[first], sizes)
        other = nodes != leaders
        out.append(pd.DataFrame({"node": nodes[other], "n": np.repeat(sizes, sizes)[other], "leader": leaders[other]}))
    return pd.concat(out).reindex(columns=["node", "key", "size", "twin", "whole", "n", "leader"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """How many members each set on the left shares with each on the right, or with each on the left if there is no right."""
    sides = [(len(sets), np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right) if sets]
    if right:
        shared = np.intersect1d(sides[0][1], sides[1][1])
    else:
        shared, counts = np.unique(sides[0][1], return_counts=True)
        shared = shared[counts > 1]
    found = np.zeros((sides[0][0], sides[-1][0]), np.float32)
    for at in range(0, len(shared), 2048):
        some, tables = shared[at : at + 2048], []
        for n, members, owner in sides:
            place = np.minimum(np.searchsorted(some, members), len(some) - 1)
            here = some[place] == members
            table = np.zeros((n, len(some)), np.float32)
            table[owner[here], place[here]] = 1
            tables.append(table)
        found += tables[0] @ tables[-1].T
    return found


def _links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare the two sides of every meeting, or side 0 with itself if it is alone; links that connect what is similar."""
    out = [np.zeros((0, 2), np.int64)]
    for _, meeting in rows.groupby("meeting"):
        meeting = meeting.sort_values("side")
        sets = [np.frombuffer(x, np.uint32) for x in meeting["members"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        n = int((meeting["side"] == 0).sum())
        if not n:
            continue
        base = n if n < len(sets) else 0
        both = _overlaps(sets[:n], sets[n:])
        x, y = np.nonzero(100 * both >= percent * (sizes[:n, None] + sizes[None, base:] - both))
        y, nodes, lowest, before = y + base, meeting["node"].to_numpy(), np.arange(len(sets)), None
        while not np.array_equal(lowest, before):
            before = lowest.copy()
            least = np.minimum(lowest[x], lowest[y])
            np.minimum.at(lowest, x, least)
            np.minimum.at(lowest, y, least)
            lowest = lowest[lowest]
        more = lowest != np.arange(len(sets))
        out.append(np.stack([nodes[more], nodes[lowest[more]]], 1))
    return pd.DataFrame(np.concatenate(out), columns=["a", "b"])


def _in_chunks(nodes: DataFrame) -> DataFrame:
    """Deal the nodes of every family among chunks of bounded size."""
    parts = nodes.groupBy("family").agg((F.shiftright(F.sum("weight"), _CHUNK_BITS) + 1).alias("parts"))
    return nodes.join(parts, "family").withColumn("chunk", F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")))


def link_similar_texts(
    docs: DataFrame, key: str = "doc_id", words: int = 5, percent: int = 75, n_signatures: int = 112
) -> DataFrame:
    """Per row of ``docs`` (key, text): key, n_shingles, component_id and first_copy.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text's set holds its distinct runs of ``words`` words; a shorter
    text is one run.  Two texts are linked if the sets share ``percent`` of
    their union.  ``component_id`` is the smallest key that links lead to,
    the text's own included.  ``first_copy`` marks one row of each component:
    the one with that key, the first of these if it repeats.  Texts that are
    null or without words have no shingles and are linked with nothing.  Null
    keys count only where a component has no other.  ``key`` is an integer
    and need not be unique; other columns are left out.
    """
    _, found = _link(docs, key, (), words, percent, n_signatures)
    return found.select(F.col("key").alias(key), "n_shingles", "component_id", "first_copy")


def keep_one_of_each(
    docs: DataFrame, key: str = "doc_id", words: int = 5, percent: int = 75, n_signatures: int = 112
) -> DataFrame:
    """Those rows of ``docs``, with all columns, that are the first copy of their component.

    Components are those of ``link_similar_texts``; texts without words stay.
    """
    names = docs.columns
    blocks, found = _link(docs, key, names, words, percent, n_signatures)
    kept = found.where("first_copy").groupBy(F.shiftright("node", 22).alias("block"))
    kept = kept.agg(F.collect_list((F.col("node") % _ROWS).cast("int")).alias("rows"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, own, _ in _chosen(batches):
            rows = part.take(pa.array(own))
            yield pa.RecordBatch.from_arrays(rows.columns[2:], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return blocks.join(kept.hint("merge"), "block").select("block", "payload", "rows").mapInArrow(pick, schema)


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, int]]:
    """From rows (block, payload, row numbers): block, part, its chosen rows, and the number of its first row."""
    for batch in batches:
        for i in range(batch.num_rows):
            block, payload, chosen = (batch.column(c)[i] for c in range(3))
            chosen, base = np.sort(chosen.values.to_numpy()), 0
            for part in b.parts_of(payload.as_py()):
                low, high = np.searchsorted(chosen, [base, base + part.num_rows])
                yield block.as_py(), part, chosen[low:high] - base, base
                base += part.num_rows


def _linked_more(new: DataFrame, links: DataFrame | None, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``new`` links; all links, and the components that they make."""
    new.write.parquet(path)
    new = new.sparkSession.read.schema("a long, b long").parquet(path)
    links = new if links is None else links.unionByName(new)
    return links, connected_components(links)


def _link(
    docs: DataFrame, key: str, others: Sequence[str], words: int, percent: int, n_signatures: int
) -> tuple[DataFrame, DataFrame]:
    """The blocks, and per row its node in them, key, n_shingles, component_id and first_copy."""
    spark = docs.sparkSession
    folder = run_dir(spark, "similar")
    blocks, n = b.write_blocks(docs, key, "similar", others)

    def sign(block: int, payload: bytes, _: dict) -> Iterator[pa.RecordBatch]:
        facts, rows, found, seen, base = [], [], [], {}, 0
        for part in b.parts_of(payload):
            members, bounds = shingle_sets(part.column("text"), words)
            sums = np.r_[np.uint64(0), np.cumsum(mix(members))]
            whole = mix(sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)
            sizes = np.diff(bounds)
            # A set that the block holds already sends nothing; it goes with its twin.
            twin = np.array([seen.setdefault(w, base + i) if s else base + i for i, (w, s) in enumerate(zip(whole.tolist(), sizes.tolist()))])
            first = twin == np.arange(base, base + len(twin))
            ids = part.column("key")
            own = block * _ROWS
            node = np.arange(base, base + len(twin)) + own
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            facts.append(np.stack([node, ids.fill_null(0).to_numpy(), sizes, twin + own, known, whole.view(np.int64)]))
            keep = np.repeat(first, sizes)
            row, value = signatures(members[keep], np.r_[0, np.cumsum(np.where(first, sizes, 0))], percent, n_signatures)
            rows.append(row + base)
            found.append(value)
            base += len(twin)
        rows, found = np.concatenate(rows), np.concatenate(found)
        order = np.argsort(rows, kind="stable")
        rows, found = rows[order].astype(np.uint32), found[order]

        def pack(at: np.ndarray) -> bytes:
            raw = (found[at] >> np.uint64(32)).astype(np.uint32).tobytes() + np.diff(rows[at], prepend=np.uint32(0)).tobytes()
            return np.int64(len(raw)).tobytes() + pa.compress(raw, "zstd", asbytes=True)

        yield b.messages(block, (found % np.uint64(n)).astype(np.int64), pack)
        data = pa.array([np.concatenate(facts, 1).astype(np.int64).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([-1 - block % n], pa.int32()), data], ["block", "bucket", "data"])

    schema = "node long, key long, size long, twin long, whole long, n long, leader long"
    sent = b.visit(blocks, None, sign, b.MESSAGE)
    sent.groupBy("bucket").applyInPandas(_groups, schema).write.parquet(f"{folder}/groups")
    groups = spark.read.schema(schema).parquet(f"{folder}/groups")
    texts = groups.where("size is not null").select("node", "key", "size", "twin", "whole")
    # Copies share many signatures with the same first set; one row says so.
    shared = groups.where("leader is not null").groupBy("leader", "node").agg(F.sum("n").alias("n"))

    # Equal sets of different blocks share every signature, so the first of them stands for all from here on.
    equal = texts.where("node = twin and size > 0").groupBy("whole", "size").agg(F.min("node").alias("first"), F.count("*").alias("copies"))
    texts = texts.join(equal.where("copies > 1").drop("copies"), ["whole", "size"], "left")
    texts = texts.select("node", "key", "size", F.coalesce("first", "twin").alias("twin"), (F.col("twin") == F.col("node")).alias("sent"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema("node long, key long, size long, twin long, sent boolean").parquet(f"{folder}/texts")
    shared = shared.join(texts.where("sent and twin <> node").select("node"), "node", "left_anti")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.schema("node long, leader long, n long").parquet(f"{folder}/shared")
    shared = shared.unionByName(shared.groupBy("leader").agg(F.max("n").alias("n")).withColumn("node", F.col("leader")))

    # Alike sets share signatures with the same first set, which names their family.
    nodes = shared.groupBy("node").agg(F.min("leader").alias("family"), F.sum("n").alias("busy"))
    nodes = nodes.join(texts.select("node", (F.col("size") + _SET).alias("weight")), "node")
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema("node long, family long, busy long, weight long").parquet(f"{folder}/nodes")

    # The sets of all texts that share a signature.
    rows = nodes.groupBy(F.shiftright("node", 22).alias("block")).agg(F.collect_list((F.col("node") % _ROWS).cast("int")).alias("rows"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part, own, base in _chosen(batches):
            members, bounds = shingle_sets(part.column("text").take(pa.array(own)), words)
            members = (members >> np.uint64(32)).astype(np.uint32)
            sets = [members[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])]
            nodes = own.astype(np.int64) + base + block * _ROWS
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(sets, pa.binary())], ["node", "members"])

    chosen = blocks.join(rows.hint("merge"), "block").select("block", "payload", "rows")
    chosen.mapInArrow(pick, "node long, members binary").write.parquet(f"{folder}/sets")
    sets = spark.read.schema("node long, members binary").parquet(f"{folder}/sets")

    def linked(met: DataFrame) -> DataFrame:
        met = met.join(sets.hint("merge"), "node").withColumn("bucket", F.pmod(F.xxhash64("meeting"), F.lit(n)))
        return met.groupBy("bucket").applyInPandas(lambda rows: _links(rows, percent), "a long, b long")

    # Round one: every chunk, and with it some hubs of its family: the set that shares signatures
    # with most others, as an original does with its copies, and three by chance.
    placed = _in_chunks(nodes)
    placed.write.parquet(f"{folder}/chunks")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/chunks")
    orders = [F.col("busy"), *(F.xxhash64(F.lit(i), "node") for i in range(3))]
    hubs = F.array(*(F.max_by("node", F.struct(x, "node")) for x in orders))
    hubs = placed.where("parts > 1").groupBy("family", "parts").agg(hubs.alias("hubs"))
    hubs = hubs.select("family", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "hubs")
    hubs = hubs.select(F.xxhash64("family", "part").alias("chunk"), F.explode("hubs").alias("node"))
    first = placed.select("chunk", "node").unionByName(hubs).distinct()
    links, found = _linked_more(linked(first.select(F.col("chunk").alias("meeting"), F.lit(0).alias("side"), "node")), None, f"{folder}/first")

    # Round two: sets that share signatures with the same first set, but neither a component nor a chunk
    # that has met itself whole.  Those outside the main component of such a group meet all of the group.
    placed = placed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.select("node", "component", "weight", "chunk", (F.col("parts") == 1).alias("whole"))
    marked = shared.select("leader", "node").join(placed, "node")
    marked.write.parquet(f"{folder}/marked")
    marked = spark.read.schema("node long, leader long, component long, weight long, chunk long, whole boolean").parquet(f"{folder}/marked")
    inside = [F.min("whole").alias("whole"), F.min("a").alias("a"), F.max("b").alias("b")]
    parts = marked.withColumns({"a": F.col("chunk"), "b": F.col("chunk")}).groupBy("leader", "component")
    main = parts.agg(F.sum("weight").alias("weight"), *inside)
    largest = F.max(F.struct("weight", "component"))
    rest = F.shiftright(F.sum("weight") - largest["weight"], _CHUNK_BITS).alias("rest")
    every = F.shiftright(F.sum("weight"), _CHUNK_BITS).alias("every")
    main = main.groupBy("leader").agg(largest["component"].alias("main"), every, rest, F.count("*").alias("n"), *inside)
    main = main.where("n > 1 and (a <> b or not whole)").select("leader", "main", "every", "rest")
    marked.select("leader", "node", "component").join(main, "leader").write.parquet(f"{folder}/open")
    marked = spark.read.schema("leader long, node long, component long, main long, every long, rest long").parquet(f"{folder}/open")
    own = {x: F.pmod(F.xxhash64("node"), F.col(x) + 1) for x in ("every", "rest")}
    each = {x: F.explode(F.sequence(F.lit(0).cast("long"), x)) for x in ("every", "rest")}
    others = marked.where("component <> main").select("leader", "node", F.lit(0).alias("side"), each["every"].alias("i"), own["rest"].alias("j"))
    met = others.unionByName(marked.select("leader", "node", F.lit(1).alias("side"), own["every"].alias("i"), each["rest"].alias("j")))
    met = met.select(F.xxhash64("leader", "i", "j").alias("meeting"), "side", "node")
    links, found = _linked_more(linked(met), links, f"{folder}/second")

    # Twins follow the text that was compared for them.
    found = texts.drop("sent").join(found.withColumnRenamed("node", "twin"), "twin", "left").withColumn("component", F.coalesce("component", "twin"))
    first = F.min_by(F.struct("key", "node"), F.struct(F.col("key").isNull(), "key", "node"))
    smallest = found.groupBy("component").agg(first.alias("first"))
    return blocks, found.join(smallest, "component").select(
        "node",
        "key",
        F.col("size").alias("n_shingles"),
        F.col("first.key").alias("component_id"),
        (F.col("first.node") == F.col("node")).alias("first_copy"),
    )
