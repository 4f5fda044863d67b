"""A hierarchical Pitman-Yor language model, and the log probability it gives to texts.

Every word has a restaurant for what follows it, in which words are dishes and
their occurrences are customers. A customer joins a table in proportion to
those who sit there, or opens a new one, whose dish comes from the parent
restaurant that all contexts share. Seatings are sampled by Gibbs sweeps.

The restaurants are spread over tasks, and so are the guests of the largest
ones. In a sweep, tasks seat their customers by what the parent and the
restaurants as a whole were like after the last one, and tell the tasks that
keep the words how many tables each word got. A dish ordered once always has
one table, so that only dishes ordered again take part in the sweeps.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.languages import held_out
from ledgerlens.llm.store import saved, table
from ledgerlens.llm.words import Chunk, answered, bucket_count, chunks, pack, resolve, unpack

# The guests of a restaurant are spread over tasks if its word makes up one in so many counted tokens.
FREQUENT = 2_000
END = b"\n"  # stands for the end of a text and what comes before its first word; no word holds white space
DISCOUNT, STRENGTH = 0.5, 1.0
SWEEPS, DROPPED = 12, 4
# Sweeps over all tasks. They start from one table a dish, close to where they settle.
SPREAD_SWEEPS = 4
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
PAIRS = "chunk long, part int, pairs binary"
NOTES = "kind string, asker long, bucket int, part int, data binary, customers double, tables double"


def seat(counts: np.ndarray, opening: np.ndarray, discount: float = DISCOUNT, rng: np.random.Generator | None = None) -> np.ndarray:
    """Seats the customers of each dish anew; returns its tables, or without `rng` their expected number.

    `opening` is what a new table weighs: the parent's probability of the dish
    times the weight of all the restaurant's new tables. Customers come in
    groups that grow with those already seated.
    """
    opened = np.minimum(counts, 1).astype(np.float64)
    left, seated = counts - 1, 1
    live = np.flatnonzero(left > 0)
    while len(live):
        group = np.minimum(left[live], max(1, seated // 16))
        new = opening[live] / (opening[live] + seated - discount * opened[live])
        opened[live] += group * new if rng is None else rng.binomial(group, new)
        left[live] -= group
        seated += max(1, seated // 16)
        live = live[left[live] > 0]
    return opened


def sample(counts: np.ndarray, seed: int = 5, discount: float = DISCOUNT, parent_discount: float = DISCOUNT) -> np.ndarray:
    """Averaged probabilities (contexts x dishes) from Gibbs sweeps over a table of counts that fits in memory."""
    rng, dishes = np.random.default_rng(seed), counts.shape[1]
    uniform = np.full(dishes, 1 / dishes)
    tables, parent_tables = np.minimum(counts, 1), np.zeros(dishes)
    total = np.zeros(counts.shape)
    weight = lambda seats, less: STRENGTH + less * seats.sum(axis=-1, keepdims=True)
    for sweep in range(SWEEPS):
        ordered = tables.sum(axis=0).astype(np.int64)  # each table of a context is a customer of the parent
        parent_tables = seat(ordered, weight(parent_tables, parent_discount) * uniform, parent_discount, rng)
        parent = (ordered - parent_discount * parent_tables + weight(parent_tables, parent_discount) * uniform) / (STRENGTH + ordered.sum())
        tables = seat(counts.ravel(), (weight(tables, discount) * parent).ravel(), discount, rng).reshape(counts.shape)
        if sweep >= DROPPED:
            total += (counts - discount * tables + weight(tables, discount) * parent) / (STRENGTH + counts.sum(axis=-1, keepdims=True))
    return total / (SWEEPS - DROPPED)


def discount_of(once: int, twice: int) -> float:
    """The discount that fits how many dishes were ordered once and twice."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def notes(kind: str, rows: list[dict]) -> pa.Table:
    """Rows of NOTES, what a task has to tell another."""
    schema = pa.schema([("kind", pa.string()), ("asker", pa.int64()), ("bucket", pa.int32()), ("part", pa.int32()), ("data", pa.binary()), ("customers", pa.float64()), ("tables", pa.float64())])
    return pa.Table.from_pylist([{"kind": kind} | r for r in rows], schema)


@dataclass
class Parent:
    """What is known of the parent restaurant as a whole: `customers`, `tables` and the number of `dishes`."""

    customers: float
    tables: float
    dishes: int
    discount: float

    def opening(self) -> float:
        """What a new table weighs for each dish; unknown words are one dish more."""
        return (STRENGTH + self.discount * self.tables) / (self.dishes + 1)

    def probability(self, share: np.ndarray) -> np.ndarray:
        return (share + self.opening()) / (STRENGTH + self.customers)


@dataclass
class Pairs:
    """The distinct pairs of neighbouring words in a chunk, in the order in which `part` after part is asked for them.

    `before` and `word` are places in the chunk's list of words, `at` is the pair of each token.
    """

    before: np.ndarray
    word: np.ndarray
    part: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, ids: np.ndarray, often: np.ndarray, parts: int) -> Pairs:
        places = chunk.places.astype(np.int64)
        # A chunk ends with an end token, which also comes before its first word.
        pairs, at = np.unique(np.roll(places, 1) * len(ids) + places, return_inverse=True)
        before, word = np.divmod(pairs, len(ids))
        part = (ids[before] + np.where(often[before], ids[word], 0)) % parts
        order = np.lexsort((ids[word], ids[before], part))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls(before[order], word[order], part[order], place[at])


class Asked:
    """The distinct words of some pairs, in the order in which `bucket` after bucket is asked for them."""

    def __init__(self, before: np.ndarray, word: np.ndarray, buckets: int):
        ids, at = np.unique(np.r_[before, word], return_inverse=True)
        order = np.argsort(ids % buckets, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.at, self.bucket = np.divmod(ids[order], buckets)
        self.before, self.word = place[at[: len(before)]], place[at[len(before) :]]

    def tell(self, kind: str, part: int, tables: np.ndarray) -> pa.Table:
        """How many tables each word has as a dish, and how many there are in its own restaurant."""
        dish, own = (np.bincount(at, tables, len(self.at)).astype(np.float32) for at in (self.word, self.before))
        found, first = np.unique(self.bucket, return_index=True)
        cut = [slice(a, b) for a, b in zip(first, [*first[1:], len(self.at)])]
        return notes(kind, [{"bucket": b, "part": part, "data": pack(at=pa.array(self.at[c].astype(np.uint32)), dish=pa.array(dish[c]), own=pa.array(own[c]))} for b, c in zip(found.tolist(), cut)])


def count_pairs(rows: pa.Table, buckets: int) -> pa.Table:
    """Counts the pairs of a part over all chunks, and gives each dish one table."""
    part, lists = rows["part"][0].as_py(), [unpack(p) for p in rows["pairs"].to_pylist()]
    column = lambda name: np.concatenate([x[name].to_numpy() for x in lists])
    pairs, at = np.unique((column("before").astype(np.uint64) << np.uint64(32)) | column("word"), return_inverse=True)
    counts = np.bincount(at, column("n"), len(pairs)).astype(np.int64)
    ends = np.cumsum([0, *map(len, lists)])
    answers = [{"asker": chunk, "part": part, "data": pack(n=pa.array(counts[at[a:b]]))} for chunk, a, b in zip(rows["chunk"].to_pylist(), ends, ends[1:])]
    out = [notes("counts", answers)]
    for kind, chosen in (("once", counts == 1), ("tables", counts > 1)):
        before, word = (pairs[chosen] >> np.uint64(32)).astype(np.int64), (pairs[chosen] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        out.append(Asked(before, word, buckets).tell(kind, part, np.ones(len(before))))
    more = counts[chosen]
    # The numbers of dishes ordered once and twice stand beside the dishes ordered again.
    out.append(notes("again", [{"part": part, "data": pack(before=pa.array(before.astype(np.uint32)), word=pa.array(word.astype(np.uint32)), n=pa.array(more)), "customers": float((counts == 1).sum()), "tables": float((more == 2).sum())}]))
    return pa.concat_tables(out)


def seat_parent(rows: pa.Table, sizes: list[int], parent: Parent, sweep: int) -> pa.Table:
    """Seats the parent's customers for the words of a bucket, and answers the parts that told of tables."""
    bucket = rows["bucket"][0].as_py()
    dish, own, once, asked = *np.zeros((2, sizes[bucket])), np.zeros((2, sizes[bucket])), []
    for row in rows.to_pylist():
        told = unpack(row["data"])
        at = told["at"].to_numpy()
        for total, name in ((dish, "dish"), (own, "own")):
            total[at] += told[name].to_numpy()
        if row["kind"] == "once":
            once[:, at] += told["dish"].to_numpy(), told["own"].to_numpy()
        else:
            asked.append((row["part"], at))
    customers = np.rint(dish).astype(np.int64)
    tables = seat(customers, np.full(len(dish), parent.opening()), parent.discount, None if sweep == SPREAD_SWEEPS else np.random.default_rng([sweep, bucket, 1]))
    share, own = (customers - parent.discount * tables).astype(np.float32), own.astype(np.float32)
    everything = np.arange(len(dish), dtype=np.uint32)
    return pa.concat_tables([
        notes("answer", [{"part": part, "bucket": bucket, "data": pack(share=pa.array(share[at]), own=pa.array(own[at]))} for part, at in asked]),
        notes("once", [{"bucket": bucket, "data": pack(at=pa.array(everything), dish=pa.array(once[0].astype(np.float32)), own=pa.array(once[1].astype(np.float32))), "customers": float(customers.sum()), "tables": float(tables.sum())}]),
        notes("shares", [{"bucket": bucket, "data": pack(share=pa.array(share), own=pa.array(own))}] if sweep == SPREAD_SWEEPS else []),
    ])


def seat_part(again: pa.Table, answers: pa.Table, buckets: int, parent: Parent, discount: float, sweep: int) -> pa.Table:
    """Seats the customers of a part; after the last sweep, gives the expected tables."""
    part, pairs = again["part"][0].as_py(), unpack(again["data"][0].as_py())
    before, word, n = (pairs[c].to_numpy().astype(np.int64) for c in ("before", "word", "n"))
    if not len(n):
        return notes("tables", [])
    asked = Asked(before, word, buckets)
    found = pa.concat_tables([unpack(r["data"]) for r in sorted(answers.to_pylist(), key=lambda r: r["bucket"])])
    opening = (STRENGTH + discount * found["own"].to_numpy())[asked.before] * parent.probability(found["share"].to_numpy())[asked.word]
    return asked.tell("tables", part, seat(n, opening, discount, None if sweep == SPREAD_SWEEPS else np.random.default_rng([sweep, part])))


def tell_chunks(rows: pa.Table, sizes: list[int]) -> pa.Table:
    """What chunks need to know of their words: as dishes of the parent, and of their own restaurants before and after the last seating."""
    bucket, asked = rows["bucket"][0].as_py(), []
    share, own, last = np.zeros((3, sizes[bucket]), np.float32)  # words that only unseen texts have keep these
    for row in rows.to_pylist():
        told = unpack(row["data"])
        if row["kind"] == "words":
            asked.append((row["asker"], told["value"].combine_chunks()))
        elif row["kind"] == "shares":
            share, own = told["share"].to_numpy(), told["own"].to_numpy()
        else:
            last[told["at"].to_numpy()] += told["own"].to_numpy()
    values = [pa.array(share), pa.array(own), pa.array(last)]
    known = lambda words: pa.StructArray.from_arrays([words.field("at"), words.field("n"), *(v.take(words.field("at")) for v in values)], ["at", "n", "share", "own", "last"])
    return notes("words", [{"asker": chunk, "bucket": bucket, "data": pack(value=known(words))} for chunk, words in asked])


def score_chunk(chunk: pa.Table, found: pa.Table, buckets: int, parts: int, tokens: int, parent: Parent, discount: float) -> pa.Table:
    own, rows = Chunk.of(chunk.to_pylist()[0]), found.to_pylist()
    words = own.in_order([(r["bucket"], unpack(r["data"])["value"].combine_chunks()) for r in rows if r["kind"] == "words"])
    at, counts, share, tables, last = (words.field(i).to_numpy() for i in range(5))
    pairs = Pairs.of(own, at.astype(np.int64) * buckets + own.bucket, counts * FREQUENT >= tokens, parts)
    n = np.concatenate([unpack(r["data"])["n"].to_numpy() for r in sorted((r for r in rows if r["kind"] == "counts"), key=lambda r: r["part"])])
    new = parent.probability(share)[pairs.word]
    seated = seat(n, (STRENGTH + discount * tables)[pairs.before] * new, discount)
    score = np.log10((n - discount * seated + (STRENGTH + discount * last)[pairs.before] * new) / (STRENGTH + counts[pairs.before]))
    base = np.log10((counts + 1) / (tokens + parent.dishes + 1))
    length = own.docs["n"].to_numpy()
    add = lambda x: pa.array(np.add.reduceat(x, np.cumsum(length) - length))
    return pa.table([own.docs["doc_id"], own.docs["flag"], pa.array(length), add((counts > 0)[own.places].astype(np.int64)), add(base[own.places]), add(score[pairs.at])], [c.split()[0] for c in SCORES.split(", ")])


def score_texts(docs: DataFrame, unseen: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every text, learning from those for which `unseen` is false.

    Words are cut at white space, with ASCII capitals in lower case, and each
    text has an end token. A null or empty text is scored for its end alone.
    Repeated rows count and are scored each time. If there is nothing to learn
    from, all words are unknown; an empty table gives an empty result. Returns
    the columns of SCORES and `train_tokens`.
    """
    parts = buckets = bucket_count(docs)
    chunked = saved(chunks(docs, lambda text: [*text.lower().split(), END], buckets, unseen, id_col, text_col), "chunks")
    tokens = chunked.agg(F.sum("counted")).first()[0] or 0

    def number(words: pa.Array, counts: np.ndarray) -> tuple[pa.Array, bytes]:
        said = {"size": len(words), "distinct": int((counts > 0).sum()), "once": int((counts == 1).sum()), "twice": int((counts == 2).sum())}
        return pa.StructArray.from_arrays([pa.array(np.arange(len(words), dtype=np.uint32)), pa.array(counts)], ["at", "n"]), json.dumps(said).encode()

    numbered = saved(resolve(chunked, buckets, number), "words")
    said = {r["bucket"]: json.loads(bytes(r["summary"])) for r in numbered.where("summary is not null").select("bucket", "summary").collect()}  # one for each bucket
    sizes = [said[b]["size"] if b in said else 0 for b in range(buckets)]
    distinct, words_once, words_twice = (sum(s[k] for s in said.values()) for k in ("distinct", "once", "twice"))
    chunked = chunked.drop("lists")  # words have numbers now

    def pairs(chunk: Chunk, found: pa.Array) -> pa.Table:
        ids, counts = found.field("at").to_numpy().astype(np.int64) * buckets + chunk.bucket, found.field("n").to_numpy()
        own = Pairs.of(chunk, ids, counts * FREQUENT >= tokens, parts)
        learn = ~np.repeat(chunk.docs["flag"].to_numpy(), chunk.docs["n"].to_numpy())
        before, word, n = ids[own.before].astype(np.uint32), ids[own.word].astype(np.uint32), np.bincount(own.at[learn], minlength=len(own.word))
        asked, first = np.unique(own.part, return_index=True)
        lists = [pack(before=pa.array(before[a:b]), word=pa.array(word[a:b]), n=pa.array(n[a:b])) for a, b in zip(first, [*first[1:], len(n)])]
        return pa.table([pa.array([chunk.number] * len(lists)), pa.array(asked.astype(np.int32)), pa.array(lists, pa.binary())], ["chunk", "part", "pairs"])

    asked = answered(chunked, numbered.drop("summary"), pairs, PAIRS)
    counted = saved(asked.groupBy("part").applyInArrow(lambda rows: count_pairs(rows, buckets=buckets), NOTES), "pairs")
    again = counted.where("kind = 'again'")
    once, twice = again.agg(F.sum("customers"), F.sum("tables")).first()
    discount = discount_of(once or 0, twice or 0)
    told = counted.where("kind in ('once', 'tables')")
    # At first, each dish of the parent has one table too.
    parent = Parent(0, distinct, distinct, discount_of(words_once, words_twice))
    for sweep in range(1, SPREAD_SWEEPS + 1):
        kept = saved(told.groupBy("bucket").applyInArrow(lambda rows: seat_parent(rows, sizes=sizes, parent=parent, sweep=sweep), NOTES), "seating")
        sums = kept.agg(F.sum("customers"), F.sum("tables")).first()
        parent = Parent(sums[0] or 0, sums[1] or 0, distinct, parent.discount)
        seated = again.groupBy("part").cogroup(kept.where("kind = 'answer'").groupBy("part")).applyInArrow(lambda pairs, answers: seat_part(pairs, answers, buckets=buckets, parent=parent, discount=discount, sweep=sweep), NOTES)
        told = seated.unionByName(kept.where("kind = 'once'"))
    words = numbered.selectExpr("'words' kind", "chunk asker", "bucket", "int(null) part", "answer data", "double(null) customers", "double(null) tables")
    known = told.unionByName(kept.where("kind = 'shares'")).unionByName(words).groupBy("bucket").applyInArrow(lambda rows: tell_chunks(rows, sizes=sizes), NOTES)
    found = known.unionByName(counted.where("kind = 'counts'")).withColumnRenamed("asker", "chunk")
    finish = lambda chunk, found: score_chunk(chunk, found, buckets=buckets, parts=parts, tokens=tokens, parent=parent, discount=discount)
    scored = chunked.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(finish, SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def score_documents(spark, data_dir: str) -> DataFrame:
    """Log10 probability of every text of `documents`, learned from six of seven folds."""
    return score_texts(table(spark, data_dir, "documents"), held_out(F.col("doc_id"), 7))
