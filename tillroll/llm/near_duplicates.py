"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their word shingles
reaches a threshold; linked documents form groups. The steps:

1. *Sketch* each text once: number of shingles, a hash of the whole set, a
   MinHash signature and its band keys. Equal sets are one document from here on.
2. *Candidates*: documents that share a band key, each paired only with the
   smallest id of that key, so a key's pairs grow with its documents, not with
   their square. Pairs whose signatures are far apart are dropped, their keys are
   searched again without that id, and what hangs together forms candidate clusters.
3. *Verification* inside a cluster, in blocks of bounded size. Signatures are
   compared batch by batch; a pair is given up as soon as the posterior
   probability of reaching the threshold falls below the chosen miss probability
   (BayesLSH, Satuluri and Parthasarathy, 2012). Survivors are compared on their
   full shingle sets, most similar first, unless they are already connected.
4. A cluster of several blocks has shared anchor documents in all of them. What is
   then still outside its largest group is compared with every block.

A link is missed only where the signatures mislead: see `miss_probability`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import connected_components
from tillroll.llm.tables import ship_library, stored

ROWS = 7  # MinHash values in a band
BATCH = 32  # signature bytes compared at a time
SIGNATURE = 128  # signature bytes kept for verification

SKETCH = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()),
    T.StructField("signature", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
])
LINKS = "a long, b long"

# Bytes with A-Z in lower case and white space as a byte that UTF-8 never uses.
_SPACE = 255
_FOLD = bytes(_SPACE if b in b" \t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEGMENT = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sets of hashed word shingles, with whole-array operations.

    Words lie between ASCII white space; A-Z count as lower case. A word's hash is
    a polynomial of its bytes' random values, taken from running sums over the
    text, so no word is handled on its own.
    """

    def __init__(self, size: int):
        self.size = size
        self.values = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self._reach(4096)

    def _reach(self, length: int) -> None:
        base = 0xD6E8FEB86659FD93
        for name, factor in (("powers", base), ("inverses", pow(base, -1, 2**64))):
            setattr(self, name, np.cumprod(np.full(length, factor, np.uint64), dtype=np.uint64))

    def word_hashes(self, text: str | None) -> np.ndarray:
        data = (text or "").encode().translate(_FOLD)
        hashes, at = [], 0
        while at < len(data):
            end = data.find(_SPACE, at + _SEGMENT) if len(data) - at > _SEGMENT else -1
            end = len(data) if end < 0 else end
            part = np.frombuffer(data, np.uint8, end - at, at)
            if len(part) > len(self.powers):
                self._reach(max(len(part), 2 * len(self.powers)))
            is_word = np.concatenate([[False], part != _SPACE, [False]])
            edges = np.flatnonzero(is_word[1:] != is_word[:-1])
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.values[part] * self.powers[: len(part)], out=sums[1:])
            starts = edges[::2]
            hashes.append((sums[edges[1::2]] - sums[starts]) * self.inverses[starts])
            at = end
        return _mix(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct runs of `size` words, ascending; the whole text as one run if it has fewer words."""
        words = self.word_hashes(text)
        if not len(words):
            return words
        size = min(self.size, len(words))
        count = len(words) - size + 1
        runs = np.full(count, size, np.uint64)
        for i in range(size):
            runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count])
        return np.unique(runs)


def permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and shifts that each reorder the 32-bit numbers; the same on every run."""
    random = np.random.default_rng(20_110)
    odd = random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd, random.integers(0, 2**32, count, dtype=np.uint32)


def minhash(runs: np.ndarray, odd: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The smallest member of a set of hashes under each of the `permutations`."""
    low = (runs >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(odd), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        part = low[at : at + 256, None] * odd
        part += shift
        np.minimum(out, part.min(axis=0), out=out)
    return out


def signature_bytes(values: np.ndarray) -> bytes:
    """One byte of a hash of each MinHash value.

    The values of a large set are all small, so their own high bits say nothing.
    """
    return (values * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def band_count(threshold: float, miss_probability: float) -> int:
    """Bands needed for a pair at the threshold to share one but for the miss probability."""
    return math.ceil(math.log(miss_probability) / math.log(1 - threshold**ROWS))


def sketch(docs: DataFrame, shingle_words: int, threshold: float, miss_probability: float) -> DataFrame:
    """Shingle count, set hash, signature and band keys of each row of `docs` (doc_id, text)."""
    bands = band_count(threshold, miss_probability)
    odd, shift = permutations(max(bands * ROWS, SIGNATURE))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest, xxh3_128_digest

        shingler = Shingler(shingle_words)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                runs = shingler.shingles(text.as_py())
                if not len(runs):
                    rows.append((0, None, None, None))
                    continue
                values = minhash(runs, odd, shift)
                keys = [xxh3_64_intdigest(values[i * ROWS : (i + 1) * ROWS].tobytes(), i) - 2**63 for i in range(bands)]
                rows.append((len(runs), xxh3_128_digest(runs.tobytes()), signature_bytes(values[:SIGNATURE]), keys))
            types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], SKETCH.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, SKETCH)


def fewest_equal(threshold: float, miss_probability: float) -> list[int]:
    """For each batch, the least number of equal bytes so far at which a pair stays a candidate.

    A byte of the signatures is equal with probability s + (1 - s) / 256 at
    similarity s. Under a uniform prior the posterior of s after m of n equal
    bytes is taken on a grid, and the pair is pruned when its mass at the
    threshold and above is below the miss probability.
    """
    grid = (np.arange(1000) + 0.5) / 1000
    equal = grid + (1 - grid) / 256
    out = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log1p(-equal)
            mass = np.exp(log - log.max())
            if mass[grid >= threshold].sum() >= miss_probability * mass.sum():
                break
        out.append(m)
    return out


def survivors(signatures: np.ndarray, one: np.ndarray, rows: np.ndarray, least: list[int]) -> np.ndarray:
    """Those `rows` of `signatures` that may be similar enough to `one`, most similar first."""
    equal = np.zeros(len(rows), np.int64)
    for i, needed in enumerate(least):
        part = slice(i * BATCH, (i + 1) * BATCH)
        equal += (signatures[rows, part] == one[part]).sum(axis=1)
        keep = equal >= needed
        rows, equal = rows[keep], equal[keep]
        if not len(rows):
            break
    return rows[np.argsort(-equal, kind="stable")]


class _Groups:
    """Disjoint groups of 0..n-1; `label[i]` is the group of i."""

    def __init__(self, labels: np.ndarray):
        self.label = labels.copy()
        self.members = {}
        for i, label in enumerate(labels.tolist()):
            self.members.setdefault(label, []).append(i)

    def join(self, a: int, b: int) -> None:
        x, y = self.label[a], self.label[b]
        if len(self.members[x]) < len(self.members[y]):
            x, y = y, x
        moved = self.members.pop(y)
        self.label[moved] = x
        self.members[x] += moved


def link_block(block: pd.DataFrame, shingle_words: int, percent: int, least: list[int]) -> pd.DataFrame:
    """Links that connect what is similar in `block` (doc_id, signature, text, known, probe).

    Rows with the same `known` group count as connected already. If any row is a
    probe, only pairs with a probe are compared. Returns as few links as connect
    each group: never more than one per row.
    """
    block = block.sort_values(["probe", "doc_id"], ascending=[False, True]).drop_duplicates("doc_id", ignore_index=True)
    signatures = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(-1, SIGNATURE)
    shingler = Shingler(shingle_words)
    sets: dict[int, np.ndarray] = {}

    def runs(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingler.shingles(block["text"][i])
        return sets[i]

    groups = _Groups(pd.factorize(block["known"])[0])
    probes = int(block["probe"].sum())
    links = []
    for i in range(probes or len(block)):
        # Each pair once: with all later rows.
        others = np.arange(i + 1, len(block))
        for j in survivors(signatures, signatures[i], others[groups.label[others] != groups.label[i]], least):
            if groups.label[i] == groups.label[j]:
                continue
            a, b = runs(i), runs(j)
            if min(len(a), len(b)) * 100 < max(len(a), len(b)) * percent:
                continue
            both = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * both >= percent * (len(a) + len(b) - both):
                groups.join(i, j)
                links.append((int(block["doc_id"][i]), int(block["doc_id"][j])))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _candidate_clusters(distinct: DataFrame, least_alike: int, rounds: int = 3) -> DataFrame:
    """(doc_id, cluster) of documents that may have a near copy.

    A key's smallest id may be a stranger to copies that share the key. Keys with
    such a pair are therefore taken up again without that id. Few are left after
    the last of the `rounds`; there, strangers stay together, so no copy is lost.
    """
    signatures = distinct.select("doc_id", "signature")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, SIGNATURE) for c in batch.columns[2:])
            close = pa.array((a == b).sum(axis=1) >= least_alike)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], close], ["a", "b", "close"])

    keys, found = distinct.select("doc_id", F.posexplode("bands").alias("band", "key")), []
    for left in reversed(range(rounds)):
        shared = keys.groupBy("band", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
        members = stored(keys.join(shared.drop("n"), ["band", "key"]).filter("doc_id <> first"), "shared-keys")
        sides = members.select("first", "doc_id").distinct().join(signatures, "doc_id").join(
            signatures.toDF("first", "first_signature"), "first"
        )
        compared = stored(
            sides.select("first", "doc_id", "signature", "first_signature").mapInArrow(alike, f"{LINKS}, close boolean"), "key-pairs"
        )
        found.append(compared.filter("close" if left else "true").select("a", "b"))
        strangers = compared.filter("NOT close").select(F.col("a").alias("first"), F.col("b").alias("doc_id"))
        if not left or strangers.isEmpty():
            break
        again = members.join(strangers, ["first", "doc_id"], "left_semi").select("band", "key").distinct()
        keys = members.join(again, ["band", "key"], "left_semi").select("doc_id", "band", "key")
    return connected_components(reduce(DataFrame.union, found)).toDF("doc_id", "cluster")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_probability: float = 1e-5,
    block_shingles: int = 4_000_000,
    block_docs: int = 8_000,
    anchors: int = 64,
) -> DataFrame:
    """Groups of near-duplicate rows of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * shared >= `percent` * all of their distinct
    shingles of `shingle_words` words. component_id is the smallest doc_id that
    can be reached over links; `kept` marks that document. Null and empty texts
    have no shingles and are linked with nothing. Each input row gives one row;
    rows with a null doc_id are their own group with a null component_id and are
    kept. Where rows repeat a doc_id with different texts, one of the texts stands
    for it in comparisons. Other columns are ignored.

    A pair at the threshold is missed with about `miss_probability`.
    `block_shingles` and `block_docs` bound what one task compares at a time; larger
    clusters are split, with `anchors` documents shared by their blocks.
    """
    ship_library()
    threshold = percent / 100
    least = fewest_equal(threshold, miss_probability)
    sketches = stored(sketch(docs, shingle_words, threshold, miss_probability), "sketches")
    sets = sketches.filter("set_key IS NOT NULL AND doc_id IS NOT NULL")
    firsts = stored(sets.groupBy("set_key").agg(F.min("doc_id").alias("first")), "distinct-sets")
    # Read several times while candidates are searched.
    distinct = stored(
        sets.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "distinct-sketches"
    )
    clusters = stored(_candidate_clusters(distinct, SIGNATURE // 3), "clusters")

    # A large cluster is split into blocks; small ones share blocks, as comparing strangers costs little.
    members = clusters.join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id").dropDuplicates(["doc_id"])
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / block_shingles, F.count("*") / block_docs)).alias("blocks"),
        F.count("*").alias("size"),
    )
    small = sizes.filter("blocks = 1").agg(F.sum("size")).first()[0] or 0
    members = members.join(sizes, "cluster")
    spread = F.xxhash64("doc_id", F.lit("block"))
    is_anchor = F.pmod(spread, F.col("size")) < anchors
    shared_block = F.pmod(F.xxhash64("cluster"), F.lit(1 + 4 * small // block_docs))
    blocks = F.when(F.col("blocks") == 1, F.array(shared_block)).otherwise(
        F.when(is_anchor, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(F.pmod(spread, F.col("blocks"))))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = stored(
        members.select("doc_id", "cluster", "blocks", "signature", blocks.alias("in_blocks")).join(texts, "doc_id"), "members"
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return link_block(block, shingle_words, percent, least)

    compared = members.select(
        "doc_id", F.when(F.col("blocks") > 1, F.col("cluster")).alias("split_cluster"), F.explode("in_blocks").alias("block"),
        "signature", "text", F.col("doc_id").alias("known"), F.lit(False).alias("probe"),
    )
    links = stored(compared.groupBy("split_cluster", "block").applyInPandas(link, LINKS), "near-links")

    split = members.filter("blocks > 1")
    if not split.isEmpty():
        links = links.union(_links_across_blocks(split, links, link))
    groups = connected_components(links).toDF("first", "component_id")
    by_set = firsts.join(groups, "first", "left").select("set_key", F.coalesce("component_id", "first").alias("component_id"))
    own = F.col("doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(F.when(own.isNotNull(), F.col("component_id")), own).alias("component_id"),
        F.coalesce(own == F.coalesce("component_id", own), F.lit(True)).alias("kept"),
    )


def _links_across_blocks(split: DataFrame, links: DataFrame, link) -> DataFrame:
    """Compare what is outside the largest group of a split cluster with all of the cluster."""
    groups = connected_components(links).toDF("doc_id", "known")
    known = stored(
        split.join(groups, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id")).withColumn(
            "block", F.col("in_blocks")[0]
        ).drop("in_blocks"),
        "split-members",
    )
    sizes = known.groupBy("cluster", "known").count()
    largest = sizes.groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    outside = known.join(largest, "cluster").filter("known <> largest").drop("largest")
    # Probes in portions as large as a block, each portion against each block.
    portions = outside.withColumn("portion", F.col("block")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    against = known.join(outside.select("cluster", F.col("block").alias("portion")).distinct(), "cluster")
    columns = ["doc_id", "cluster", "block", "portion", "signature", "text", "known"]
    compared = portions.select(*columns, F.lit(True).alias("probe")).union(
        against.select(*columns, F.lit(False).alias("probe"))
    )
    return stored(compared.groupBy("cluster", "block", "portion").applyInPandas(link, LINKS), "near-links")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest doc_id; columns unchanged.

    Rows without a doc_id stay. Of rows that repeat a kept doc_id and its text, one
    stays. All rows of a dropped doc_id go, also where their texts differ.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent).filter("doc_id IS NOT NULL")
    ids = groups.groupBy(F.col("doc_id").alias("listed_doc_id")).agg(F.min("kept").alias("is_kept"), F.count("*").alias("n_rows"))
    listed = stored(ids.filter("NOT is_kept OR n_rows > 1"), "copies")
    is_listed = docs["doc_id"] == listed["listed_doc_id"]
    single = docs.join(listed, is_listed, "left_anti")
    repeated = listed.filter("is_kept")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, is_listed, "left_semi").dropDuplicates(["doc_id", "text"]))
