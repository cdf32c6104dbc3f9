"""Exact Jaccard join of documents on word shingles by a token-group matrix.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of at least the threshold. The join works in four steps:

0. Setting aside. A document can link with nothing if more of its shingles
   than the threshold allows occur in no other document. A fixed part of all
   shingles is enough to tell this of most documents without a partner.
1. Grouping. A document's shingles are dealt by hash into parts, one more than
   the shingles in which two linked documents of its size can differ. So any
   two linked documents agree in one whole part, and documents that agree in a
   part, directly or through others, form a group. All links lie inside groups.
2. Bounding. Groups are cut into blocks. For each pair of blocks, the union of
   one block's shingles bounds how much a document of the other can share with
   any of its members; documents that fall short are set aside unopened.
3. Opening. The rest are counted exactly, many at once, as a product of
   document-by-shingle matrices.

Copies of a text are set aside first and share the links of the one with the
smallest doc_id. Documents with equal sets are compared once. Texts with fewer words than a
shingle have their whole word sequence as their one shingle; texts without
words, null ones included, have none and link with nothing. A-Z count as a-z.
Rows that share a doc_id count as one document with the shingles of the
longest text; rows without doc_id are left out of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.llm.components import components
from meshwork.llm.hashing import mix, ngram_hashes, slices, span_hashes, split_words
from meshwork.sources.store import passing_tables, stage_table

#: Documents compared with each other at once.
BLOCK = 1024

#: Text whose parts meet in one partition.
PARTITION_TEXT_BYTES = 32 << 20

_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in order, and each text's first one."""
    words = split_words(texts, lower=True)
    hashes, at = ngram_hashes(words, size)
    text = words.text_of(at)
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        hashes = np.concatenate((hashes, span_hashes(words.hashes, words.first[short], words.first[short + 1])))
        text = np.concatenate((text, short))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def n_parts(level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts for sets of a size level, and how many of them may be empty.

    Level L holds sizes from (100 / percent)^L up to the next power. A smaller
    set of this size and a linked one differ in at most (1 - t) / (1 + t) of
    their summed sizes, and the larger has at most 1 / t times the size. One
    more part than that agrees for sure. As many parts more as are likely to be
    empty make sure that one of those that agree is not.
    """
    t = percent / 100
    least = (1 / t) ** level
    sure = np.floor((1 - t) / (1 + t) * least / t * (1 + 1 / t) + 1e-6).astype(np.int64) + 1
    spare = np.where(sure > 1, 2, 0)
    for _ in range(4):
        empty = (sure + spare) * np.exp(-least / (sure + spare))
        spare = np.where(sure > 1, np.clip(np.ceil(empty + 4 * np.sqrt(empty)).astype(np.int64), 2, np.maximum(2, sure // 3)), 0)
    return sure + spare, spare


def part_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every part of every set, and the set's number.

    Sets are dealt for their own size level and the one below, where a smaller
    linked set may be. Empty parts agree by chance, so they are left out, but
    for the few sets that have more of them than they have parts to spare.
    """
    size = np.diff(first)
    of = np.repeat(np.arange(len(size)), size)
    keys, sets = [], []
    own = np.floor(np.log(np.maximum(size, 1)) / -np.log(percent / 100) + 1e-9).astype(np.int64)
    for level in (own, own - 1):
        parts, spare = n_parts(level, percent)
        begin = np.cumsum(parts) - parts
        total = np.zeros(int(parts.sum()), np.uint64)
        filled = np.zeros(len(total), bool)
        slot = begin[of] + (mix(hashes) % parts[of].astype(np.uint64)).astype(np.int64)
        np.add.at(total, slot, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
        filled[slot] = True
        owner = np.repeat(np.arange(len(size)), parts)
        number = np.arange(len(total)) - begin[owner]
        empty = np.bincount(owner[~filled], minlength=len(size))
        use = (filled | (empty > spare)[owner]) & (size[owner] > 0) & (level[owner] >= 0)
        salt = (level[owner] << 32 | number).astype(np.uint64)
        keys.append(mix(total + mix(salt))[use])
        sets.append(owner[use])
    return np.concatenate(keys), np.concatenate(sets)


def _stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its smallest document, and the pairs (document, smallest with the same key)."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    least = np.minimum.reduceat(docs, np.flatnonzero(new)) if len(keys) else docs
    mine = least[np.cumsum(new) - 1] if len(keys) else docs
    pairs = np.unique(np.stack((docs[docs != mine], mine[docs != mine])), axis=1)
    return keys[new], least, pairs[0], pairs[1]


def _large(side: DataFrame) -> DataFrame:
    """A join side that grows with the corpus: it is shuffled at every size, never broadcast."""
    return side.hint("merge")


def text_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of each document whose text, not without words, a smaller one has too, and the smallest such as ``original``."""
    digests = stage_table(
        texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", F.unhex(F.md5("text")).alias("digest")), "text_digests")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"), F.count("doc_id").alias("n")).filter("n > 1")
    return stage_table(digests.join(originals, "digest").filter("doc_id <> original").select("doc_id", "original"), "text_copies")


def with_possible_partner(texts: DataFrame, copies: DataFrame, shingle: int, percent: int, partitions: int) -> DataFrame:
    """Rows of ``texts`` outside ``copies`` whose shingles occur elsewhere often enough for a link (step 0).

    Looks at the shingles in a hash range that holds half as many again as a
    linked document may lack, so most unrelated documents fail.
    """
    limit = np.uint64(int(min(0.999, 1.5 * (100 - percent) / 100) * 2**64))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                hashes, first = shingle_sets(batch.column("text"), shingle)
                ids, size = batch.column("doc_id").to_numpy(), np.diff(first)
                use = mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)) < limit
                found, at, n = np.unique(hashes[use], return_index=True, return_counts=True)
                # One row speaks for a shingle that several documents here have. A row below 0 says how many may be alone.
                some = size > 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((found.view(np.int64), ids[some]))), pa.array(np.concatenate((np.repeat(ids, size)[use][at], ids[some]))),
                    pa.array(np.concatenate((np.minimum(n, 2), -1 - (100 - percent) * size[some] // 100)).astype(np.int32)),
                ], ["key", "doc_id", "n"])

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if columns:
            key, doc, n = (np.concatenate(x) for x in zip(*columns))
            columns.clear()
            allowed = n < 0
            yield pa.RecordBatch.from_arrays([pa.array(doc[allowed]), pa.array(n[allowed] + 1)], ["doc_id", "n"])
            key, doc, n = key[~allowed], doc[~allowed], n[~allowed]
            _, at, times = np.unique(key, return_index=True, return_counts=True)
            doc = doc[at[(times == 1) & (n[at] == 1)]]
            for begin in range(0, len(doc), 1 << 18):
                part = doc[begin : begin + (1 << 18)]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.ones(len(part), np.int32))], ["doc_id", "n"])

    possible = stage_table(
        texts.mapInArrow(keys, "key long, doc_id long, n int").repartition(partitions, "key").mapInArrow(alone, "doc_id long, n int")
        .groupBy("doc_id").agg(F.sum("n").alias("n")).filter("n <= 0").select("doc_id")
        .join(copies, "doc_id", "left_anti"), "possible_ids")
    return texts.join(_large(possible), "doc_id", "left_semi")


def linked(first: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, one from ``left`` and one from ``right``, that reach the threshold."""
    size = np.diff(first)
    member = np.repeat(np.arange(len(size)), size)
    _, token = np.unique(hashes, return_inverse=True)
    in_left, in_right = np.zeros(len(size), bool), np.zeros(len(size), bool)
    in_left[left], in_right[right] = True, True
    for mine, other in ((in_left, in_right), (in_right, in_left)):  # bound by the other side's union
        union = np.bincount(token[other[member]], minlength=token.max() + 1) > (mine & other).any()
        mine &= 100 * np.bincount(member[union[token]], minlength=len(size)) >= percent * size
    left, right = np.flatnonzero(in_left), np.flatnonzero(in_right)
    shared = np.zeros((len(left), len(right)), np.float32)
    if not shared.size:
        return left[:0], right[:0]
    use = (np.bincount(token[in_left[member]], minlength=token.max() + 1) > 0) & (np.bincount(token[in_right[member]], minlength=token.max() + 1) > 0)
    column = np.cumsum(use) - 1
    entries = use[token]
    column, row = column[token[entries]], member[entries]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    place = np.full((2, len(size)), -1)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    for begin in range(0, int(use.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (begin, begin + _COLUMNS))
        sides = []
        for side, n in ((0, len(left)), (1, len(right))):
            at = place[side, row[a:b]]
            matrix = np.zeros((n, min(_COLUMNS, int(use.sum()) - begin)), np.float32)
            matrix[at[at >= 0], column[a:b][at >= 0] - begin] = 1
            sides.append(matrix)
        shared += sides[0] @ sides[1].T
    both = size[left][:, None] + size[right][None, :]
    i, j = np.nonzero((100 + percent) * shared.astype(np.int64) >= percent * both)
    return left[i], right[j]


def one_text_each(docs: DataFrame) -> DataFrame:
    """The longest text of each doc_id with its number of ``rows``; rows without doc_id stay apart."""
    docs = docs.select("doc_id", "text")
    repeated = stage_table(
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), "repeated_ids")
    longest = docs.join(repeated, "doc_id").groupBy("doc_id", "rows").agg(
        F.max_by("text", F.struct(F.octet_length("text"), "text")).alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").withColumn("rows", F.lit(1).cast("long")).unionByName(longest)


def set_links(grouped: DataFrame, percent: int, partitions: int) -> DataFrame:
    """doc_id, component_id and n_links of the documents of all groups, from their shingle sets (steps 2 and 3)."""
    # Equal sets count once, under their smallest doc_id.
    classes = stage_table(grouped.groupBy("grp", "n", "same").agg(F.min("doc_id").alias("class_id")), "shingle_classes")
    sizes = classes.groupBy("grp").agg(F.count("n").alias("in_group")).filter("in_group > 1")
    blocks = F.ceil(F.col("in_group") / BLOCK).cast("int")
    opened = (
        grouped.join(_large(classes.join(sizes, "grp").select("class_id", "in_group")), F.col("doc_id") == F.col("class_id")).drop("class_id")
        .withColumn("block", F.pmod(F.xxhash64("same"), blocks).cast("int"))
        .select("doc_id", "grp", "hashes", "block", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
            hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["hashes"]]
            first = np.cumsum([0, *map(len, hashes)])
            low = rows["low"][0].as_py()
            everyone = np.arange(len(ids))
            one = rows["high"][0].as_py() == low
            left, right = linked(first, np.concatenate(hashes), everyone if one else everyone[block == low], everyone if one else everyone[block != low], percent)
            apart = left != right
            left, right = left[apart], right[apart]
            counts = np.bincount(left, minlength=len(ids)) + (0 if one else np.bincount(right, minlength=len(ids)))
            root = everyone.copy()  # a spanning forest of the links is enough
            while len(left):
                low_root = np.minimum(root[left], root[right])
                before = root.copy()
                np.minimum.at(root, root[left], low_root)
                np.minimum.at(root, root[right], low_root)
                root = root[root]
                if (root == before).all():
                    break
            while (root[root] != root).any():
                root = root[root]
            seen = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array(ids[seen]), pa.array(ids[root[seen]]), pa.array(counts[seen].astype(np.int64))], ["a", "b", "n"])

        current = None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("grp", "low", "high"))))
            begin = 0
            for end in range(1, len(keys) + 1):
                if end == len(keys) or keys[end] != keys[begin]:
                    if held and keys[begin] != current:
                        yield links()
                        held.clear()
                    held.append(batch.slice(begin, end - begin))
                    current, begin = keys[begin], end
        if held:
            yield links()

    links = stage_table(
        opened.repartition(partitions, "grp", "low", "high").sortWithinPartitions("grp", "low", "high")
        .mapInArrow(compare, "a long, b long, n long"), "shingle_links")
    joined = components(links.select("a", "b"))
    class_of = grouped.join(classes, ["grp", "n", "same"]).select("doc_id", "class_id")
    return (
        class_of.join(joined, F.col("class_id") == F.col("node"), "left")
        .join(links.groupBy(F.col("a").alias("linked")).agg(F.sum("n").alias("n_links")), F.col("class_id") == F.col("linked"), "left")
        .select("doc_id", F.coalesce("component", "class_id").alias("component_id"), "n_links")
    )


def linked_documents(docs: DataFrame, shingle: int, percent: int, partitions: int) -> DataFrame:
    """doc_id, component_id and n_links of the documents that may have links, from one text for each doc_id."""
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    copies = text_copies(texts)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                hashes, first = shingle_sets(batch.column("text"), shingle)
                ids = batch.column("doc_id").to_numpy()
                keys, sets = part_keys(hashes, first, percent)
                # Documents of one slice that agree are tied here; the smallest stands for them.
                keys, least, a, b = _stars(keys, ids[sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((keys.view(np.int64), a))), pa.array(np.concatenate((least, a))), pa.array(np.concatenate((least, b)))],
                    ["key", "a", "b"])

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if columns:
            key, a, b = (np.concatenate(x) for x in zip(*columns))
            tied = a != b
            _, _, c, d = _stars(key[~tied], a[~tied])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((a[tied], c))), pa.array(np.concatenate((b[tied], d)))], ["a", "b"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                hashes, first = shingle_sets(batch.column("text"), shingle)
                same = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c) for c in batch.schema.names if c != "text"),
                    pa.array(np.diff(first)), pa.array((same[first[1:]] - same[first[:-1]]).view(np.int64)),
                    pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(first.astype(np.int64) * 8), pa.py_buffer(hashes.tobytes())]).cast(pa.binary()),
                ], [*(c for c in batch.schema.names if c != "text"), "n", "same", "hashes"])

    with passing_tables(docs.sparkSession, "near_duplicates") as stage_sets:
        with passing_tables(docs.sparkSession, "near_duplicates") as stage_texts:
            texts = stage_texts(with_possible_partner(texts, copies, shingle, percent, partitions), "texts")
            groups = components(
                texts.mapInArrow(parts, "key long, a long, b long").repartition(partitions, "key").mapInArrow(stars, "a long, b long"))
            members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
            grouped = stage_sets(
                texts.join(_large(members), F.col("doc_id") == F.col("node")).select("doc_id", F.col("component").alias("grp"), "text")
                .mapInArrow(sets, "doc_id long, grp long, n long, same long, hashes binary"), "shingle_sets")
        found = stage_table(set_links(grouped, percent, partitions), "linked_documents")
    # A copy has the links of its original, also when that has none of its own.
    of_copies = copies.join(found.withColumnRenamed("doc_id", "original"), "original", "left")
    return found.unionByName(of_copies.select("doc_id", F.coalesce("component_id", "original").alias("component_id"), "n_links"))


def text_partitions(docs: DataFrame) -> int:
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PARTITION_TEXT_BYTES + 1


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every document, one row per input row.

    component_id is the smallest doc_id reachable by links, itself included;
    n_links counts the other shingle sets that the document's set links with.
    """
    partitions = text_partitions(docs)
    docs = one_text_each(docs)
    found = linked_documents(docs, shingle, percent, partitions)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("rows"), pa.array(np.diff(shingle_sets(batch.column("text"), shingle)[1]))], ["doc_id", "rows", "n_shingles"])

    counted = docs.mapInArrow(counts, "doc_id long, rows long, n_shingles long").join(found, "doc_id", "left")
    return counted.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without documents that are linked to one with a smaller doc_id, directly or through others.

    Rows that share a doc_id stay or go together; rows without doc_id stay.
    """
    found = linked_documents(one_text_each(docs), shingle, percent, text_partitions(docs))
    return docs.join(found.filter("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
