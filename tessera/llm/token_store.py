"""Token ids of a corpus in Huffman-coded binary files.

One canonical Huffman code for the whole corpus comes from the counts of all ids,
with code lengths limited by package-merge so that one table lookup decodes an
id. Ids are coded in blocks of equal number whose bit offsets the file lists, so
blocks are independent: the reader decodes all blocks of a file side by side,
one id of each at a time.

A file is a row of segments, each readable by itself. Their layout, all numbers
little-endian: ``MAGIC``; as unsigned 64-bit integers the number of documents, of
ids, of code lengths, of ids in the corpus before it and of bytes of codes; code lengths by id (8 bits each); document ids (signed 64 bits) and
which of them are null (8 bits); ids a document (32 bits); bit offset of each
block (64 bits); the codes.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.packed import Strings, in_slices, ship
from tessera.llm.storage import one_task_each, stored
from tessera.session import run_dir

MAGIC = b"IDSHUFF1"
#: Longest code in bits, and ids in a block.
LONGEST, BLOCK = 20, 2048
#: Ids in a segment, about; a file has any number of segments.
SEGMENT_IDS = 2 << 20
#: Words whose ids a Python worker remembers, and words that the tokenizer gets as one text.
REMEMBERED, JOINED = 800_000, 64
#: Words of letters alone, each one piece for the tokenizer.
LETTERS = r"^[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+$"


class WordEncoder:
    """A tokenizer that lowers letters and drops white space, applied to each distinct word once.

    As no token spans a space, a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether an id ends a piece; of no id if the vocabulary does not tell.
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _each(self, words: list[str]) -> Iterator[bytes]:
        return (array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def _joined(self, words: list[str]) -> Iterator[bytes]:
        """The same for words of one piece each, which cost less as one text: the ids that end a piece part them."""
        found = self.tokenizer.encode_batch_fast([" ".join(w) for w in batched(words, JOINED)], add_special_tokens=False)
        ids = np.frombuffer(b"".join([array("I", x.ids).tobytes() for x in found]), "<u4")
        ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(ends) != len(words):  # a piece without an id of its end
            return self._each(words)
        data = ids.tobytes()
        return (data[a:b] for a, b in pairwise([0, *ends]))

    def _ids(self, words: pa.Array) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        listed = words.to_numpy(zero_copy_only=False).tolist()
        new = pa.array([w for w in listed if w not in self.known], pa.string())
        letters = pc.match_substring_regex(new, LETTERS)
        for chosen, encode in ((letters, self._joined), (pc.invert(letters), self._each)):
            some = new.filter(chosen).to_numpy(zero_copy_only=False).tolist()
            self.known.update(zip(some, encode(some), strict=True))
        return list(map(self.known.__getitem__, listed))

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        # The tokenizer lowers letters and parts them from other signs itself. Doing so
        # first makes more words equal; it is left out where an apostrophe may form a
        # piece with letters or characters beyond Latin-1 may combine.
        simple = pc.invert(pc.match_substring_regex(texts, r"['\x{100}-\x{10FFFF}]"))
        apart = pc.replace_substring_regex(pc.utf8_lower(texts), r"([^\s\p{L}\p{N}]+)", r" \1 ")
        words = pc.ascii_split_whitespace(pc.if_else(simple, apart, texts))
        units = words.flatten().dictionary_encode()
        table = self._ids(units.dictionary)
        strings = Strings.of([*table, np.uint32(end_id).tobytes()], 4)
        edges = words.offsets.to_numpy()
        unit = np.insert(units.indices.to_numpy(), edges[1:] - edges[0], len(table))
        return strings.join(unit, edges - edges[0] + np.arange(len(edges)))


@lru_cache(maxsize=1)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each id by package-merge; 0 where the count is 0."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    packages, levels = single[:0], []
    for _ in range(longest):
        both = np.concatenate((single, packages))
        place = np.argsort(both, kind="stable")
        levels.append(place < len(single))
        both = both[place][: len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    take = 2 * len(single) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        out[order[:singles]] += 1
        take = 2 * (take - singles)
    return out


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids by (length, id), and the code of every id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.uint64)
    steps = np.uint64(1) << (np.uint64(LONGEST) - size)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (np.uint64(LONGEST) - size)
    return order, codes


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bit offset of each block and the codes of all ids."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    bits = int(at[-1] + size[-1]) if len(ids) else 0
    # Each code lies in two neighbouring 32-bit words at most.
    wide = canonical_codes(lengths)[1][ids] << (64 - size - (at & 31)).astype(np.uint64)
    word = at >> 5
    firsts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))) if len(ids) else np.zeros(0, int)
    out = np.zeros((bits >> 5) + 3, np.uint32)
    if len(ids):
        out[word[firsts]] |= np.bitwise_or.reduceat((wide >> np.uint64(32)).astype(np.uint32), firsts)
        out[word[firsts] + 1] |= np.bitwise_or.reduceat(wide.astype(np.uint32), firsts)
    return at[::BLOCK].astype("<u8"), out.astype(">u4").tobytes()


def unpack(starts: np.ndarray, codes: bytes, count: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of all blocks, by table lookup."""
    order, _ = canonical_codes(lengths)
    steps = 1 << (LONGEST - lengths[order].astype(np.int64))
    table = np.repeat(order, steps).astype(np.int64)
    table = np.concatenate((table, np.zeros((1 << LONGEST) - len(table), np.int64)))
    words = np.frombuffer(codes, ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at, out = starts.astype(np.int64), np.zeros((len(starts), BLOCK), np.uint32)
    last = (len(pairs) - 1) << 5
    for i in range(min(BLOCK, count)):
        window = pairs[at >> 5] >> (64 - LONGEST - (at & 31)).astype(np.uint64)
        found = table[(window & np.uint64((1 << LONGEST) - 1)).astype(np.int64)]
        out[:, i] = found
        at = np.minimum(at + lengths[found], last)
    return out.ravel()[:count]


def _encode(batches, name: str, end_id: int):
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = in_slices(batch["text"], lambda texts: _encoder(name).encode(texts, end_id))
        count = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
        ends = before + np.cumsum(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(ids), pa.int32()), batch["doc_id"], pa.array(ends - count), ids], ["part", "doc_id", "before", "ids"]
        )
        before = int(ends[-1]) if len(ends) else before


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for some in batched(batch["ids"].to_numpy(zero_copy_only=False), 200):  # a count of one document is as long as that of many
            found = np.bincount(np.frombuffer(b"".join(some), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def make_segment(rows: list[tuple[int | None, bytes]], start: int, lengths: np.ndarray) -> bytes:
    """Documents and their ids as a segment; ``start`` ids of the corpus come before it."""
    ids = np.frombuffer(b"".join([r[1] for r in rows]), "<u4")
    blocks, codes = pack(ids, lengths)
    return b"".join([
        MAGIC,
        np.array([len(rows), len(ids), len(lengths), start, len(codes)], "<u8").tobytes(),
        lengths.tobytes(),
        np.array([r[0] or 0 for r in rows], "<i8").tobytes(),
        np.array([r[0] is None for r in rows], np.uint8).tobytes(),
        np.array([len(r[1]) // 4 for r in rows], "<u4").tobytes(),
        blocks.tobytes(),
        codes,
    ])


def read_segments(stream) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, ids in the corpus before it, ids) of all segments of an open file, in order."""

    def take(kind: str, count: int) -> np.ndarray:
        return np.frombuffer(stream.read(np.dtype(kind).itemsize * count), kind, count)

    while magic := stream.read(len(MAGIC)):
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        documents, count, symbols, start, size = map(int, take("<u8", 5))
        lengths, names, missing = take("u1", symbols), take("<i8", documents), take("u1", documents)
        sizes, blocks = take("<u4", documents).astype(np.int64), take("<u8", -(-count // BLOCK))
        ids = unpack(blocks, stream.read(size), count, lengths)
        for name, null, a, n in zip(names.tolist(), missing.tolist(), (np.cumsum(sizes) - sizes).tolist(), sizes.tolist(), strict=True):
            yield (None if null else name), start + a, ids[a : a + n].tobytes()


def _write(batches, folder: str, lengths: np.ndarray, offsets: dict[int, int]):
    """Write the rows of a task in segments of neighbouring documents.

    Each unbroken run of documents has a file of its own, named by the ids before it in
    the corpus, so the files in order of their names hold the corpus in order.
    """
    store, root = fs.FileSystem.from_uri(folder)
    out, files = None, []
    rows: list[tuple[int | None, bytes]] = []
    start = end = 0
    for batch in batches:
        for part, doc_id, before, ids in zip(*(batch[c] for c in ("part", "doc_id", "before", "ids")), strict=True):
            at = offsets[part.as_py()] + before.as_py()
            if rows and (at != end or end - start >= SEGMENT_IDS):
                out.write(make_segment(rows, start, lengths))
                rows = []
            if out is not None and at != end:
                out.close()
                out = None
            if not rows:
                start = at
            if out is None:
                store.create_dir(root, recursive=True)
                files.append({"file": f"{at:020d}-{uuid.uuid4().hex[:12]}.ids"})
                out = store.open_output_stream(f"{root}/{files[-1]['file']}")
            rows.append((doc_id.as_py(), ids.as_py()))
            end = at + len(rows[-1][1]) // 4
    if out is not None:
        out.write(make_segment(rows, start, lengths))
        out.close()
        yield pa.RecordBatch.from_pylist(files)


def _read(batches, folder: str):
    store, root = fs.FileSystem.from_uri(folder)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        for name in batch["file"].to_pylist():
            with store.open_input_stream(f"{root}/{name}") as stream:
                for rows in batched(read_segments(stream), 2000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def write_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> tuple[str, DataFrame]:
    """Encode every text of ``docs`` (doc_id, text) and write the ids in ascending order of doc_id.

    Returns the folder and the table of its files. ``end_id`` closes each
    document; a null or empty text has that id alone. Rows without doc_id come
    first, and rows that share one follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    name = ship(spark, tokenizer_path)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = stored(ordered.mapInArrow(partial(_encode, name=name, end_id=end_id), "part int, doc_id long, before long, ids binary"), "token_ids", compression="zstd")

    # One row a partition and one row an id of the vocabulary reach Spark's driver.
    sizes = encoded.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 4).cast("long").alias("n")).orderBy("part").collect()
    offsets = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist(), strict=False))
    counts = encoded.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    total[counts["id"]] = counts["n"]

    folder = run_dir(spark, "token_files")
    uri = folder if folder.startswith("file:") or "://" in folder else f"file://{folder}"
    files = encoded.mapInArrow(partial(_write, folder=uri, lengths=code_lengths(total), offsets=offsets), "file string")
    return uri, stored(files, "token_files")


def read_token_ids(folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document; ids are unsigned 32-bit integers."""
    return one_task_each(files, "file").mapInArrow(partial(_read, folder=folder), "doc_id long, start long, ids binary")
