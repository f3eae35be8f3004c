"""SentencePiece encoding and decoding with a relational lattice.

A text is cut into words that no piece crosses. Every distinct word of the
corpus is encoded once: its substrings up to the longest piece are equi-joined
to the piece table, the hits are the edges of the word's lattice, and a fold over
them, ordered by their ends, keeps the best path to each position (Viterbi).
Documents travel in compressed blocks of word numbers and read the ids from the
dictionary of their block. The most frequent words are encoded first and sent to
every task, so that only the others meet their blocks by a shuffle. Words too long for a lattice row, as in scripts
without spaces, are encoded whole where their block is packed, by the same costs.

A piece costs the logarithm of its rank in the vocabulary, as word frequencies
fall by rank. Characters without a piece are written as bytes, so decoding gives
back the exact text.
"""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: A chunk of a text: some spaces and what follows up to the next space.
CHUNK = re.compile(" *[^ ]+| +")
#: Pieces hold letters or other characters, never both, but for one with a raised two.
LETTER = r"[^\W\d_²]"
#: A word of a chunk: letters or other characters, with the space before them.
WORD = re.compile(rf" {{1,16}}(?= [^ ]|\Z)| ?{LETTER}+| ?(?:(?!{LETTER})[^ ])+| {{1,16}}")
#: Longer words have no lattice row; positions in one take START_BITS.
LATTICE_WORD = 49
#: A byte costs more than any piece. Costs are whole thousandths.
BYTE_COST = 20_000
#: An edge or path node is one number: end (edges) or cost so far, cost, start and piece id, from the highest bits down.
ID_BITS, START_BITS, COST_AT, END_AT = 20, 7, 32, 56
TAIL_BITS = ID_BITS + START_BITS
AS_BYTES = (1 << ID_BITS) - 1
#: Documents that share a dictionary of words.
BLOCK_DOCS = 2000
#: Most words that every task knows; they take some 30 MB. They are counted in about as many documents as given,
#: which only decides how much is shuffled.
FREQUENT_WORDS, COUNTED_DOCS = 150_000, 6_000
#: Encoded words that a task packs by block at once; they take some 30 MB.
PACKED_WORDS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model by id; byte pieces are written ``<0xNN>``."""

    pieces: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a model file; without a path the 32k model in the folder that TOKENIZER_DIR names."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        return cls(tuple("" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i) for i in range(model.get_piece_size())))

    @property
    def byte_ids(self) -> list[int]:
        place = {p: i for i, p in enumerate(self.pieces)}
        return [place[f"<0x{b:02X}>"] for b in range(256)]

    @property
    def written(self) -> list[bytes]:
        """What each piece stands for in a text."""
        return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(SPACE, " ").encode() for p in self.pieces]

    @property
    def costs(self) -> list[tuple[str, int, int]]:
        """(piece, id, cost) of the pieces that can stand in a text, written with real spaces."""
        return [(p.replace(SPACE, " "), i, round(1000 * math.log(i + 2))) for i, p in enumerate(self.pieces) if p and not re.fullmatch("<0x[0-9A-F]{2}>", p)]

    def table(self, spark: SparkSession) -> DataFrame:
        """``costs`` as a table."""
        return spark.createDataFrame(pd.DataFrame(self.costs, columns=["piece", "id", "cost"]), "piece string, id long, cost long")


def _edges(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, edge) for each substring of a word that is a piece, and for single characters that aren't."""
    longest = max(map(len, vocabulary.pieces))
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(1), size)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("start") + 1))).alias("size"))
    parts = spans.select("word", "start", "size", F.substring("word", F.col("start"), F.col("size")).alias("piece"))
    found = parts.join(F.broadcast(vocabulary.table(words.sparkSession)), "piece", "left").filter("id IS NOT NULL OR size = 1")
    end = F.shiftleft((F.col("start") + F.col("size") - 1).cast("long"), END_AT)
    cost = F.shiftleft(F.coalesce("cost", F.octet_length("piece") * F.lit(BYTE_COST).cast("long")), COST_AT)
    start = F.shiftleft((F.col("start") - 1).cast("long"), ID_BITS)
    return found.select("word", (end + cost + start + F.coalesce("id", F.lit(AS_BYTES))).alias("edge"))


def _best_path(edges: Column) -> Column:
    """The last node of the cheapest path to each position, from edges sorted by their ends."""
    tail = lambda x: x.bitwiseAND(F.lit((1 << TAIL_BITS) - 1))
    cost = lambda e: F.shiftright(e, COST_AT).bitwiseAND(F.lit((1 << END_AT - COST_AT) - 1))

    def follow(best: Column, e: Column) -> Column:
        before = F.get(best, F.shiftright(tail(e), ID_BITS).cast("int"))
        through = F.shiftleft(F.shiftright(before, TAIL_BITS) + cost(e), TAIL_BITS) + tail(e)
        end = F.shiftright(e, END_AT).cast("int")
        return F.concat(F.slice(best, F.lit(1), end), F.array(F.least(through, F.get(best, end))))

    return F.aggregate(edges, F.array(F.lit(0).cast("long")), follow)


def _ids(word: Column, best: Column, byte_ids: list[int]) -> Column:
    """The piece ids on the path that ends at the end of the word."""

    def as_bytes(start: Column) -> Column:
        digits = F.hex(F.substring(word, start + 1, F.lit(1)))
        value = lambda i: F.conv(F.substring(digits, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        return F.transform(F.sequence(F.lit(0), (F.length(digits) / 2).cast("int") - 1), lambda i: F.get(F.array(*map(F.lit, byte_ids)), value(i)))

    def back(path: Column, end: Column) -> Column:
        node = F.get(best, end)
        start = F.shiftright(node.bitwiseAND(F.lit((1 << TAIL_BITS) - 1)), ID_BITS).cast("int")
        id_ = node.bitwiseAND(F.lit(AS_BYTES)).cast("int")
        written = F.when(id_ == AS_BYTES, as_bytes(start)).otherwise(F.array(id_))
        return F.when(path["at"] == end, F.struct(start.alias("at"), F.concat(written, path["ids"]).alias("ids"))).otherwise(path)

    last = F.size(best) - 1
    begin = F.struct(last.alias("at"), F.array().cast("array<int>").alias("ids"))
    return F.aggregate(F.sequence(last, F.lit(1), F.lit(-1)), begin, back, lambda path: path["ids"])


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, ids) for each row of ``words``, which holds every word once.

    If ``words`` is already partitioned by word, its edges stay where the word is.
    """
    lattice = _edges(words, vocabulary).groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    paths = lattice.select("word", _best_path(F.col("edges")).alias("best"))
    return paths.select("word", _ids(F.col("word"), F.col("best"), vocabulary.byte_ids).alias("ids"))


class LongWords:
    """Encodes single words of any length by the costs and the order of the lattice."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = {piece: (id_, cost) for piece, id_, cost in vocabulary.costs}
        self.longest = max(map(len, self.pieces))
        self.byte_ids = vocabulary.byte_ids

    def encode(self, word: str) -> np.ndarray:
        best = [(0, 0, 0)]  # cost so far, start and id of the last piece
        for end in range(1, len(word) + 1):
            edges = []
            for start in range(max(0, end - self.longest), end):
                found = self.pieces.get(word[start:end])
                if found:
                    edges.append((best[start][0] + found[1], start, found[0]))
                elif start == end - 1:
                    edges.append((best[start][0] + BYTE_COST * len(word[start].encode()), start, AS_BYTES))
            best.append(min(edges))
        ids, end = [], len(word)
        while end:
            _, start, id_ = best[end]
            ids += [id_] if id_ != AS_BYTES else [self.byte_ids[b] for b in reversed(word[start].encode())]
            end = start
        return np.array(ids[::-1], np.int32)


class _Runs:
    """Many short arrays in one, numbered from 0; ``take`` joins those of the given numbers."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray, numbers: np.ndarray | None = None):
        """``values`` holds the arrays one after another, in the order of their ``numbers`` if given."""
        starts = np.cumsum(sizes) - sizes
        order = slice(None) if numbers is None else np.argsort(numbers)
        self.sizes, self.starts, self.values = sizes[order], starts[order], values

    @classmethod
    def of(cls, parts: list) -> "_Runs":
        return cls(np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts))

    def take(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.values[np.arange(sizes.sum()) + np.repeat(self.starts[numbers] - ends + sizes, sizes)]


class _Numbers(dict):
    """Numbers keys from 0 when they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def _chunks(text: str) -> list[str]:
    """The chunks of a text that begins with a space, each without its first space."""
    if "  " in text or text[-1] == " ":
        return [chunk[1:] for chunk in CHUNK.findall(text)]
    return text[1:].split(" ")


@dataclass
class _Block:
    """Up to BLOCK_DOCS neighbouring documents, their words by number and the word numbers of each chunk."""

    name: int
    docs: pd.DataFrame
    words: dict[str, int]
    chunks: _Runs
    texts: list[np.ndarray]  # the chunk numbers of each text


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[_Block]:
    """The documents of a task in blocks.

    The numbers of chunks and words follow their first use. A block is named by its
    place and its words, so two runs over a table agree on it.
    """
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, len(batch), BLOCK_DOCS):
            docs = batch[start : start + BLOCK_DOCS]
            chunks, words = _Numbers(), _Numbers()
            texts = [np.array(list(map(chunks.__getitem__, _chunks(text))), np.int32) for text in docs["text"]]
            sizes, numbers = [], []
            for chunk in chunks:
                # Nothing but letters is one word.
                found = [" " + chunk] if chunk.isalpha() else WORD.findall(" " + chunk)
                sizes.append(len(found))
                numbers.extend(map(words.__getitem__, found))
            yield _Block(xxhash.xxh64_intdigest("".join(words), place) >> 1, docs, words, _Runs(np.array(sizes), np.array(numbers, np.int32)), texts)
            place += 1


def _by_weight(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their bytes of equal weight side by side, which compress best."""
    return numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_weights(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _packed_dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (block, number, ids) rows of a task as one compressed value per block and PACKED_WORDS rows."""

    def pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).sort_by("block").combine_chunks()
        block, number = table["block"].to_numpy(), table["number"].to_numpy()
        sizes, ids = pc.list_value_length(table["ids"]).to_numpy(), pc.list_flatten(table["ids"]).to_numpy()
        starts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
        ends = np.append(starts[1:], len(block))
        at = np.append(0, np.cumsum(sizes))
        values = [zstandard.compress(pickle.dumps((_by_weight(number[a:b]), _by_weight(sizes[a:b]), _by_weight(ids[at[a] : at[b]])))) for a, b in zip(starts, ends)]
        return pa.record_batch({"block": pa.array(block[starts], pa.int64()), "words": pa.array(values, pa.binary())})

    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
        if n >= PACKED_WORDS:
            yield pack(waiting)
            waiting, n = [], 0
    if waiting:
        yield pack(waiting)


@dataclass
class _Frequent:
    """The words that every task knows, by number, and their ids."""

    words: dict[str, int]
    ids: _Runs


def _frequent_words(rows: DataFrame, vocabulary: Vocabulary) -> _Frequent:
    """The words that most blocks of some documents share, encoded like all others."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            yield pd.DataFrame({"word": [word for word in block.words if len(word) <= LATTICE_WORD]}, dtype=object)

    counted = rows.sample(min(1.0, COUNTED_DOCS / max(1, rows.count())), 42).mapInPandas(words, "word string")
    shared = counted.groupBy("word").count().filter("count > 1").orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    found = encode_words(shared.select("word").repartition("word"), vocabulary).toArrow()
    ids = found["ids"].combine_chunks()
    return _Frequent({word: i for i, word in enumerate(found["word"].to_pylist())}, _Runs(pc.list_value_length(ids).to_numpy(), pc.list_flatten(ids).to_numpy()))


def _words_of_blocks(batches: Iterator[pd.DataFrame], frequent: Broadcast) -> Iterator[pd.DataFrame]:
    """(block, number, word) of the words that meet their ids by a shuffle."""
    known = frequent.value.words
    for block in _blocks(batches):
        rare = [(number, word) for word, number in block.words.items() if len(word) <= LATTICE_WORD and word not in known]
        if rare:
            yield pd.DataFrame({"block": block.name, "number": np.array([n for n, _ in rare], np.int32), "word": [w for _, w in rare]})


def _packed_blocks(batches: Iterator[pd.DataFrame], long_words: LongWords, frequent: Broadcast) -> Iterator[pd.DataFrame]:
    known = frequent.value.words
    for block in _blocks(batches):
        numbers = _by_weight(block.chunks.take(np.concatenate(block.texts)))
        sizes = [int(block.chunks.sizes[text].sum()) for text in block.texts]
        long = {number: long_words.encode(word) for word, number in block.words.items() if len(word) > LATTICE_WORD}
        places = _by_weight(np.array([known.get(word, -1) for word in block.words]))
        yield pd.DataFrame({"block": [block.name], "texts": [zstandard.compress(pickle.dumps((block.docs["id"].tolist(), sizes, numbers, long, places)))]})


def _unpacked(packed: bytes) -> tuple[Iterator[tuple[str | None, np.ndarray]], dict[int, np.ndarray], np.ndarray]:
    """(id, word numbers) of each document of a packed block, the ids of its long words by number, and each word's number among the frequent ones or -1."""
    ids, sizes, numbers, long, places = pickle.loads(zstandard.decompress(packed))
    return zip(ids, np.split(_from_weights(numbers), np.cumsum(sizes)[:-1])), long, _from_weights(places)


def encode_corpus(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, n_pieces, text_sha256) of every text of ``docs`` (doc_id, text), one row per input row.

    text_sha256 is the checksum of the text that decoding the ids gives back.
    A null or empty text is the single space put before every text. Other columns
    are ignored. A block holds at most BLOCK_DOCS documents, whatever their ids, so
    repeated or missing ids gather nowhere.

    ``docs`` is read twice, and both times must give its rows in the same order, as
    a stored table does; otherwise the job fails. Write the result of a shuffle first.
    """
    # Ids travel as text: a column of numbers with nulls would be rounded.
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_words(rows, vocabulary))
    used = rows.mapInPandas(lambda batches: _words_of_blocks(batches, frequent), "block long, number int, word string").filter("word IS NOT NULL").repartition(tasks, "word")
    # The filter keeps all columns of ``used``, so one shuffle serves this and the join.
    distinct = used.groupBy("word").agg(F.max("block").alias("block"), F.max("number").alias("number")).filter("block >= 0 AND number >= 0").select("word")
    dictionary = used.join(encode_words(distinct, vocabulary).hint("merge"), "word").select("block", "number", "ids")
    dictionary = dictionary.mapInArrow(_packed_dictionaries, "block long, words binary")
    written = _Runs.of([np.frombuffer(w, np.uint8) for w in vocabulary.written])

    def read(packed: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        texts, long, places = _unpacked(packed["texts"].iloc[0]) if len(packed) else ((), {}, np.array([], np.int32))
        parts = [tuple(map(_from_weights, pickle.loads(zstandard.decompress(w)))) for w in words["words"]]
        parts += [(np.array([number]), np.array([len(ids)]), ids) for number, ids in long.items()]
        known = np.flatnonzero(places >= 0)
        parts.append((known, frequent.value.ids.sizes[places[known]], frequent.value.ids.take(places[known])))
        numbers, sizes, ids = (np.concatenate(column) for column in zip(*parts))
        if packed.empty or len(numbers) != len(places):
            raise ValueError("the documents came in another order when read again; store them first")
        pieces = _Runs(sizes.astype(np.int64), ids, numbers)
        done = []
        for name, numbers in texts:
            ids = pieces.take(numbers)
            done.append((name, ids, len(ids), hashlib.sha256(written.take(ids)[1:]).hexdigest()))
        return pd.DataFrame(done, columns=["id", "ids", "n_pieces", "text_sha256"])

    long_words = LongWords(vocabulary)
    packed = rows.mapInPandas(lambda batches: _packed_blocks(batches, long_words, frequent), "block long, texts binary")
    encoded = packed.groupBy("block").cogroup(dictionary.groupBy("block")).applyInPandas(read, "id string, ids array<int>, n_pieces int, text_sha256 string")
    return encoded.select(F.col("id").cast("long").alias("doc_id"), "ids", "n_pieces", "text_sha256")


def restore(ids: np.ndarray, written: list[bytes]) -> bytes:
    """The UTF-8 text that piece ids stand for, without the space put before it."""
    return b"".join(map(written.__getitem__, ids.tolist()))[1:]


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that a column of piece ids stands for."""
    written = vocabulary.written

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([restore(row, written).decode("utf-8", "replace") for row in rows], dtype=object)

    return text(ids)
