"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence are cut; full pieces are sequences of their own. The
rest is dealt into shards of bounded size, and each shard is packed by a grouping genetic
algorithm. Its individuals are whole packings. A child takes over well-filled sequences
of one parent as they are, keeps those of the other parent that hold none of their
pieces, and puts the displaced pieces where they leave the least room. Several islands
breed a shard's packings apart from each other; then each sends its best to the next one.

Each shard leaves a few sequences with room. Their pieces, from all shards together, are
dealt and packed again until one shard is left.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import stored
from quarry.sources.tables import read_table
from quarry.worker import ship_module

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: The id after every document, and the number of new words after which old ones are forgotten.
END, KNOWN_WORDS = 0, 200_000
#: Pieces of a shard, islands per shard, packings per island, children per epoch, and epochs.
SHARD, ISLANDS, POPULATION, CHILDREN, EPOCHS = 8_192, 2, 4, 12, 2
#: The share of the other parent's well-filled sequences that a child takes over.
INHERITED = 0.1
#: Lower-case Latin letters, which the tokenizer never splits from each other.
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u017f]+")
#: Shards in a task, and texts that are tokenized together.
TASK_SHARDS, TASK_TEXTS = 8, 500


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class KnownWords(dict):
    """Ids by word. Looking up a word that is missing finds and keeps its ids."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.find(word)
        return ids


class WordTokens:
    """Token ids of texts, for a tokenizer that lower-cases them and drops white space.

    Texts repeat most of their words, so ids are remembered per word. Words that have not
    come up since the last :data:`KNOWN_WORDS` new ones are forgotten. Texts are normalized
    here, at once, and the tokenizer sees plain words only.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.split, self.merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.spelling = {ord(letter): self.split(letter)[0][0] for letter in map(chr, range(0x180)) if LETTERS.fullmatch(letter)}
        self.packed_id = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        self.known, self.older = KnownWords(self._found), {}

    def packed(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        # Lower-casing character by character, as the tokenizer does, knows no final sigma.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = KnownWords(self._found), self.known
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def _found(self, word: str) -> bytes:
        """The ids of a word that has not come up lately. Letters, perhaps with a full stop or comma, need no splitting rules."""
        ids = self.older.get(word)
        if ids is not None:
            return ids
        if LETTERS.fullmatch(word):
            return self._merged(word if word.isascii() else word.translate(self.spelling))
        if word.endswith((".", ",")) and LETTERS.fullmatch(word, 0, len(word) - 1):
            return self.known[word[:-1]] + self.known[word[-1]]
        return b"".join([self._merged(piece) for piece, _ in self.split(word)])

    def _merged(self, piece: str) -> bytes:
        return b"".join([self.packed_id[token.id] for token in self.merge(piece)])


def _cutter(tokenizer, capacity: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, step = WordTokens(tokenizer.value), np.array([END], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            for start in range(0, len(batch), TASK_TEXTS):  # a few texts at a time bound the memory
                rows, numbers, places, pieces = batch.slice(start, TASK_TEXTS), [], [], []
                for number, text in enumerate(rows.column("text")):
                    ids = tokens.packed(text.as_py() or "") + end
                    for place, at in enumerate(range(0, len(ids), step)):
                        numbers.append(number)
                        places.append(place)
                        pieces.append(ids[at:at + step])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(numbers)), pa.array(places, pa.int32()),
                                                  pa.array(pieces, pa.binary())], names=["doc_id", "piece", "ids"])
    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every document (null: an empty text) and an end mark, cut to ``capacity``.

    Returns ``doc_id``, ``piece`` from 0, ``start``, ``length``, ``ids`` (packed, four bytes each), their
    checksum ``ids_crc32`` and ``item``, a number that only this row has.
    """
    ship_module(__name__)
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB
    docs = docs.select("doc_id", "text")
    pieces = docs.mapInArrow(_cutter(tokenizer, capacity), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, ids binary")
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("ids") / 4).cast("long").alias("length"), "ids", F.crc32("ids").alias("ids_crc32"),
                         F.monotonically_increasing_id().alias("item"))


def fit_best(lengths: np.ndarray, loose: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> np.ndarray:
    """Put the ``loose`` items, in order, into the bins with the least room that they fit in.

    ``bins`` has the bin of every item and ``room`` what each bin has left; both are updated.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, left in enumerate(room):
        by_room[left].append(number)
    open_rooms = sum(1 << left for left in range(1, capacity + 1) if by_room[left])
    for item, length in zip(loose.tolist(), lengths[loose].tolist()):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            number = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
        else:
            left, number = capacity, len(room)
            room.append(capacity)
        left -= length
        room[number] = left
        bins[item] = number
        by_room[left].append(number)
        if left:
            open_rooms |= 1 << left
    return bins


def fills(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.bincount(bins, weights=lengths).astype(np.int64)


def fitness(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, int]:
    """Fewer sequences are better, then those that are less evenly filled; larger is better."""
    filled = fills(lengths, bins)
    return -len(filled), int((filled ** 2).sum())


def child(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The mother's packing with some well-filled bins of the father's in it."""
    filled = fills(lengths, father)
    best = np.argsort(-filled, kind="stable")[:max(1, len(filled) // 2)]
    chosen = rng.choice(best, max(1, int(INHERITED * len(best))), replace=False)
    inherited = np.isin(father, chosen)
    kept = np.ones(mother.max() + 1, dtype=bool)
    kept[mother[inherited]] = False
    own = fills(lengths, mother)
    kept[np.argsort(own, kind="stable")[:1 + len(own) // 50]] = False  # the emptiest ones are given up
    stays = kept[mother] & ~inherited
    bins = np.empty_like(mother)
    bins[stays] = (np.cumsum(kept) - 1)[mother[stays]]
    bins[inherited] = kept.sum() + np.unique(father[inherited], return_inverse=True)[1]
    loose = np.flatnonzero(~stays & ~inherited)
    room = (capacity - np.concatenate([own[kept], filled[np.unique(father[inherited])]])).tolist()
    return fit_best(lengths, loose[np.argsort(-lengths[loose], kind="stable")], bins, room, capacity)


def breed(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int) -> list[np.ndarray]:
    """The packings after :data:`CHILDREN` births, the best first.

    An empty population starts with the items in descending order of length, once
    exactly and otherwise roughly. Breeding ends when no packing can be smaller.
    """
    rng, least = np.random.default_rng(seed), -(-int(lengths.sum()) // capacity)
    rank = lambda packings: sorted(packings, key=lambda bins: fitness(lengths, bins), reverse=True)
    while len(population) < POPULATION and not (population and population[0].max() + 1 == least):
        noise = rng.uniform(0.7, 1.0, len(lengths)) if population else 1.0
        order = np.argsort(-lengths * noise, kind="stable")
        population = rank([*population, fit_best(lengths, order, np.zeros(len(lengths), dtype=np.int64), [], capacity)])
    for _ in range(CHILDREN):
        if population[0].max() + 1 == least:
            break
        mother, father = rng.choice(len(population), 2, replace=False)
        population = rank([*population, child(lengths, population[mother], population[father], capacity, rng)])[:POPULATION]
    return population


def _breeder(capacity: int, epoch: int) -> Callable:
    def bred(frame: pd.DataFrame) -> pd.DataFrame:
        read = lambda packed: np.frombuffer(packed, dtype="<u2").astype(np.int64)
        rows = []
        for shard, island, lengths, population in zip(frame["shard"], frame["island"], frame["lengths"], frame["population"]):
            lengths = np.asarray(lengths, dtype=np.int64)
            found = breed(lengths, [read(packed) for packed in population], capacity, hash((epoch, int(shard), int(island))) & 0xFFFFFFFF)
            size, squares = fitness(lengths, found[0])
            rows.append(([bins.astype("<u2").tobytes() for bins in found], size, squares))
        return pd.DataFrame(rows, columns=["population", "size", "squares"])
    return bred


def _placer(capacity: int) -> Callable:
    def placed(lengths: pd.Series, packings: pd.Series) -> pd.Series:
        rows = []
        for own, packed in zip(lengths, packings):
            own, bins = np.asarray(own, dtype=np.int64), np.frombuffer(packed, dtype="<u2").astype(np.int64)
            order = np.argsort(bins, kind="stable")
            before, filled = np.cumsum(own[order]) - own[order], fills(own, bins)
            offset = np.empty(len(own), dtype=np.int64)
            offset[order] = before - (np.cumsum(filled) - filled)[bins[order]]
            rows.append([{"bin": b, "offset": o, "filled": f} for b, o, f in zip(bins.tolist(), offset.tolist(), filled[bins].tolist())])
        return pd.Series(rows, dtype=object)
    return placed


def _migrated(islands: DataFrame) -> DataFrame:
    """Each island's packings, the last replaced by the best one of the island before it."""
    best = islands.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("population")[0].alias("guest"))
    room = F.slice("population", 1, F.greatest(F.least(F.size("population"), F.lit(POPULATION - 1)), F.lit(1)))
    return islands.join(best, ["shard", "island"]).select("shard", "island", "lengths", F.concat(room, F.array("guest")).alias("population"))


def packed_shards(items: DataFrame, shards: int, capacity: int) -> DataFrame:
    """``item``, ``length``, ``shard``, ``bin``, ``offset`` and how much of the bin is ``filled``.

    ``items`` has a unique ``item`` and its ``length``, at most ``capacity``.
    """
    dealt = (items.groupBy(F.pmod(F.xxhash64("item", F.lit(shards)), F.lit(shards)).alias("shard"))
             .agg(F.array_sort(F.collect_list(F.struct("item", "length"))).alias("items")))
    dealt = stored(dealt.select("shard", "items.item", F.col("items.length").cast("array<int>").alias("lengths")), "shards")
    tasks = max(1, shards * ISLANDS // TASK_SHARDS, min(shards * ISLANDS, dealt.sparkSession.sparkContext.defaultParallelism))
    islands = dealt.select("shard", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.array().cast("array<binary>").alias("population"))
    for epoch in range(EPOCHS):
        breeder = F.pandas_udf(_breeder(capacity, epoch), "population array<binary>, size long, squares long")
        bred = (islands.repartition(tasks, "shard", "island")
                .withColumn("bred", breeder(F.struct("shard", "island", "lengths", "population"))))
        bred = stored(bred.select("shard", "island", "lengths", "bred.*"), "islands")
        islands = _migrated(bred)
    best = bred.groupBy("shard").agg(F.max_by(F.col("population")[0], F.struct("size", "squares", "island")).alias("packing"))
    place = F.pandas_udf(_placer(capacity), "array<struct<bin: long, offset: long, filled: long>>")
    return (dealt.join(best, "shard").repartition(tasks, "shard")
            .select("shard", F.explode(F.arrays_zip("item", F.col("lengths").alias("length"), place("lengths", "packing").alias("place"))).alias("row"))
            .select("row.item", F.col("row.length").cast("long").alias("length"), "shard", "row.place.*"))


def sequence_places(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` of every item; ``items`` has ``item`` and ``length``."""
    full = items.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, level = [full], items.where(F.col("length") < capacity).select("item", "length"), 0
    left = rest.count()
    while left:
        shards = -(-left // SHARD)
        packed = stored(packed_shards(rest, shards, capacity), "packed")
        number = F.lit(level << 56) + F.col("shard") * SHARD * 2 + F.col("bin")
        closed = F.lit(True) if shards == 1 else F.col("filled") >= capacity - capacity // 100
        more = packed.where(~closed).select("item", "length")
        before, left = left, more.count()
        if left > before // 2:  # packing them again would hardly save any
            closed, left = F.lit(True), 0
        done.append(packed.where(closed).select("item", number.alias("sequence_id"), "offset"))
        rest, level = more, level + 1
    return reduce(DataFrame.union, done)


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents, see :func:`token_pieces`, with ``sequence_id`` and ``offset``."""
    pieces = stored(token_pieces(docs, tokenizer_file, capacity), "pieces")
    return pieces.join(sequence_places(pieces.select("item", "length"), capacity), "item").drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the packed ``ids`` of every training sequence; at most one sequence meets in a row."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda so_far, piece: F.concat(so_far, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return packed_documents(read_table(spark, base, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
